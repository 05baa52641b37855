"""Tests for the tables that batch jobs write, including reruns, failures and changed input."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from plantkpi.definitions import load_sql_definitions
from plantkpi.operators import diagnosis, states
from plantkpi.plans import (
    dashboard,
    loads,
    mart,
    model_results,
    quantity,
    repairs,
    staging,
)
from plantkpi.sources.warehouse import Warehouse
from tests.building import (
    at,
    booking,
    condition_rows,
    failure_type,
    order,
    state,
    station,
    values,
    write_file,
)
from tests.comparing import assert_same_rows

DEFINITIONS = load_sql_definitions()

# Maps a stored table to its SQL definition where the two differ in name or columns.
DEFINITION_BY_TABLE = {
    "bookings": "load_bookings",
    "machine_condition_data": "stage_machine_states",
    "work_orders": "load_work_orders",
    "quality_kpi": "quality_kpi_daily",
    "defect_rate_kpi": "quality_kpi_daily",
    "scrap_by_day_kpi": "quality_kpi_daily",
    "oee_kpi": "oee_daily",
    "downtime_by_station_kpi": "downtime_by_label",
    "pareto_losses_kpi": "pareto_daily_states",
    "dashboard_overview": "dashboard_overview",
    "failure_loss_diagnostic_kpi": "station_action_plan",
    "zscore_results": "kpi_zscores",
    "iqr_results": "kpi_iqr",
    "ma_results": "kpi_moving_average",
    "forecast_results": "oee_forecast_backtest",
    "iforest_results": "station_day_measures",
}
END_TO_END_JOBS = [
    staging.staging_build,
    dashboard.kpi_refresh,
    mart.mart_build,
    quantity.quantity_reports_build,
    model_results.model_results_publish,
]


def read_stored_tables(spark, output_dir: str) -> dict:
    warehouse = Warehouse(spark, output_dir)
    return {name: warehouse.read(name).toArrow() for name in warehouse.table_names()}


def test_kpi_refresh_upserts_rows_and_publishes_nothing_if_interrupted(
    spark, land, output_dir, monkeypatch
):
    def read_stored_oee() -> list[tuple]:
        return values(
            Warehouse(spark, output_dir).read("oee_kpi"),
            "station_id",
            "oee_pct",
            "created_at",
        )

    def raise_interrupt(*_):
        raise InterruptedError

    dashboard.kpi_refresh(
        spark,
        land(bookings=[booking(1), booking(2, station_id=2)]),
        output_dir,
        at(days=1),
    )
    next_batch_dir = land(machine_condition_data=[state(1, at(8), 60)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(diagnosis, "diagnose_stations", raise_interrupt)
        dashboard.kpi_refresh(spark, next_batch_dir, output_dir, at(days=2))
    assert read_stored_oee() == [(1, 100.0, at(days=1)), (2, 100.0, at(days=1))]

    dashboard.kpi_refresh(spark, next_batch_dir, output_dir, at(days=2))
    assert read_stored_oee() == [(1, None, at(days=2)), (2, 100.0, at(days=1))]


def test_late_arriving_rows_update_oee_and_preserve_first_value(
    spark, land, output_dir
):
    input_dir = land(bookings=[booking(1)])
    dashboard.oee_refresh(spark, input_dir, output_dir)
    write_file(input_dir, "bookings", [booking(2, "fail"), booking(3, station_id=2)])
    for _ in range(2):
        revised_df = dashboard.oee_refresh(spark, input_dir, output_dir)
        assert values(
            revised_df, "station_id", "oee_pct", "first_run", "first_oee_pct"
        ) == [
            (1, 50.0, 1, 100.0),
            (2, 100.0, 2, 100.0),
        ]


def test_load_bookings_deduplicates_against_stored_rows_across_days(
    spark, land, output_dir
):
    loads.load_bookings(spark, land(bookings=[booking(1)]), output_dir)
    duplicate = booking(1, "scrap", date_of_booking=at(days=3), created_at=at(1))
    history_df = loads.load_bookings(
        spark, land(bookings=[duplicate, booking(2, "fail")]), output_dir
    )
    assert values(history_df, "id", "state") == [(1, "pass"), (2, "fail")]


def test_invalid_states_are_quarantined_with_rejection_reason(spark, land, output_dir):
    cases = [
        {},
        {"station_id": None},
        {"condition_id": None},
        {"date_from": "soon"},
        {"date_to": "NULL"},
    ]
    input_dir = land(
        machine_condition_data=[
            state(id, at(), 60, **overrides) for id, overrides in enumerate(cases)
        ]
    )
    assert values(loads.stage_machine_states(spark, input_dir, output_dir), "id") == [
        (0,)
    ]
    rejected = values(
        Warehouse(spark, output_dir).read("rejected_states"), "id", "reason"
    )
    assert rejected == [
        (1, "no_station"),
        (2, "no_condition"),
        (3, "unreadable_start"),
        (4, "unreadable_end"),
    ]


@pytest.mark.parametrize(
    "job",
    [loads.load_plant_dimensions, staging.staging_build],
    ids=lambda job: job.__name__,
)
@pytest.mark.parametrize(
    ("stations", "problem"),
    [
        ([station(1), station(1)], "repeated key"),
        ([station(1, name=None)], "missing name"),
    ],
)
def test_invalid_master_data_fails_load_and_publishes_nothing(
    spark, land, output_dir, job, stations, problem
):
    with pytest.raises(SparkRuntimeException, match=f"stations: {problem}"):
        job(
            spark,
            land(stations=stations, machine_conditions=condition_rows()),
            output_dir,
        )
    assert Warehouse(spark, output_dir).table_names() == []


def test_staging_keeps_and_reports_foreign_key_violations(spark, land, output_dir):
    staging.staging_build(spark, land(bookings=[booking(1), booking(2)]), output_dir)
    violations_df = (
        Warehouse(spark, output_dir)
        .read("dangling_references")
        .filter("violations > 0")
    )
    assert values(violations_df) == [("bookings", "station_id", "foreign_key", 2)]


def test_quantity_reports_use_stored_class_lookup_and_given_date(
    spark, land, output_dir
):
    with Warehouse(spark, output_dir) as warehouse:
        warehouse.replace(
            quantity.CLASSES_TABLE, states.build_class_lookup(spark, {"WAITING": [17]})
        )
    input_dir = land(
        machine_condition_data=[
            state(1, at(), 3600),
            state(2, at(), 1800, condition_id=8),
        ],
        work_orders=[order(1, deliverydate="2025-01-01")],
        active_workorders=[
            {"id": 1, "workorder_id": 1, "state": 1, "created_at": at()}
        ],
    )
    quantity.quantity_reports_build(
        spark, input_dir, output_dir, today=date(2025, 1, 4)
    )
    output_warehouse = Warehouse(spark, output_dir)
    assert values(output_warehouse.read("state_distribution")) == [
        (1, "SETUP", 0.5),
        (1, "WAITING", 1.0),
    ]
    assert values(output_warehouse.read("workorder_status"), "delay_days") == [(3,)]


def test_oee_trend_also_writes_availability_and_performance_tables(
    spark, messy_dir, output_dir
):
    trend_df = mart.oee_daily_trend(spark, messy_dir, output_dir)
    for factor in ("availability", "performance"):
        stored_df = Warehouse(spark, output_dir).read(f"{factor}_kpi")
        assert f"{factor}_pct" in stored_df.columns
        assert_same_rows(stored_df, trend_df.select(stored_df.columns))


def test_model_results_with_mismatched_schema_are_rejected(spark):
    with pytest.raises(ValueError, match="zscore_results is declared as"):
        model_results.validate_result_schema(
            spark.range(1).select(F.lit(0.0).alias("zscore")), "zscore_results"
        )


def test_staging_repair_and_refresh_jobs_chain_in_one_warehouse(
    spark, land, output_dir
):
    clone = {
        "failure_type_id": 1,
        "failure_type_code": "GEN-FT-SB-1",
        "failure_type_desc": "",
        "failure_group_id": 1,
    }
    input_dir = land(
        bookings=[booking(1, "fail", failed_id=1)],
        failure_types=[clone],
        failure_groups=[
            {
                "id": 1,
                "failure_group_name": "GEN-Solder Defects-1",
                "failure_group_desc": "",
            }
        ],
    )
    for job in (
        staging.staging_build,
        repairs.canonicalize_failure_types,
        repairs.canonicalize_failure_groups,
        repairs.restamp_kpi_rows,
        dashboard.kpi_refresh,
    ):
        job(spark, input_dir, output_dir)

    warehouse = Warehouse(spark, output_dir)
    assert values(warehouse.read(dashboard.DIAGNOSIS_TABLE), "top_failure_group") == [
        ("Solder Defects",)
    ]
    assert values(warehouse.read("defect_rate_kpi"), "defect_rate_pct", "row_no") == [
        (100.0, 1)
    ]


def test_repairs_propagate_to_diagnosis_and_persist_across_refreshes(
    spark, land, output_dir
):
    names = {1: "Old", 2: "Solder Defects", 3: "GEN-Solder Defects-1"}
    input_dir = land(
        bookings=[
            booking(id, "fail", failed_id=failure_id)
            for id, failure_id in enumerate([31, 31, 60, 7, 7])
        ],
        failure_types=[
            failure_type(id, "FT", group=group)
            for id, group in {7: 1, 31: 1, 52: 2, 60: 3}.items()
        ],
        failure_groups=[
            {"id": id, "failure_group_name": name, "failure_group_desc": ""}
            for id, name in names.items()
        ],
    )
    columns = ["top_failure_group", "top_failure_count"]
    assert values(
        dashboard.repaired_staging_refresh(spark, input_dir, output_dir), *columns
    ) == [("Solder Defects", 3)]

    write_file(input_dir, "bookings", [booking(9, "scrap", failed_id=31)])
    for restage, expected_count in ((False, 3), (True, 4)):
        dashboard.kpi_refresh(spark, input_dir, output_dir, restage=restage)
        diagnosis_df = Warehouse(spark, output_dir).read(dashboard.DIAGNOSIS_TABLE)
        assert values(diagnosis_df, *columns) == [("Solder Defects", expected_count)]


def test_incremental_refresh_writes_only_changed_day_partitions(
    spark, land, output_dir
):
    def list_files(day: int) -> list[set[str]]:
        warehouse = Warehouse(spark, output_dir)
        tables = ["bookings", "machine_condition_data", *dashboard.UPSERT_KEYS]
        return [
            set(warehouse.read(name, [at(days=day).date()]).inputFiles())
            for name in tables
        ]

    input_dir = land(
        bookings=[booking(day, date_of_booking=at(8, day)) for day in (0, 1)],
        machine_condition_data=[
            state(day, at(8, day), 1800, "Breakdown", condition_id=10) for day in (0, 1)
        ],
        stations=[station(1)],
        machine_conditions=condition_rows(),
    )
    dashboard.kpi_refresh(spark, input_dir, output_dir, at(days=2))
    day0_files = list_files(0)
    day1_files = list_files(1)
    write_file(input_dir, "bookings", [booking(9, "scrap", date_of_booking=at(9, 1))])
    write_file(
        input_dir,
        "machine_condition_data",
        [state(9, at(9, 1), 60, "Setup", condition_id=8)],
    )

    assert dashboard.kpi_refresh(spark, input_dir, output_dir, at(days=3)).count() == 8
    assert list_files(0) == day0_files and all(day0_files)
    assert all(
        before < after
        for before, after in zip(day1_files[:2], list_files(1)[:2], strict=True)
    )
    assert all(
        before.isdisjoint(after)
        for before, after in zip(day1_files[2:], list_files(1)[2:], strict=True)
    )
    warehouse = Warehouse(spark, output_dir)
    assert values(warehouse.read("mtbf_kpi")) == [
        (1, "Press 1", 0.0, 2, 0.0, at(days=3))
    ]
    assert values(warehouse.read("mttr_kpi")) == [(1, 1.0, 2, 0.5, at(days=3))]


def test_failure_clone_merges_apply_to_later_booking_loads(spark, land, output_dir):
    originals = [failure_type(id, "FT", "Dent") for id in (1, 2)]
    clones = [
        failure_type(3, "GEN-1", "Generated Dent 12"),
        failure_type(4, "GEN-2", "Generated dent 12"),
    ]
    input_dir = land(
        failure_types=originals + clones,
        bookings=[booking(id, failed_id=id) for id in (1, 3, 4)],
    )
    assert values(
        repairs.merge_failure_clones(spark, input_dir, output_dir).drop(
            "failure_type_code"
        )
    ) == [
        (1, "kept", None, 1, 2),
        (2, "kept", None, 0, 0),
        (3, "merged", 1, 1, 0),
        (4, "no_original", None, 1, 1),
    ]
    assert values(
        Warehouse(spark, output_dir).read("failure_types"), "failure_type_id"
    ) == [(1,), (2,), (4,)]

    repairs.remap_booking_failures(spark, input_dir, output_dir, merged={1: 2})
    write_file(input_dir, "bookings", [booking(5, failed_id=3)])
    assert values(loads.load_bookings(spark, input_dir, output_dir), "failed_id") == [
        (2,),
        (2,),
        (2,),
        (4,),
    ]


def test_part_groups_reference_stored_group_type_ids(spark, land, output_dir):
    labels = [
        ("Boards", "Made"),
        ("Boards", "Made"),
        ("Screws", "Bought"),
        ("Loose", None),
    ]
    parts = [
        {
            "id": id,
            "part_number": str(id),
            "part_type": "Item",
            "part_group": group,
            "part_group_type": group_type,
        }
        for id, (group, group_type) in enumerate(labels)
    ]
    loads.load_part_dimensions(spark, land(part_master=parts), output_dir)
    warehouse = Warehouse(spark, output_dir)
    assert values(warehouse.read("part_types"), "name", "usage_count") == [("Item", 4)]
    type_ids = dict(values(warehouse.read("part_group_types"), "name", "id"))
    assert (
        type_ids.keys() == {"Bought", "Made"} and type_ids["Bought"] != type_ids["Made"]
    )
    groups = values(
        warehouse.read("part_groups"), "name", "group_type_id", "usage_count"
    )
    assert groups == [
        ("Boards", type_ids["Made"], 2),
        ("Loose", None, 1),
        ("Screws", type_ids["Bought"], 1),
    ]


def test_reliability_tables_match_expected_totals(spark, land, output_dir):
    stops = [state(id, at(id + 8), 1800, "Breakdown", condition_id=10) for id in (1, 2)]
    runs = [state(3, at(), 5 * 3600), state(4, at(), 3600, station_id=2)]
    input_dir = land(
        machine_condition_data=stops + runs,
        stations=map(station, (1, 2)),
        machine_conditions=condition_rows(),
    )
    totals_df = dashboard.reliability_kpi_publish(spark, input_dir, output_dir)
    assert [row[1:] for row in values(totals_df)] == [
        (2, 0.5),
        (2, 6.0),
        (1, 1.0),
        (2, 2.5),
    ]
