"""Tests that repair jobs back up their tables first, change only the targeted rows, and are idempotent."""

import pytest

from plantkpi.operators.numbering import with_row_number
from plantkpi.plans import loads, repairs
from plantkpi.plans.steps import publish_table
from plantkpi.sources.landing import LandingZone
from plantkpi.sources.warehouse import Warehouse
from tests.building import at, booking, configured, create_df, station, values
from tests.comparing import assert_same_rows


def failure_type(id: int, code: str, group: int | None, **overrides) -> dict:
    row = {
        "failure_type_id": id,
        "failure_type_code": code,
        "failure_type_desc": "x",
        "failure_group_id": group,
    }
    return row | overrides


def failure_group(id: int) -> dict:
    return {"id": id, "failure_group_name": "Coating", "failure_group_desc": ""}


@pytest.mark.parametrize(
    ("job", "table", "listing"),
    [
        (repairs.repair_orphan_failure_types, "failure_types", "remaining_orphans"),
        (
            repairs.canonicalize_failure_types,
            "failure_types",
            "failure_types_to_review",
        ),
        (
            repairs.canonicalize_failure_groups,
            "failure_groups",
            "failure_groups_to_review",
        ),
    ],
)
def test_repair_retains_all_backups_and_is_idempotent(
    spark, sample_dir, output_dir, job, table, listing
):
    result_df = job(spark, sample_dir, output_dir)
    repaired_df = Warehouse(spark, output_dir).read(table)
    job(spark, sample_dir, output_dir)

    warehouse = Warehouse(spark, output_dir)
    assert_same_rows(
        warehouse.read(f"{table}_backup_1"), LandingZone(spark, sample_dir).read(table)
    )
    assert_same_rows(warehouse.read(f"{table}_backup_2"), repaired_df)
    assert_same_rows(warehouse.read(table), repaired_df)
    key_col, *_, unresolved_flag_col = result_df.columns
    assert (
        values(warehouse.read(listing), key_col)
        == values(result_df.filter(unresolved_flag_col), key_col)
        != []
    )


def test_only_unused_generated_orphans_are_deleted(spark, land, output_dir):
    codes_and_groups = [
        ("GEN-1", None),
        ("GEN-2", 99),
        ("GEN-3", 26),
        ("FT-EL01", None),
        ("FT-CS01", 26),
        ("700", 99),
    ]
    landing_dir = land(
        failure_types=[
            failure_type(id, *row) for id, row in enumerate(codes_and_groups, start=1)
        ],
        failure_groups=[failure_group(26)],
        bookings=[booking(1, failed_id=2, station_id=None)],
    )
    repair_plan_df = repairs.repair_orphan_failure_types(spark, landing_dir, output_dir)
    assert [
        row[1:]
        for row in values(repair_plan_df, "failure_type_id", "outcome", "still_orphan")
    ] == [
        ("deleted", False),
        ("blocked", True),
        ("kept", False),
        ("reassigned", False),
        ("reassigned", True),
        ("kept", True),
    ]
    stored_df = Warehouse(spark, output_dir).read("failure_types")
    assert values(stored_df, "failure_type_id", "failure_group_id") == [
        (2, 99),
        (3, 26),
        (4, 26),
        (5, 27),
        (6, 99),
    ]


def test_clone_is_kept_when_referenced_by_stored_booking_no_longer_in_landing_zone(
    spark, land, output_dir
):
    loads.load_bookings(spark, land(bookings=[booking(1, failed_id=1)]), output_dir)
    repair_plan_df = repairs.repair_orphan_failure_types(
        spark, land(failure_types=[failure_type(1, "GEN-1", None)]), output_dir
    )
    assert values(repair_plan_df, "outcome") == [("blocked",)]


def test_load_accepts_null_site_id_but_rejects_null_string(spark, land):
    failure_types = [
        failure_type(id, "700", 1, site_id=site)
        for id, site in enumerate([None, "", "NULL", " 3", "4"])
    ]
    landing_dir = land(
        failure_types=failure_types,
        failure_groups=[failure_group(1)],
        sites=[{"id": 3}],
    )
    assert values(
        loads.load_failure_types(spark, landing_dir), "failure_type_id", "site_id"
    ) == [(0, None), (3, 3)]


def test_normalize_machine_conditions_is_idempotent(spark, sample_dir, output_dir):
    first_df, second_df = (
        repairs.normalize_machine_conditions(spark, sample_dir, output_dir)
        for _ in range(2)
    )
    assert_same_rows(first_df, second_df)


def test_remap_rewrites_only_affected_partitions_and_persists_after_reload(
    spark, land, output_dir
):
    landing_dir = land(
        bookings=[
            booking(1, failed_id=31),
            booking(2),
            booking(3, failed_id=7, date_of_booking=at(days=1)),
        ]
    )
    loads.load_bookings(spark, landing_dir, output_dir)
    unaffected_files = (
        Warehouse(spark, output_dir)
        .read("load_bookings", [at(days=1).date()])
        .inputFiles()
    )

    remapped_df = repairs.remap_booking_failures(spark, landing_dir, output_dir)
    assert set(unaffected_files) < set(remapped_df.inputFiles())
    assert values(
        loads.load_bookings(spark, landing_dir, output_dir), "id", "failed_id"
    ) == [(1, 52), (2, None), (3, 7)]


def test_backfill_renames_known_stations_only(spark, land, output_dir):
    schema = "station_id BIGINT, station_name STRING, production_day DATE, loss_type STRING, loss_hours DOUBLE"
    stale_rows = [(id, "Old name", at().date(), "Setup", 1.5, 1) for id in (1, 2)]
    publish_table(
        create_df(spark, f"{schema}, pareto_rank INT", stale_rows),
        output_dir,
        repairs.PARETO_TABLE,
    )
    updated_df = repairs.backfill_station_names(
        spark, land(stations=[station(1)]), output_dir
    )
    assert values(updated_df, "station_id", "station_name", "loss_hours") == [
        (1, "Press 1", 1.5),
        (2, "Old name", 1.5),
    ]
    assert values(Warehouse(spark, output_dir).read("pareto_stations")) == [(1,), (2,)]


def test_restamp_updates_only_timestamps_of_stored_tables(spark, land, output_dir):
    landing_dir = land(
        bookings=[booking(1, station_id=5), booking(2, "fail", station_id=4)]
    )
    repairs.restamp_kpi_rows(spark, landing_dir, output_dir, run_time=at(1))
    repairs.restamp_kpi_rows(spark, land(), output_dir, run_time=at(2))
    stored_df = Warehouse(spark, output_dir).read("defect_rate_kpi")
    assert values(stored_df, "station_id", "defect_rate_pct", "stamped_at") == [
        (4, 100.0, at(2, seconds=-600)),
        (5, 0.0, at(2, seconds=-1200)),
    ]


def test_row_numbers_are_consecutive_across_partitions(spark):
    skewed_df = spark.range(5000).selectExpr("if(id % 3 = 0, 0, id % 40) AS hot", "id")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_number(skewed_df, ["hot", "id"], "number")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [row_number for *_, row_number in values(numbered_df)] == list(
        range(1, 5001)
    )
