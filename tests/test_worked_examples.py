"""Edge-case tests for each report, using small datasets with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from plantkpi.operators import oee
from plantkpi.plans import loads, repairs
from plantkpi.plans import mart as mart_jobs
from plantkpi.reports import audits, dashboard, mart, planning, predictive, quantity
from plantkpi.streaming.line_output import stream_line_output_hourly
from tests.building import (
    at,
    booking,
    condition_rows,
    create_df,
    order,
    reading,
    state,
    station,
    values,
    write_landing,
)

MONDAY = at().date()


def failure_type(id: int, code: str, description: str, group: int | None) -> dict:
    text_fields = {"failure_type_code": code, "failure_type_desc": description}
    return {"failure_type_id": id, "failure_group_id": group} | text_fields


@pytest.fixture(scope="module")
def shift(tmp_path_factory) -> str:
    """Write landing data for one Monday and return its directory.

    Station 1 runs for an hour and stops four times. Stations 2 and 3 have bookings but no
    machine states, and station 3 is missing from the stations table.
    """
    states = [
        state(1, at(6), 3600),
        state(2, at(7), 1800, "Breakdown", condition_id=10),
        state(3, at(8), 18, "running", condition_id=12),
        state(4, at(9), 0, "Setup", condition_id=13),
        state(5, at(23.75), 1782, "Setup", condition_id=8),
        state(6, at(), 60, date_from="soon", date_to="NULL", condition_id=99),
    ]
    bookings = [
        *(booking(id, real_cycle_time="10.005") for id in range(1, 4)),
        booking(4, "fail", failed_id=9, real_cycle_time="0.004"),
        booking(5, "SCRAP", failed_id=10, real_cycle_time="50"),
        booking(5, "pass", station_id=2, real_cycle_time="-3.125", created_at=at(10)),
        booking(6, station_id=2, real_cycle_time="30", created_at=at(9, days=1)),
        booking(7, " fail", station_id=3),
    ]
    lines = [{"line_id": 1, "line_name": "a"}, {"line_id": 1, "line_name": "B"}]
    tables = {
        "machine_condition_data": states,
        "bookings": bookings,
        "quality_data": [
            reading(1, 200, 3, 1),
            reading(2, 100, 2, None),
            reading(3, 0, None, station_id=None),
        ],
        "stations": [
            station(1, name="Oven", on_lines=lines, site_id=1),
            station(2, name="Oven", on_lines=lines[:1]),
        ],
        "sites": [{"id": 1, "company_code_id": 7}],
        "machine_conditions": condition_rows(),
        "failure_groups": [
            {"id": 9, "failure_group_name": "Bridging", "failure_group_desc": ""}
        ],
        "failure_types": [
            failure_type(1, "FT-1", "Insufficient Solder", None),
            failure_type(2, "GEN-2", "Generated Insufficient Solder 12", 55),
            failure_type(3, "GEN-3", "Generated Dent", 9),
            failure_type(9, "FT-9", "Insufficient Solder", 9),
        ],
    }
    return write_landing(tmp_path_factory.mktemp("shift"), tables)


# Each case is (report function, row filter, space-separated column names, expected rows).
SHIFT_RESULTS = [
    (
        loads.load_bookings_checked,
        "booking_id >= 5",
        "booking_id real_cycle_time",
        [(5, -3.13), (5, 50), (6, 30)],
    ),
    (repairs.clean_state_sentinels, "id = 6", "date_from date_to", [("soon", None)]),
    (
        audits.constraint_audit,
        "violations > 0",
        "column_name violations",
        [
            (name, 1)
            for name in "condition_id date_from date_to failed_id failure_group_id id station_id".split()
        ]
        + [("workorder_id", 8)],
    ),
    (
        audits.source_control_checks,
        "check_name LIKE 'bookings%' OR check_name = 'uncovered_stations'",
        "check_name check_value",
        [
            ("bookings", 8),
            ("bookings_count", 7),
            ("bookings_stations", 3),
            ("uncovered_stations", 2),
        ],
    ),
    (
        audits.landing_delays,
        "feed = 'bookings'",
        "late_rows mean_delay_hours max_delay_hours",
        [(1, 4.43, 25)],
    ),
    (
        audits.station_day_audit,
        "true",
        "production_day nb_rows total_hours max_duration_s",
        [(MONDAY, 5, 2, 3600)],
    ),
    (
        audits.failure_usage,
        "true",
        "failed_id failure_type_code usage_count",
        [(9, "FT-9", 1), (10, None, 1)],
    ),
    (
        audits.failure_clone_check,
        "true",
        "base_name controle nb",
        [
            ("Generated Dent", "ORPHELIN_a_verifier", 1),
            ("Insufficient Solder", "OK_original_present", 1),
        ],
    ),
    (
        audits.orphan_failure_types,
        "true",
        "failure_type_id verdict",
        [(1, "A_SAUVER"), (2, "A_SUPPRIMER")],
    ),
    (
        audits.failure_type_lookup,
        "true",
        "failure_type_id usage_count",
        [(1, 0), (9, 1)],
    ),
    (
        dashboard.downtime_by_label,
        "true",
        "downtime_type downtime_hours downtime_minutes downtime_events",
        [("Breakdown", 0.5, 30, 1), ("Setup", 0.5, 29.7, 2), ("running", 0.01, 0.3, 1)],
    ),
    (
        dashboard.main_downtime_alert,
        "true",
        "downtime_type total_hours total_minutes",
        [("Breakdown", 0.5, 30)],
    ),
    (
        dashboard.dashboard_overview,
        "true",
        "station_name oee_pct mtbf_hours mttr_hours",
        [
            ("Oven", 1.66, 1, 0.5),
            ("Oven", 100, None, None),
            ("Station 3", 0, None, None),
        ],
    ),
    (
        dashboard.oee_station_stats,
        "row_count = 2",
        "station_name min_oee mean_oee",
        [("Oven", 1.66, 50.83)],
    ),
    (
        dashboard.oee_hierarchy_rollup,
        "unit_level IN ('company', 'total')",
        "unit_level unit_id station_count mean_oee_pct",
        [("company", 7, 1, 1.66), ("company", None, 2, 50), ("total", None, 3, 33.89)],
    ),
    (
        dashboard.oee_model_comparison,
        "station_id < 3",
        "dashboard_oee_pct mart_oee_pct quantity_oee_pct spread_pct",
        [(1.66, 19.94, 32.56, 30.9), (100, None, None, None)],
    ),
    (
        mart_jobs.availability_daily,
        "true",
        "operating_time planned_time availability_rate",
        [(1.5, 2, 0.75)],
    ),
    (
        mart_jobs.reliability_diagnostic,
        "true",
        "mtbf_hours top_loss_type top_loss_pct",
        [(1, "REWORK", 40)],
    ),
    (
        mart.downtime_by_code,
        "downtime_type = 'OTHER_STOP'",
        "downtime_minutes downtime_events",
        [(0.3, 2)],
    ),
    (
        mart.pareto_daily_mixed,
        "true",
        "pareto_rank loss_type loss_hours cumulative_pct",
        [(1, "REWORK", 1, 40), (2, "SCRAP", 1, 80), (3, "BREAKDOWN", 0.5, 100)],
    ),
    (
        mart.cycle_time_by_station,
        "true",
        "station_id total_bookings measured_bookings avg_real_cycle_time",
        [(1, 5, 4, 20.01), (2, 1, 1, 30), (3, 1, 0, None)],
    ),
    (
        mart.approx_cycle_time_fences,
        "true",
        "station_id q1 q3 outlier_count",
        [(1, 10.01, 10.01, 1), (2, 30, 30, 0)],
    ),
    (
        mart.line_bottlenecks,
        "true",
        "station_count bottleneck_station_id balance_pct",
        [(2, 2, 66.69)],
    ),
    (
        mart.failure_ranking,
        "true",
        "rank_in_station failure_group_id failure_group_name",
        [(1, "10", None), (2, "9", "Bridging")],
    ),
    (
        quantity.classify_states,
        "id = 2",
        "condition_class is_failure duration_s",
        [("MICRO_STOP", False, 1800)],
    ),
    (
        quantity.quality_by_station,
        "true",
        "station_id good_qty scrap_rate_pct",
        [(1, 196, 1.67), (None, None, None)],
    ),
    (
        quantity.quality_by_line,
        "true",
        "line_name total_production line_quality_rate_pct",
        [("B", 300, 65.33)],
    ),
    (
        quantity.pareto_by_station,
        "loss_type IN ('MICRO_STOP', 'SCRAP')",
        "station_id loss_hours loss_pct",
        [(1, 0.05, 8.85), (1, 0.51, 89.38), (None, None, None)],
    ),
    (
        predictive.station_day_measures,
        "station_id < '3'",
        "station_id defect_rate_pct downtime_minutes",
        [("1", 20, 60), ("2", 0, 0)],
    ),
    (
        stream_line_output_hourly,
        "true",
        "hour_start total_production total_scrap good_qty",
        [(at(8), 6, 1, 4)],
    ),
]


@pytest.mark.parametrize(
    "example", SHIFT_RESULTS, ids=lambda example: example[0].__name__
)
def test_single_shift_report_matches_expected_rows(spark, shift, example):
    report, row_filter, columns, expected = example
    assert values(report(spark, shift).filter(row_filter), *columns.split()) == expected


def test_loads_keep_order_with_unparseable_fields_and_skip_invalid_assignment_version(
    spark, land
):
    malformed_order = order(
        1, startdate="2025-01-06 01:00:00+01", deliverydate="2025-02-30", site_id="NULL"
    )
    versions = [(None, at(1)), (1, at(2))]
    landing_dir = land(
        work_orders=[malformed_order, order(1, site_id="4", created_at=at(10))],
        active_workorders=[
            {"id": 1, "workorder_id": 1, "station_id": id, "state": 3, "created_at": ts}
            for id, ts in versions
        ],
        stations=[station(1)],
    )
    assert values(
        loads.load_work_orders(spark, landing_dir),
        "startdate",
        "deliverydate",
        "site_id",
    ) == [(at(), None, None)]
    assert values(loads.load_active_workorders(spark, landing_dir)) == [(1, 1, 1, 3)]


def test_routing_overview_lists_all_current_plans_and_work_center_load_uses_latest(
    spark, land
):
    base_step = {
        "workstep_id": 1,
        "erp_grp_no": "G",
        "setup_time": Decimal(30),
        "te_machine": Decimal("1.5"),
    }
    steps = [base_step | {"time_unit": "min"}, base_step | {"workstep_id": 2}]
    plans = [(1, True, []), (2, True, steps), (3, False, steps)]
    landing_dir = land(
        work_orders=[
            order(1, workorder_qty=Decimal(100), startdate="2025-01-12"),
            order(2, part_number="a"),
        ],
        workplans=[
            {
                "id": id,
                "part_no": "A",
                "workplan_version": id,
                "is_current": is_current,
                "worksteps": worksteps,
            }
            for id, is_current, worksteps in plans
        ],
    )
    routings = values(
        planning.routing_overview(spark, landing_dir),
        "workorder_id",
        "workplan_id",
        "workstep_id",
    )
    assert routings == [(1, 1, None), (1, 2, 1), (1, 2, 2)]
    assert values(planning.work_center_load(spark, landing_dir)) == [
        ("G", date(2025, 1, 6), 2, 1, 0.5, 2.5, None)
    ]


def test_each_anomaly_rule_scores_outlier_after_normal_days(spark, land):
    """The data covers nine production days, a week apart. Only the first and last are outliers."""
    is_outlier = [week in (0, 8) for week in range(9)]
    landing_dir = land(
        bookings=[
            booking(
                n, "fail" if is_outlier[n] else "pass", date_of_booking=at(days=7 * n)
            )
            for n in range(9)
        ],
        quality_data=[
            reading(n, 0 if is_outlier[n] else 12_000, day=7 * n) for n in range(9)
        ],
    )
    last_day_filter = f"production_day = DATE '{at(days=56).date()}'"

    def get_last_day_oee(report, *columns: str) -> tuple:
        return values(
            report(spark, landing_dir).filter(
                f"{last_day_filter} AND kpi_name = 'oee_pct'"
            ),
            *columns,
        )[0]

    assert get_last_day_oee(predictive.kpi_zscores, "zscore") == pytest.approx(
        (-((28 / 9) ** 0.5),)
    )
    assert get_last_day_oee(
        predictive.kpi_iqr, "lower_bound", "upper_bound", "severity"
    ) == (100, 100, "critical")
    assert get_last_day_oee(
        predictive.kpi_moving_average, "ma_value", "deviation_pct"
    ) == (87.5, -100)
    production_df = quantity.production_anomaly_moving_average(
        spark, landing_dir
    ).filter(last_day_filter)
    assert values(production_df, "moving_avg", "deviation", "anomaly_flag") == [
        (10_500, -10_500, "ANOMALY")
    ]


@pytest.mark.parametrize(
    "scrap_at_rates",
    [[(6, 1400), (6, 1400), (9, 1400)], [(1, 300), (5, 700), (19, 4200)]],
)
def test_scrap_total_at_rounding_midpoint_is_rounded_once(spark, land, scrap_at_rates):
    """In both cases, scrap totals exactly 0.015 hours, which is 3.125% of all losses."""
    landing_dir = land(
        stations=[
            station(id, nominal_rate_pph=Decimal(rate))
            for id, (_, rate) in enumerate(scrap_at_rates)
        ],
        quality_data=[
            reading(id, 100, scrap, None, station_id=id)
            for id, (scrap, _) in enumerate(scrap_at_rates)
        ],
        machine_condition_data=[state(1, at(), 1674, condition_id=5)],
    )
    assert values(quantity.pareto_global(spark, landing_dir)) == [
        ("BREAKDOWN", 0.47, 96.88, 96.88),
        ("REWORK", None, None, None),
        ("SCRAP", 0.02, 3.13, 100),
    ]


def test_oee_midpoint_rounding_is_independent_of_volume(spark):
    """The exact OEE is 51% x 75% x 82% = 31.365%, which is a rounding midpoint."""
    daily_totals = [
        (76_500 * n, 62_730 * n, 3_060 * 10**9 * n, 6_000 * 10**9 * n)
        for n in (1, 1000, 1_000_000)
    ]
    df = create_df(
        spark,
        "total_bookings LONG, good_count LONG, productive_us LONG, scheduled_us LONG",
        daily_totals,
    )
    assert (
        values(oee.with_oee_rates(df), *oee.RATE_COLUMNS) == [(51, 75, 82, 31.37)] * 3
    )


def test_unit_traceability_preserves_order_across_time_buckets(spark, land):
    routes = {
        1: [(4, 0, "pass"), (7, 0.5, " FAIL"), (7, 3, "pass"), (4, 30, "pass")],
        2: [(4, 0, "fail"), (7, 0, None)],
    }
    unit = {"workorder_id": 1, "failed_id": 5}
    landing_dir = land(
        bookings=[
            booking(
                10 * serial + step,
                state,
                station_id=id,
                date_of_booking=at(hour),
                serial_number_id=serial,
                **unit,
            )
            for serial, route in routes.items()
            for step, (id, hour, state) in enumerate(route)
        ]
    )
    assert values(mart.unit_traceability(spark, landing_dir)) == [
        (1, 1, 4, "4>7>4", at(), 108_000, "good", 7, 5, False),
        (1, 2, 2, "4>7", at(), 0, "failed", 4, 5, True),
    ]
    assert values(mart.station_flow_times(spark, landing_dir))[0] == (
        4,
        7,
        2,
        2,
        100,
        900,
        900,
        1800,
    )


def test_overlapping_waits_and_stops_are_not_double_counted(spark, land):
    waits = [state(1, at(0.5), 3600, "Waiting"), state(2, at(1), 3600, "Waiting")]
    stops = [
        state(3, at(), 2700, "Setup"),
        state(4, at(0.5), 2700, "Setup"),
        state(5, at(2), 60, "Breakdown"),
    ]
    stops = [
        stop | {"station_id": id, "id": 10 * id + stop["id"]}
        for stop in stops
        for id in (2, 3)
    ]
    landing_dir = land(
        machine_condition_data=waits + stops,
        stations=[
            station(id, on_lines=[{"line_id": 1}, {"line_id": 2}] * (id < 3))
            for id in (1, 2, 3)
        ],
    )
    assert values(dashboard.waiting_root_causes(spark, landing_dir)) == [
        (1, 2, "Setup", 2700, 5400, 50)
    ]
