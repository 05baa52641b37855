"""Tests for KPI calculations on small inputs with hand-computed expected values."""

from decimal import Decimal

from plantkpi.operators import anomalies, audit
from plantkpi.plans import mart as mart_jobs
from plantkpi.reports import dashboard, mart, quantity
from tests.building import (
    at,
    booking,
    condition_rows,
    create_df,
    reading,
    state,
    station,
    values,
)

HOUR = 3600


def test_daily_oee_handles_undefined_factors(spark, land):
    with_states = [booking(id, "pass" if id < 72 else "fail") for id in range(80)]
    without_states = [
        booking(100 + id, "pass" if id else "scrap", station_id=2) for id in range(4)
    ]
    states = [
        state(1, at(8), 3000),
        state(2, at(9), 600, "Breakdown"),
        state(3, at(10), 400, "Setup"),
        state(4, at(8), 60, station_id=3),
    ]
    input_dir = land(
        bookings=with_states + without_states,
        machine_condition_data=states,
        stations=[station(1)],
    )
    assert values(dashboard.oee_daily(spark, input_dir).drop("production_day")) == [
        (1, "Press 1", 83.33, 80.0, 90.0, 60.0, False),
        (2, "Station 2", 100.0, 100.0, 75.0, 75.0, False),
        (3, "Station 3", 100.0, 100.0, None, None, True),
    ]


def test_booking_deduplication_keeps_earliest_valid_version(spark, land):
    versions = [
        booking(1, "scrap", station_id=None, created_at=at(9)),
        booking(1, "fail", created_at=at(10)),
        booking(1, "fail", created_at=at(10)),
        booking(1, "pass", station_id=2, created_at=at(11)),
    ]
    result_df = dashboard.quality_kpi_daily(spark, land(bookings=versions))
    assert values(result_df, "station_id", "total_bookings", "fail_count") == [
        (1, 1, 1)
    ]


def test_booking_state_matching_rules_differ_by_report(spark, land):
    bookings = [
        booking(id, raw_state)
        for id, raw_state in enumerate(["pass", "PASS", " pass ", "hold", None])
    ]
    input_dir = land(
        bookings=bookings,
        stations=[station(1, on_lines=[{"line_id": 1}, {"line_id": 1}])],
    )
    assert values(dashboard.quality_kpi_daily(spark, input_dir), "good_count") == [(1,)]
    assert values(mart.defect_rate_by_station(spark, input_dir), "good_count") == [(2,)]
    assert values(
        mart.station_summary(spark, input_dir), "good_count", "unknown_state_count"
    ) == [(3, 1)]
    assert values(mart.line_quality_daily(spark, input_dir), "good_qty") == [(5,)]


def test_oee_trend_splits_states_at_midnight_and_defaults_missing_quality_to_zero(
    spark, land
):
    input_dir = land(
        machine_condition_data=[
            state(1, at(22), 5 * HOUR),
            state(2, at(3, days=1), HOUR, condition_id=10),
        ],
        bookings=[
            booking(1, date_of_booking=at(1, days=1)),
            booking(2, date_of_booking=at(days=5)),
        ],
        stations=[station(1)],
        machine_conditions=condition_rows(),
    )
    trend_df = mart_jobs.oee_daily_trend(spark, input_dir)
    assert values(
        trend_df, "run_time_hours", "availability_pct", "quality_pct", "oee_pct"
    ) == [
        (2.0, 100.0, 0.0, 0.0),
        (3.0, 75.0, 100.0, 75.0),
    ]


def test_availability_and_reliability(spark, land):
    durations = [(17, 6), (5, 0.5), (7, 0.5), (8, 1), (11, 2), (5, -3)]
    states = [
        state(id, at(), hours * HOUR, condition_id=code)
        for id, (code, hours) in enumerate(durations)
    ]
    report_df = quantity.availability_reliability(
        spark, land(machine_condition_data=states)
    )
    assert values(report_df) == [
        (
            1,
            2,
            8.0,
            6.0,
            1.0,
            1.0,
            0.0,
            0.0,
            75.0,
            3.0,
            0.5,
            85.71,
            0.3333,
            -10.71,
            75.0,
        )
    ]


def test_performance_rate_without_micro_stops_is_null_but_defaults_to_100_in_oee(
    spark, land
):
    input_dir = land(
        machine_condition_data=[state(1, at(), HOUR)],
        quality_data=[reading(1, 200, 1, 1)],
    )
    assert values(
        quantity.performance_rate(spark, input_dir), "performance_rate_pct"
    ) == [(None,)]
    assert values(
        quantity.oee_by_station(spark, input_dir), "performance_rate_pct", "trs_oee_pct"
    ) == [(100.0, 99.0)]


def test_mtbf_is_computed_from_rounded_hours(spark, land):
    states = [
        state(1, at(), 18),
        state(2, at(1), 0, condition_id=10),
        state(3, at(2), 0, condition_id=10),
    ]
    input_dir = land(
        machine_condition_data=states,
        stations=[station(1)],
        machine_conditions=condition_rows(),
    )
    assert values(mart.station_mtbf_mttr(spark, input_dir)) == [
        (1, 0.01, 2, 0.0, 0.01, 0.0)
    ]


def test_single_label_above_pareto_cutoff_is_not_critical(spark, land):
    input_dir = land(
        machine_condition_data=[
            state(1, at(), 9 * HOUR),
            state(2, at(9), HOUR, "Breakdown"),
        ]
    )
    assert values(
        dashboard.pareto_daily_states(spark, input_dir),
        "pareto_rank",
        "cumulative_pct",
        "is_critical",
    ) == [
        (1, 90.0, False),
        (2, 100.0, False),
    ]


def test_global_pareto_converts_scrap_to_hours_at_station_nominal_rate(spark, land):
    input_dir = land(
        machine_condition_data=[state(1, at(), HOUR, condition_id=5)],
        quality_data=[
            reading(id, 500, 100, None, station_id=id) for id in (1, 2, 3, 4)
        ],
        stations=[
            station(id, nominal_rate_pph=Decimal(rate))
            for id, rate in ((1, 100), (2, 50), (3, 0))
        ],
    )
    assert values(quantity.pareto_global(spark, input_dir)) == [
        ("BREAKDOWN", 1.0, 25.0, 100.0),
        ("REWORK", None, None, None),
        ("SCRAP", 3.0, 75.0, 75.0),
    ]


def test_reading_with_null_quantity_is_excluded_from_good_qty(spark, land):
    input_dir = land(quality_data=[reading(1, 8000, 30, 10), reading(2, 234, None, 4)])
    periods_df = quantity.production_by_period(spark, input_dir)
    assert values(
        periods_df, "period_kind", "total_production", "good_qty", "units_per_hour"
    ) == [
        ("day", 8234, 7960, 343.08),
        ("month", 8234, 7960, None),
        ("week", 8234, 7960, None),
    ]


def test_quartiles_are_interpolated(spark, land):
    input_dir = land(
        quality_data=[
            reading(day, total, day=day) for day, total in enumerate([1, 2, 4, 9])
        ]
    )
    iqr_df = quantity.production_anomaly_iqr(spark, input_dir)
    assert set(values(iqr_df, "q1", "q3", "anomaly_flag")) == {(1.75, 5.25, "NORMAL")}


def test_rising_scrap_rate_alerts_only_above_threshold(spark, land):
    def get_last_prediction(daily_scrap: list[int]) -> tuple:
        input_dir = land(
            quality_data=[
                reading(day, 100, units, day=day)
                for day, units in enumerate(daily_scrap)
            ]
        )
        return values(quantity.scrap_prediction(spark, input_dir))[-1][-3:]

    assert get_last_prediction([1, 1, 2]) == (1.33, 0.67, "SCRAP_ALERT")
    assert get_last_prediction([4, 5, 6]) == (5.0, 1.0, "NORMAL")


def test_zscores_are_computed_per_group_and_null_for_constant_series(spark):
    rows = [
        (line, at(days=day).date(), 900 if (line, day) == (1, 5) else 100)
        for line in (1, 2)
        for day in range(20)
    ]
    daily_df = create_df(
        spark, "line INT, production_day DATE, total_production BIGINT", rows
    )
    scored_df = anomalies.production_zscore_anomalies(daily_df, by=["line"])
    assert values(scored_df.select("line", "z_score", "anomaly_flag").distinct()) == [
        (1, -0.22, "NORMAL"),
        (1, 4.25, "ANOMALY"),
        (2, None, "NORMAL"),
    ]


def test_oee_on_band_boundary_counts_in_both_bands(spark):
    schema = "production_day DATE, station_id INT, station_name STRING, oee_pct DOUBLE"
    daily_df = create_df(
        spark,
        schema,
        [(at().date(), id, "Press", oee) for id, oee in enumerate([10.0, 50.0])],
    )
    daily_df = daily_df.selectExpr(
        "*", "1 AS availability_pct", "1 AS performance_pct", "1 AS quality_pct"
    )
    checks_df = audit.oee_control_checks(daily_df)
    assert values(
        checks_df, "total_rows", "very_low_rows", "low_rows", "normal_rows"
    ) == [(2, 1, 2, 1)]


def test_first_pass_yield_uses_first_booking_per_unit_and_station(spark, land):
    visits = [
        (1, 1, "pass"),
        (1, 2, "pass"),
        (1, 2, "scrap"),
        (2, 1, "fail"),
        (2, 1, "pass"),
        (3, 1, None),
    ]
    bookings = [
        booking(
            id, outcome, workorder_id=1, serial_number_id=unit_id, station_id=station_id
        )
        for id, (unit_id, station_id, outcome) in enumerate(visits)
    ]
    assert values(mart.first_pass_yield(spark, land(bookings=bookings))) == [
        (1, 3, 1, 2, 1, 33.33)
    ]
