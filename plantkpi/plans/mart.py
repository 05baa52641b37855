"""Data mart jobs: the full build (master data, history tables and reports) and the single-table jobs."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plantkpi.operators import (
    availability,
    bookings,
    cycle_times,
    diagnosis,
    downtime,
    intervals,
    losses,
    oee,
    orders,
    quality,
)
from plantkpi.plans import loads
from plantkpi.plans.steps import (
    publish_table,
    build_replace_steps,
    run_concurrently,
    compute_control_totals,
)
from plantkpi.plant import Plant
from plantkpi.settings import RUN_TIME
from plantkpi.sources.scratch import materialize
from plantkpi.sources.sinks import insert_if_absent
from plantkpi.sources.warehouse import Warehouse

RELIABILITY_TABLE = "reliability_diagnostic_kpi"

CONTROL_COLUMNS = {
    "load_plant_dimensions": None,
    "load_failure_types": None,
    "load_work_orders": "workorder_qty",
    "load_active_workorders": "state",
    "load_state_intervals": "duration_seconds",
    "load_bookings": "process_layer",
    "cycle_time_by_station": "avg_real_cycle_time",
    "station_summary": "yield_pct",
    "defect_rate_by_station": "defect_rate_pct",
    "line_quality_daily": "good_qty",
    "availability_daily": "availability_rate",
    "pareto_daily_mixed": "cumulative_pct",
    "station_mtbf_mttr": "mtbf_hours",
    "downtime_by_code": "downtime_minutes",
    "failure_ranking": "failure_count",
    "scrap_by_day": "scrap_rate_pct",
    "yield_by_day": "yield_pct",
    "oee_daily_trend": "oee_pct",
}


def mart_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the mart, rebuild its twelve reports, and return a row count and control total for each table.

    Master data is validated and written before the facts, and the reports are built from the loaded tables.
    All tables are published in a single release.
    """
    plant = Plant(spark, input_dir)
    with Warehouse(spark, output_dir) as warehouse:
        _load_master_data(plant, warehouse, run_time)
        _load_facts(plant, warehouse)
        run_concurrently(
            spark, build_replace_steps(warehouse, _build_reports(warehouse))
        )
    return compute_control_totals(warehouse, CONTROL_COLUMNS)


def availability_daily(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of daily operating time and availability per station."""
    report_df = availability.availability_daily(Plant(spark, input_dir).state_history)
    return publish_table(report_df, output_dir, "availability_daily")


def oee_daily_trend(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the mart's daily OEE trend and the availability and performance tables derived from it."""
    with Warehouse(spark, output_dir) as warehouse:
        warehouse.replace("oee_daily_trend", Plant(spark, input_dir).daily_trend)
        trend_df = warehouse.read("oee_daily_trend")
        factor_tables = {
            "availability_kpi": oee.availability_kpi(trend_df),
            "performance_kpi": oee.performance_kpi(trend_df),
        }
        run_concurrently(spark, build_replace_steps(warehouse, factor_tables))
    return trend_df


def reliability_diagnostic(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the table that classifies each station by MTBF and identifies its largest loss."""
    return publish_table(
        reliability_rows(Plant(spark, input_dir)), output_dir, RELIABILITY_TABLE
    )


def reliability_rows(plant: Plant) -> DataFrame:
    """Build the rows of the reliability diagnosis table."""
    mixed_losses = losses.daily_mixed_losses(plant.state_history, plant.bookings_by_day)
    return diagnosis.reliability_diagnostic(plant.reliability, mixed_losses)


def _load_master_data(plant: Plant, warehouse: Warehouse, run_time: datetime) -> None:
    steps = [
        partial(loads.store_plant_dimensions, plant, warehouse, run_time),
        partial(loads.store_new_failure_types, plant, warehouse),
        partial(insert_if_absent, warehouse, "load_work_orders", plant.orders, ["id"]),
    ]
    run_concurrently(plant.spark, steps)


def _load_facts(plant: Plant, warehouse: Warehouse) -> None:
    stations, conditions, work_orders = map(
        warehouse.read, ("stations", "machine_conditions", "load_work_orders")
    )
    history_df = intervals.state_history(
        plant.landed("machine_condition_data"), stations, conditions
    )
    assignments = orders.valid_assignments(
        plant.landed("active_workorders"), work_orders, stations
    )
    steps = [
        partial(loads.store_new_bookings, plant.landed("bookings"), warehouse),
        partial(warehouse.replace, "load_state_intervals", history_df, by_day=True),
        partial(
            insert_if_absent, warehouse, "load_active_workorders", assignments, ["id"]
        ),
    ]
    run_concurrently(plant.spark, steps)


def _build_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    bookings_df = warehouse.read("load_bookings")
    history_df = warehouse.read("load_state_intervals")
    line_stations = warehouse.read("line_stations")
    lines = warehouse.read("production_lines")
    booking_totals = materialize(bookings.aggregate_bookings(bookings_df))
    return {
        "oee_daily_trend": oee.oee_daily_trend(history_df, booking_totals),
        "pareto_daily_mixed": losses.pareto_daily_mixed(
            losses.daily_mixed_losses(history_df, booking_totals)
        ),
        "availability_daily": availability.availability_daily(history_df),
        "station_mtbf_mttr": availability.mtbf_mttr(history_df),
        "downtime_by_code": downtime.downtime_by_code(history_df),
        "failure_ranking": quality.failure_ranking(
            bookings_df, warehouse.read("failure_groups")
        ),
        "line_quality_daily": quality.line_quality_daily(
            booking_totals, line_stations, lines
        ),
        "cycle_time_by_station": cycle_times.cycle_time_by_station(booking_totals),
        "station_summary": quality.station_summary(booking_totals),
        "defect_rate_by_station": quality.defect_rate_by_station(booking_totals),
        "scrap_by_day": quality.scrap_by_day(booking_totals),
        "yield_by_day": quality.yield_by_day(booking_totals),
    }
