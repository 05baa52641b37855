"""Batch job that builds the counter-based OEE, loss, planning, period and anomaly reports from states and readings."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plantkpi.operators import (
    anomalies,
    availability,
    losses,
    master_data,
    oee,
    orders,
    production,
    states,
)
from plantkpi.operators.keys import STATION_KEY
from plantkpi.plans.steps import (
    build_replace_steps,
    run_concurrently,
    compute_control_totals,
)
from plantkpi.plant import Plant
from plantkpi.settings import TODAY
from plantkpi.sources.scratch import materialize
from plantkpi.sources.sinks import insert_if_absent, upsert
from plantkpi.sources.warehouse import Warehouse

CLASSES_TABLE = "condition_classes"
RATES_TABLE = "nominal_rates"

CONTROL_COLUMNS = {
    "availability_reliability": "availability_oee_pct",
    "state_distribution": "total_hours",
    "performance_rate": "performance_rate_pct",
    "quality_by_station": "good_qty",
    "oee_by_station": "trs_oee_pct",
    "pareto_global": "loss_hours",
    "pareto_by_station": "loss_hours",
    "workorder_status": "delay_days",
    "schedule_adherence": "planning_respect_pct",
    "quality_by_line": "good_qty",
    "workorder_analysis": "actual_production",
    "production_by_period": "total_production",
    "production_anomaly_zscore": "std_production",
    "production_anomaly_iqr": "iqr",
    "production_anomaly_moving_average": "moving_avg",
    "scrap_prediction": "predicted_scrap_rate_j1",
}


def quantity_reports_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Overwrite the sixteen counter-based reports and return a row count and control total for each.

    The reports use the stored class lookup and nominal rates. Manual corrections to the class lookup
    are preserved, while rates are upserted from the station master.
    """
    plant = Plant(spark, input_dir)
    with Warehouse(spark, output_dir) as warehouse:
        class_totals, reading_totals, *_ = run_concurrently(
            spark,
            [
                partial(_materialize_class_totals, plant, warehouse),
                lambda: materialize(
                    production.aggregate_readings(plant.landed("quality_data"))
                ),
                lambda: upsert(
                    warehouse,
                    RATES_TABLE,
                    master_data.nominal_rates(plant.stations),
                    STATION_KEY,
                ),
                partial(_write_order_reports, plant, warehouse, today),
            ],
        )
        reports = _build_reports(
            plant, class_totals, reading_totals, warehouse.read(RATES_TABLE)
        )
        run_concurrently(spark, build_replace_steps(warehouse, reports))
    return compute_control_totals(warehouse, CONTROL_COLUMNS)


def _materialize_class_totals(plant: Plant, warehouse: Warehouse) -> DataFrame:
    insert_if_absent(
        warehouse,
        CLASSES_TABLE,
        states.build_class_lookup(plant.spark).coalesce(1),
        ["condition_id"],
    )
    return materialize(
        states.class_totals(
            plant.landed("machine_condition_data"), warehouse.read(CLASSES_TABLE)
        )
    )


def _write_order_reports(plant: Plant, warehouse: Warehouse, today: date) -> None:
    reports = {
        "workorder_status": orders.with_delivery_status(
            orders.join_order_assignments(plant.orders, plant.assignments), today
        ),
        "workorder_analysis": orders.order_progress(
            plant.orders, plant.assignments, plant.landed("quality_data")
        ),
    }
    run_concurrently(plant.spark, build_replace_steps(warehouse, reports))
    warehouse.replace(
        "schedule_adherence",
        orders.schedule_adherence(warehouse.read("workorder_status")),
    )


def _build_reports(
    plant: Plant, class_totals: DataFrame, readings: DataFrame, rates: DataFrame
) -> dict[str, DataFrame]:
    daily_production = production.aggregate_daily_production(readings)
    return {
        "availability_reliability": availability.availability_reliability(class_totals),
        "state_distribution": availability.state_distribution(class_totals),
        "performance_rate": availability.performance_rate(class_totals),
        "oee_by_station": oee.oee_by_station(class_totals, readings),
        "pareto_global": losses.pareto_global(class_totals, readings, rates),
        "pareto_by_station": losses.pareto_by_station(class_totals, readings),
        "quality_by_station": production.quality_by_station(readings),
        "quality_by_line": production.quality_by_line(
            readings, plant.line_stations, plant.lines
        ),
        "production_by_period": production.production_by_period(readings),
        "production_anomaly_zscore": anomalies.production_zscore_anomalies(
            daily_production
        ),
        "production_anomaly_iqr": anomalies.production_iqr_anomalies(daily_production),
        "production_anomaly_moving_average": anomalies.production_moving_average_anomalies(
            daily_production
        ),
        "scrap_prediction": anomalies.scrap_prediction(daily_production),
    }
