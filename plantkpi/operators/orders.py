"""Load work orders and compute their delivery status and progress."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.functions.clock import utc_day
from plantkpi.functions.exact import percent
from plantkpi.functions.text import parse_id, parse_timestamp
from plantkpi.operators.keys import deduplicate_earliest, first_per_key
from plantkpi.operators.lookups import filter_by_foreign_key, join_lookup

ORDER_TIMESTAMP_COLUMNS = (
    "startdate",
    "deliverydate",
    "workplan_valid_from",
    "aps_planning_start_date",
    "aps_planning_stamp",
    "aps_planning_end_date",
)


def parse_work_orders(raw_orders: DataFrame) -> DataFrame:
    """Keep the earliest version of each order and parse its timestamps and site id. Unparseable values become null."""
    parsed_columns = {
        column: parse_timestamp(column) for column in ORDER_TIMESTAMP_COLUMNS
    } | {"site_id": parse_id("site_id")}
    return (
        deduplicate_earliest(raw_orders).withColumns(parsed_columns).drop("created_at")
    )


def valid_assignments(
    raw_assignments: DataFrame, work_orders: DataFrame, stations: DataFrame
) -> DataFrame:
    """Filter to assignments whose order and station exist, then keep the earliest version of each."""
    valid = filter_by_foreign_key(
        filter_by_foreign_key(raw_assignments, "workorder_id", work_orders),
        "station_id",
        stations,
    )
    return deduplicate_earliest(valid).select(
        "id", "workorder_id", "station_id", "state"
    )


def join_order_assignments(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per assignment of a known order to a station, with the order's quantity and dates."""
    order_columns = ["workorder_qty", "startdate", "deliverydate", "status"]
    lookup = orders.selectExpr("id AS workorder_id", "workorder_no", *order_columns)
    return join_lookup(assignments, lookup, "workorder_id", "inner").selectExpr(
        "id AS assignment_id",
        "workorder_id",
        "workorder_no",
        "station_id",
        *order_columns
    )


def with_delivery_status(order_assignments: DataFrame, today: date) -> DataFrame:
    """Add ``planning_status`` and ``delay_days``. An order with no delivery date is ``DELAYED`` by 0 days."""
    days_overdue = F.datediff(F.lit(today), utc_day("deliverydate"))
    return order_assignments.withColumns(
        {
            "planning_status": F.when(days_overdue <= 0, "ON_TIME").otherwise(
                "DELAYED"
            ),
            "delay_days": F.greatest(days_overdue, F.lit(0)),
        }
    )


def schedule_adherence(delivery_status: DataFrame) -> DataFrame:
    """Compute the percentage of on-time assignments per station, plus a plant-level row that is always present.

    An order with no delivery date counts as neither on time nor delayed. On the plant row, ``total_orders``
    is the number of stations, while the percentage is computed over all their assignments.
    """
    per_station = delivery_status.groupBy("station_id").agg(
        F.expr("count(*) AS assignments"),
        F.expr("count_if(planning_status = 'ON_TIME') AS orders_on_time"),
        F.expr("count_if(delay_days > 0) AS delayed_orders"),
    )
    station_rows = per_station.selectExpr(
        "*", "'station' AS row_kind", "assignments AS total_orders"
    )
    plant_row = per_station.selectExpr(
        "'plant' AS row_kind",
        "count(*) AS total_orders",
        "sum(assignments) AS assignments",
        "sum(orders_on_time) AS orders_on_time",
        "sum(delayed_orders) AS delayed_orders",
    )
    return station_rows.unionByName(plant_row, allowMissingColumns=True).select(
        "row_kind",
        "station_id",
        "total_orders",
        "orders_on_time",
        "delayed_orders",
        percent("orders_on_time", "assignments").alias("planning_respect_pct"),
    )


def order_progress(
    orders: DataFrame, assignments: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compare each assigned order's latest counter reading with its plan. A null ``event_time`` sorts as latest."""
    latest_readings = first_per_key(
        readings, ["workorder_id"], [F.desc_nulls_first("event_time"), "quality_id"]
    )
    actuals = latest_readings.selectExpr(
        "workorder_id",
        "bigint(total_qty) AS actual_production",
        "bigint(scrap_qty) AS total_scrap",
        "bigint(rework_qty) AS total_rework",
        "bigint(total_qty) - scrap_qty - rework_qty AS good_qty",
    )
    return (
        orders.selectExpr(
            "id AS workorder_id", "workorder_no", "workorder_qty AS planned_qty"
        )
        .join(assignments.select("workorder_id").distinct(), "workorder_id")
        .join(actuals, "workorder_id")
        .withColumns(
            {
                "quality_rate_pct": percent("good_qty", "actual_production"),
                "production_adherence_pct": percent("actual_production", "planned_qty"),
            }
        )
    )
