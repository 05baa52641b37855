"""Work order history as a type 2 slowly changing dimension (SCD2), with a validity period per version."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantkpi.functions.clock import utc_day
from plantkpi.functions.text import parse_timestamp

TRACKED_COLUMNS = (
    "part_number",
    "workorder_qty",
    "status",
    "startdate",
    "deliverydate",
)


def extract_order_snapshots(raw_orders: DataFrame) -> DataFrame:
    """Return the parsed ``TRACKED_COLUMNS`` per order and batch, dropping exact duplicates."""
    parsed = raw_orders.withColumns(
        {name: parse_timestamp(name) for name in ("startdate", "deliverydate")}
    )
    return parsed.selectExpr(
        "id AS workorder_id", "created_at", *TRACKED_COLUMNS
    ).distinct()


def build_order_versions(snapshots: DataFrame) -> DataFrame:
    """Create a version for each order's first snapshot and for every snapshot that differs from the previous one.

    A version is valid until the next begins. ``delivery_shift_days`` is the change in delivery date since
    version 1. An order has at most one snapshot per batch, so the window partitions stay small.
    """
    tracked_values = F.struct(*TRACKED_COLUMNS)
    window = Window.partitionBy("workorder_id").orderBy("created_at")
    changes = snapshots.withColumn(
        "opens", ~tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
    ).filter("opens")
    delivery_day = utc_day("deliverydate")
    return changes.select(
        "workorder_id",
        F.row_number().over(window).alias("version_no"),
        F.col("created_at").alias("valid_from"),
        F.lead("created_at").over(window).alias("valid_to"),
        *TRACKED_COLUMNS,
        F.datediff(delivery_day, F.first(delivery_day).over(window)).alias(
            "delivery_shift_days"
        ),
    )


def orders_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each order that was valid at ``as_of``. Orders first ingested later are excluded."""
    return history.filter(
        (F.col("valid_from") <= as_of) & ~(F.col("valid_to") <= as_of).eqNullSafe(True)
    )
