"""Audit metrics for checking load completeness and KPI plausibility."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.functions.clock import SECONDS_PER_HOUR, micros_between, utc_day
from plantkpi.functions.exact import MICROS_PER_HOUR, hours, ratio
from plantkpi.operators.keys import union_all
from plantkpi.operators.oee import RATE_COLUMNS

# Daily OEE bands. BETWEEN is inclusive, so a value of exactly 10 or 50 is counted in two bands.
OEE_BANDS = {
    "zero_rows": "oee_pct = 0",
    "very_low_rows": "oee_pct BETWEEN 0.01 AND 10",
    "low_rows": "oee_pct BETWEEN 10 AND 50",
    "normal_rows": "oee_pct BETWEEN 50 AND 85",
    "excellent_rows": "oee_pct > 85",
}


def control_totals(
    tables: Mapping[str, DataFrame], control_columns: Mapping[str, str | None]
) -> DataFrame:
    """Return each table's ``row_count`` and the sum of its control column, if it has one.

    Empty tables are included. Values are summed as decimals, so the total does not depend on row order.
    """
    spark = next(iter(tables.values())).sparkSession
    table_names = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(tables))).alias("table_name")
    )
    dfs = [table_names.selectExpr("table_name", "false AS is_row", "NULL AS value")]
    for name, df in tables.items():
        value_expr = (
            f"CAST({control_columns.get(name) or 'NULL'} AS DECIMAL(38, 12)) AS value"
        )
        dfs.append(
            df.selectExpr(f"'{name}' AS table_name", "true AS is_row", value_expr)
        )
    agg_exprs = ["count_if(is_row) AS row_count", "double(sum(value)) AS control_total"]
    return union_all(dfs).groupBy("table_name").agg(*map(F.expr, agg_exprs))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each table, including empty tables."""
    return control_totals(tables, {}).drop("control_total")


def source_coverage(bookings: DataFrame, states: DataFrame) -> DataFrame:
    """Count the rows and stations in each source, and the stations that have bookings but no states."""
    booking_counts = bookings.groupBy("station_id").agg(F.count("*").alias("bookings"))
    state_counts = states.groupBy("station_id").agg(F.count("*").alias("states"))
    return booking_counts.join(state_counts, "station_id", "full").selectExpr(
        "zeroifnull(sum(states)) AS mcd_count",
        "count(states) AS mcd_stations",
        "zeroifnull(sum(bookings)) AS bookings_count",
        "count(bookings) AS bookings_stations",
        "count_if(states IS NULL) AS uncovered_stations",
    )


def ingestion_delays(df: DataFrame, event_time_col: str) -> DataFrame:
    """Return ingestion delay statistics and the latest ingestion time for each event day.

    A row is late if it was ingested more than 24 hours after its event, and so missed that day's refresh.
    """
    with_delay = df.withColumn("delay_us", micros_between(event_time_col, "created_at"))
    return with_delay.groupBy(utc_day(event_time_col).alias("production_day")).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count_if(delay_us > {24 * MICROS_PER_HOUR}) AS late_rows"),
        ratio("sum(delay_us)", f"count(*) * {MICROS_PER_HOUR}BD").alias(
            "mean_delay_hours"
        ),
        hours("max(delay_us)").alias("max_delay_hours"),
        F.expr("max(created_at) AS last_landed_at"),
    )


def oee_control_checks(daily_oee: DataFrame) -> DataFrame:
    """Summarize daily OEE in one row: completeness, station and date coverage, and counts per OEE band."""
    is_complete = " AND ".join(f"{rate} > 0" for rate in RATE_COLUMNS)
    return daily_oee.selectExpr(
        "count(*) AS total_rows",
        f"count_if({is_complete}) AS complete_rows",
        "count(DISTINCT station_name) AS station_names",
        "count(DISTINCT station_id) AS station_ids",
        "count(DISTINCT production_day) AS day_count",
        "min(production_day) AS first_day",
        "max(production_day) AS last_day",
        *(f"count_if({condition}) AS {band}" for band, condition in OEE_BANDS.items()),
    )


def station_day_audit(history: DataFrame) -> DataFrame:
    """Sum state durations per station and start day. Overlaps are not merged, so totals can exceed 24 hours."""
    return history.groupBy("station_id", "production_day").agg(
        F.expr("count(*) AS nb_rows"),
        F.expr("sum(duration_seconds) AS total_seconds"),
        ratio("sum(duration_seconds)", SECONDS_PER_HOUR).alias("total_hours"),
        F.expr("max(duration_seconds) AS max_duration_s"),
    )


def failure_booking_counts(bookings: DataFrame, failure_types: DataFrame) -> DataFrame:
    """Count bookings per failure id, adding the failure code and description where the id matches."""
    usage_counts = (
        bookings.filter("failed_id IS NOT NULL")
        .groupBy("failed_id")
        .agg(F.count("*").alias("usage_count"))
    )
    enriched = usage_counts.join(
        failure_types.withColumnRenamed("failure_type_id", "failed_id"),
        "failed_id",
        "left",
    )
    return enriched.select(
        "failed_id", "failure_type_code", "failure_type_desc", "usage_count"
    )


def filter_failure_types_by_description(
    failure_types: DataFrame, description: str
) -> DataFrame:
    """Return the failure types whose description exactly matches ``description``."""
    matching = failure_types.filter(F.col("failure_type_desc") == description)
    return matching.select("failure_type_id", "failure_type_code", "failure_type_desc")


def reported_stations(kpi: DataFrame) -> DataFrame:
    """Return the distinct station ids in a KPI table, in ascending order."""
    return kpi.select("station_id").distinct().orderBy("station_id")
