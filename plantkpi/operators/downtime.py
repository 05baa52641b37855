"""Daily downtime by cause, derived from condition codes or state labels."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantkpi.functions.clock import SECONDS_PER_HOUR, SECONDS_PER_MINUTE
from plantkpi.functions.exact import hours, to_hundredths, minutes, ratio
from plantkpi.functions.rules import map_values
from plantkpi.operators.availability import RUN_CODE
from plantkpi.operators.keys import STATION_DAY_KEY
from plantkpi.operators.lookups import with_station_name

# Maps condition id to stop cause.
STOP_CAUSES = {
    5: "MICRO_STOP",
    6: "CLEANING",
    7: "RATE_DEVIATION",
    8: "SETUP",
    9: "PART_SHORTAGE",
    10: "BREAKDOWN",
    11: "PLANNED_MAINTENANCE",
    16: "NO_PRODUCTION_BREAK",
}
OTHER_STOP = "OTHER_STOP"

# State labels that do not count as downtime.
OPERATIONAL_LABELS = (
    "Running",
    "Micro Stop",
    "Waiting",
    "Cooling phase during molding",
    "Rate Deviation & Others",
)


def is_downtime(operational_labels: Collection[str] = OPERATIONAL_LABELS) -> Column:
    """Return a predicate for downtime states. Labels are matched exactly, and null labels never match."""
    return ~F.col("condition_type").isin(*operational_labels)


def downtime_by_code(
    history: DataFrame,
    causes: Mapping[int, str] = STOP_CAUSES,
    run_code: int = RUN_CODE,
) -> DataFrame:
    """Aggregate hours, minutes and event counts of non-running states by station, start day and cause."""
    cause = map_values("condition_id", causes, OTHER_STOP).alias("downtime_type")
    return (
        history.filter(f"condition_id != {run_code}")
        .groupBy("station_id", "production_day", cause)
        .agg(
            ratio("sum(duration_seconds)", SECONDS_PER_HOUR).alias("downtime_hours"),
            ratio("sum(duration_seconds)", SECONDS_PER_MINUTE).alias(
                "downtime_minutes"
            ),
            F.expr("count(*) AS downtime_events"),
        )
    )


def downtime_by_label(
    label_totals: DataFrame,
    stations: DataFrame,
    operational_labels: Collection[str] = OPERATIONAL_LABELS,
) -> DataFrame:
    """Return hours, minutes and event counts for each non-operational label, per station and start day."""
    return with_station_name(
        label_totals.filter(is_downtime(operational_labels)), stations
    ).select(
        *STATION_DAY_KEY,
        "station_name",
        F.expr("condition_type AS downtime_type"),
        hours("duration_us").alias("downtime_hours"),
        minutes("duration_us").alias("downtime_minutes"),
        F.expr("events AS downtime_events"),
    )


def main_downtime_alert(downtime: DataFrame) -> DataFrame:
    """Return the downtime type with the most reported hours, along with an alert message."""
    totals_by_type = downtime.groupBy("downtime_type").agg(
        F.sum(to_hundredths("downtime_hours")).alias("centihours")
    )
    top_type = totals_by_type.orderBy(F.desc("centihours"), "downtime_type").limit(1)
    totals = top_type.select(
        "downtime_type",
        F.expr("centihours / 100 AS total_hours"),
        ratio("centihours", 100, places=0, times=60)
        .cast("long")
        .alias("total_minutes"),
    )
    alert = F.format_string(
        "%s cost the plant the most time: %d minutes.", "downtime_type", "total_minutes"
    )
    return totals.withColumn("alert", alert)
