"""Output, scrap and rework from counter readings, by station, line and period.

All readings are included, even duplicate and negative ones. ``totals`` is the output of ``aggregate_readings``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.functions.exact import percent, ratio
from plantkpi.operators.keys import STATION_KEY, STATION_DAY_KEY, sum_by

QUANTITY_COLUMNS = ["total_production", "total_scrap", "total_rework", "good_qty"]
PERIOD_STARTS = {
    "day": "production_day",
    "week": "trunc(production_day, 'week')",
    "month": "trunc(production_day, 'month')",
}


def aggregate_readings(
    readings: DataFrame, group_by: Sequence[str] = tuple(STATION_DAY_KEY)
) -> DataFrame:
    """Compute the four ``QUANTITY_COLUMNS`` per ``group_by``, which defaults to station and day.

    Sums ignore nulls, so a reading with a null in any of its three counts adds nothing to ``good_qty``.
    """
    return (
        readings.withColumn("production_day", F.expr("date(event_time)"))
        .groupBy(*group_by)
        .agg(
            F.expr("sum(total_qty) AS total_production"),
            F.expr("sum(scrap_qty) AS total_scrap"),
            F.expr("sum(rework_qty) AS total_rework"),
            F.expr("sum(bigint(total_qty) - scrap_qty - rework_qty) AS good_qty"),
        )
    )


def quality_by_station(totals: DataFrame) -> DataFrame:
    """Compute each station's quantities, with good, scrap and rework as percentages of its output."""
    rate_columns = {
        "quality_rate_pct": percent("good_qty", "total_production"),
        "scrap_rate_pct": percent("total_scrap", "total_production"),
        "rework_rate_pct": percent("total_rework", "total_production"),
    }
    per_station = sum_by(totals, STATION_KEY, QUANTITY_COLUMNS).withColumns(
        rate_columns
    )
    return per_station.withColumnsRenamed(
        {"total_scrap": "scrap", "total_rework": "rework"}
    )


def quality_by_line(
    totals: DataFrame, line_stations: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute each line's quantities and rates. A station counts in full on every line it serves."""
    per_line = sum_by(
        totals.join(line_stations, "station_id"), ["line_id"], QUANTITY_COLUMNS
    )
    return per_line.join(lines, "line_id").select(
        "line_id",
        "line_name",
        *QUANTITY_COLUMNS,
        percent("good_qty", "total_production").alias("line_quality_rate_pct"),
        percent("total_scrap", "total_production").alias("line_scrap_rate_pct"),
    )


def production_by_period(
    totals: DataFrame,
    period_kinds: Sequence[str] = tuple(PERIOD_STARTS),
    hours_per_day: int = 24,
) -> DataFrame:
    """Compute plant-wide quantities and rates per day, week and month. Daily rows also include output per hour."""
    stack_args = ", ".join(f"'{kind}', {PERIOD_STARTS[kind]}" for kind in period_kinds)
    stacked = totals.selectExpr(
        f"stack({len(period_kinds)}, {stack_args}) AS (period_kind, period_start)",
        *QUANTITY_COLUMNS,
    )
    return sum_by(
        stacked, ["period_kind", "period_start"], QUANTITY_COLUMNS
    ).withColumns(
        {
            "quality_rate_pct": percent("good_qty", "total_production"),
            "scrap_rate_pct": percent("total_scrap", "total_production"),
            "units_per_hour": ratio(
                "if(period_kind = 'day', total_production, NULL)", hours_per_day
            ),
        }
    )


def aggregate_daily_production(totals: DataFrame) -> DataFrame:
    """Sum plant-wide output and scrap per day, excluding readings without a timestamp."""
    dated_totals = totals.filter("production_day IS NOT NULL")
    return sum_by(dated_totals, ["production_day"], ["total_production", "total_scrap"])
