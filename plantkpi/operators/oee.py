"""Overall equipment effectiveness (availability x performance x quality), in three definitions.

* ``oee_daily`` (dashboard): uses labelled states, bookings and an ideal cycle time.
* ``oee_daily_trend`` (mart): uses coded states split at midnight, and bookings.
* ``oee_by_station`` (counter-based): uses classified states and counter readings, over all time.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantkpi.functions.exact import (
    MICROS_PER_SECOND,
    hours,
    to_hundredths,
    percent,
    percent_product,
)
from plantkpi.operators.availability import RUN_CODE, class_time_by_station
from plantkpi.operators.bookings import MatchMode, aggregate_outcome_counts
from plantkpi.operators.intervals import slice_at_midnight
from plantkpi.operators.keys import STATION_KEY, STATION_DAY_KEY, sum_by
from plantkpi.operators.lookups import with_station_name

IDEAL_CYCLE_SECONDS = 30
RATE_COLUMNS = ["availability_pct", "performance_pct", "quality_pct", "oee_pct"]
DAILY_COLUMNS = [*STATION_DAY_KEY, "station_name", *RATE_COLUMNS, "quality_missing"]

# State labels that the dashboard counts as productive time and as planned stops.
PRODUCTIVE_LABELS = ("Running", "Micro Stop")
PLANNED_STOP_LABELS = (
    "Cleaning",
    "Setup",
    "Preventive Maintenance",
    "Inventory Check",
    "Meeting",
    "Material Check",
    "Trial & Pilot Run",
    "Calibration",
    "Fire Drills",
    "No Production & Break",
)

# Condition ids for each time category in the mart's trend.
TREND_CODES = {
    "run_time": (RUN_CODE,),
    "micro_stop": (5,),
    "planned_stop": (8, 11, 16),
    "breakdown": (10,),
}


def oee_duration_columns(
    productive_labels: Collection[str] = PRODUCTIVE_LABELS,
    planned_stop_labels: Collection[str] = PLANNED_STOP_LABELS,
) -> dict[str, Column]:
    """Return the per-row expressions for ``productive_us`` (null if not productive) and ``scheduled_us``."""
    label = F.col("condition_type")
    duration = F.col("duration_us")
    return {
        "productive_us": F.when(label.isin(*productive_labels), duration),
        "scheduled_us": F.when(label.isin(*planned_stop_labels), 0).otherwise(duration),
    }


def station_days(
    booking_totals: DataFrame,
    state_durations: DataFrame,
    duration_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Full outer join booking counts and summed state durations by station and day.

    ``state_durations`` has a label and ``duration_us`` per station and day, as individual states or as totals.
    ``duration_columns`` are the expressions to sum over it, ``oee_duration_columns()`` by default.
    """
    agg_exprs = [
        F.sum(expr).alias(name)
        for name, expr in (duration_columns or oee_duration_columns()).items()
    ]
    daily_durations = state_durations.groupBy(*STATION_DAY_KEY).agg(*agg_exprs)
    return aggregate_outcome_counts(
        booking_totals, STATION_DAY_KEY, MatchMode.EXACT
    ).join(daily_durations, STATION_DAY_KEY, "full")


def with_oee_rates(
    daily_totals: DataFrame, ideal_cycle_seconds: float = IDEAL_CYCLE_SECONDS
) -> DataFrame:
    """Add the dashboard's four rates to the output of ``station_days``.

    Availability and performance are capped at 100, and default to 100 when undefined. Quality and OEE
    are null when there are no bookings.
    """
    ideal_us = f"total_bookings * {round(ideal_cycle_seconds * MICROS_PER_SECOND)}BD"
    availability = _capped_fraction("productive_us", "scheduled_us")
    performance = _capped_fraction(ideal_us, "productive_us")
    quality = ("good_count", "total_bookings")
    return daily_totals.withColumns(
        {
            "availability_pct": percent(*availability),
            "performance_pct": percent(*performance),
            "quality_pct": percent(*quality),
            "oee_pct": percent_product(availability, performance, quality),
            "quality_missing": F.isnull("total_bookings"),
        }
    )


def oee_daily(
    daily_totals: DataFrame,
    stations: DataFrame,
    ideal_cycle_seconds: float = IDEAL_CYCLE_SECONDS,
) -> DataFrame:
    """Build the dashboard's OEE table from the output of ``station_days``."""
    return with_station_name(
        with_oee_rates(daily_totals, ideal_cycle_seconds), stations
    ).select(DAILY_COLUMNS)


def oee_daily_trend(
    history: DataFrame,
    booking_totals: DataFrame,
    codes: Mapping[str, Collection[int]] = TREND_CODES,
) -> DataFrame:
    """Compute the mart's OEE for each station and day that has state time. Undefined rates default to 0."""
    condition_id = F.col("condition_id")
    duration = F.expr("CAST(to_us - from_us AS DECIMAL(18, 0))")
    duration_columns = {"total_time": duration}
    duration_columns |= {
        category: F.when(condition_id.isin(*ids), duration).otherwise(0)
        for category, ids in codes.items()
    }
    agg_exprs = [
        F.sum(expr).alias(f"{category}_us")
        for category, expr in duration_columns.items()
    ]
    daily_durations = (
        slice_at_midnight(history).groupBy(*STATION_DAY_KEY).agg(*agg_exprs)
    )
    counts = aggregate_outcome_counts(
        booking_totals, STATION_DAY_KEY, MatchMode.TRIMMED_ANY_CASE
    )
    daily_totals = daily_durations.join(counts, STATION_DAY_KEY, "left").fillna(
        0, ["total_bookings", "good_count"]
    )

    factors = {
        "availability_pct": ("run_time_us", "total_time_us - planned_stop_us"),
        "performance_pct": ("run_time_us", "run_time_us + micro_stop_us"),
        "quality_pct": ("good_count", "total_bookings"),
    }
    return daily_totals.select(
        *STATION_DAY_KEY,
        *(
            hours(f"{category}_us").alias(f"{category}_hours")
            for category in duration_columns
        ),
        "total_bookings",
        "good_count",
        *(
            F.zeroifnull(percent(*fraction)).alias(name)
            for name, fraction in factors.items()
        ),
        F.zeroifnull(percent_product(*factors.values())).alias("oee_pct"),
    )


def availability_kpi(trend: DataFrame) -> DataFrame:
    """Select availability and the related hour columns from ``oee_daily_trend``."""
    hour_columns = [
        "run_time_hours",
        "micro_stop_hours",
        "breakdown_hours",
        "planned_stop_hours",
    ]
    return trend.select(*STATION_DAY_KEY, *hour_columns, "availability_pct")


def performance_kpi(trend: DataFrame) -> DataFrame:
    """Select performance and the related hour columns from ``oee_daily_trend``."""
    return trend.select(
        *STATION_DAY_KEY, "run_time_hours", "micro_stop_hours", "performance_pct"
    )


def oee_by_station(class_totals: DataFrame, reading_totals: DataFrame) -> DataFrame:
    """Compute counter-based OEE, the product of the rounded rates, for each station present in both inputs."""
    quantities = sum_by(
        reading_totals, STATION_KEY, ["total_production", "total_scrap", "total_rework"]
    )
    good_qty_expr = "total_production - total_scrap - total_rework"
    time_categories = ("planned_production", "run", "breakdown", "micro_stop")
    report = (
        class_time_by_station(class_totals)
        .join(quantities, "station_id")
        .select(
            "station_id",
            *(
                hours(f"{category}_us").alias(f"{category}_hours")
                for category in time_categories
            ),
            percent("run_us", "planned_production_us").alias("availability_oee_pct"),
            percent("run_us", "run_us + micro_stop_us").alias("performance_rate_pct"),
            "total_production",
            F.expr("total_scrap AS scrap_qty"),
            F.expr("total_rework AS rework_qty"),
            F.expr(f"{good_qty_expr} AS good_qty"),
            percent(good_qty_expr, "total_production").alias("quality_rate_pct"),
        )
    )
    rate_columns = ("availability_oee_pct", "performance_rate_pct", "quality_rate_pct")
    basis_points = {f"_{rate}": to_hundredths(rate) for rate in rate_columns}
    oee_pct = percent_product(*((name, "10000") for name in basis_points))
    return (
        report.withColumns(basis_points)
        .withColumn("trs_oee_pct", oee_pct)
        .drop(*basis_points)
    )


def _capped_fraction(numerator: str, denominator: str) -> tuple[str, str]:
    """Return SQL for the fraction if it is defined and below 1, otherwise 1/1. Handles negative durations."""
    is_below_one = f"sign({denominator} - {numerator}) * sign({denominator}) > 0"
    return (
        f"if({is_below_one}, {numerator}, 1)",
        f"if({is_below_one}, {denominator}, 1)",
    )
