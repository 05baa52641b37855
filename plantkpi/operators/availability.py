"""Station availability, performance and reliability (MTBF, MTTR) metrics.

Functions that take ``class_totals`` feed the counter-based reports; those that take the state
``history`` feed the mart. The two interpret condition ids differently, so each has its own code lists.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.functions.clock import SECONDS_PER_HOUR
from plantkpi.functions.exact import (
    MICROS_PER_HOUR,
    hours,
    to_hundredths,
    percent,
    percent_product,
    ratio,
)
from plantkpi.operators.keys import STATION_DAY_KEY
from plantkpi.operators.lookups import with_station_name

# Condition ids as interpreted by the mart.
RUN_CODE = 17
FAILURE_CODE = 10
UNAVAILABLE_CODES = (8, 12, 16)

TIMED_CLASSES = ("run", "breakdown", "setup", "micro_stop", "waiting")


def class_time_by_station(class_totals: DataFrame) -> DataFrame:
    """Pivot each station's positive durations into one ``<class>_us`` column per class and add ``failure_count``.

    ``planned_production_us`` covers everything except planned stops, including unclassified time.
    """
    conditions = {name: f"condition_class = '{name.upper()}'" for name in TIMED_CLASSES}
    conditions["planned_production"] = "condition_class != 'PLANNED_STOP'"
    return (
        class_totals.filter("positive_events > 0")
        .groupBy("station_id")
        .agg(
            F.expr(
                f"sum(if({conditions['breakdown']}, positive_events, 0)) AS failure_count"
            ),
            *(
                F.expr(f"sum(if({condition}, positive_us, 0)) AS {name}_us")
                for name, condition in conditions.items()
            ),
        )
    )


def availability_reliability(class_totals: DataFrame) -> DataFrame:
    """Compute each station's availability both as a share of planned time and from MTBF and MTTR.

    Reliability metrics are null for stations with no failures. Machine efficiency is the same ratio as
    availability, but computed from the rounded hours.
    """
    failure_count = "nullif(failure_count, 0)"
    mean_hours_divisor = f"{failure_count} * {MICROS_PER_HOUR}BD"
    run_plus_repair_us = "if(failure_count > 0, run_us + breakdown_us, NULL)"
    # run/planned - run/(run + repair), over a common denominator so that it is rounded only once.
    availability_gap = percent_product(
        ("run_us", "planned_production_us"),
        (f"{run_plus_repair_us} - planned_production_us", run_plus_repair_us),
    )
    report = class_time_by_station(class_totals).select(
        "station_id",
        "failure_count",
        *(
            hours(f"{name}_us").alias(f"{name}_hours")
            for name in ("planned_production", *TIMED_CLASSES)
        ),
        percent("run_us", "planned_production_us").alias("availability_oee_pct"),
        ratio("run_us", mean_hours_divisor).alias("mtbf_hours"),
        ratio("breakdown_us", mean_hours_divisor).alias("mttr_hours"),
        percent("run_us", run_plus_repair_us).alias("availability_reliability_pct"),
        ratio(failure_count, "run_us", places=4, times=MICROS_PER_HOUR).alias(
            "failure_rate_per_hour"
        ),
        availability_gap.alias("availability_gap_pct"),
    )
    efficiency = percent(
        to_hundredths("run_hours"), to_hundredths("planned_production_hours")
    )
    return report.withColumn("machine_efficiency_pct", efficiency)


def state_distribution(class_totals: DataFrame) -> DataFrame:
    """Sum hours per station and condition class, including only intervals with a positive duration."""
    positive_totals = class_totals.filter("positive_events > 0")
    return positive_totals.groupBy("station_id", "condition_class").agg(
        hours("sum(positive_us)").alias("total_hours")
    )


def performance_rate(class_totals: DataFrame) -> DataFrame:
    """Compute run time as a percentage of run plus micro-stop time per station; null if either is missing."""
    station_totals = class_totals.groupBy("station_id").agg(
        F.expr("sum(duration_us) FILTER (WHERE condition_class = 'RUN') AS run_us"),
        F.expr(
            "sum(duration_us) FILTER (WHERE condition_class = 'MICRO_STOP') AS micro_stop_us"
        ),
    )
    return station_totals.select(
        "station_id",
        hours("run_us").alias("run_hours"),
        hours("micro_stop_us").alias("micro_stop_hours"),
        percent("run_us", "run_us + micro_stop_us").alias("performance_rate_pct"),
    )


def availability_daily(
    history: DataFrame, unavailable_codes: Collection[int] = UNAVAILABLE_CODES
) -> DataFrame:
    """Compute the fraction of recorded time not spent in ``unavailable_codes`` states, per station and day."""
    operating_seconds = F.when(
        F.col("condition_id").isin(*unavailable_codes), 0
    ).otherwise(F.col("duration_seconds"))
    daily_totals = history.groupBy(*STATION_DAY_KEY).agg(
        F.sum(operating_seconds).alias("operating_seconds"),
        F.sum("duration_seconds").alias("recorded_seconds"),
    )
    return daily_totals.filter("recorded_seconds > 0").select(
        *STATION_DAY_KEY,
        ratio("operating_seconds", SECONDS_PER_HOUR).alias("operating_time"),
        ratio("recorded_seconds", SECONDS_PER_HOUR).alias("planned_time"),
        ratio("operating_seconds", "recorded_seconds", places=4).alias(
            "availability_rate"
        ),
    )


def mtbf_mttr(
    history: DataFrame,
    run_code: int = RUN_CODE,
    failure_code: int = FAILURE_CODE,
    interval_count_expr: str = "1",
) -> DataFrame:
    """Compute each station's MTBF and MTTR from its rounded run and breakdown hours.

    For pre-aggregated input, set ``interval_count_expr`` to the column holding each row's interval count.
    """
    is_run = f"condition_id = {run_code}"
    is_failure = f"condition_id = {failure_code}"
    station_totals = (
        history.filter(f"{is_run} OR {is_failure}")
        .groupBy("station_id")
        .agg(
            ratio(f"sum(if({is_run}, duration_seconds, 0))", SECONDS_PER_HOUR).alias(
                "run_time_hours"
            ),
            F.expr(f"sum(if({is_failure}, {interval_count_expr}, 0)) AS failure_count"),
            ratio(
                f"sum(if({is_failure}, duration_seconds, NULL))", SECONDS_PER_HOUR
            ).alias("breakdown_time_hours"),
        )
    )
    return station_totals.withColumns(
        {
            "mtbf_hours": ratio(to_hundredths("run_time_hours"), "100 * failure_count"),
            "mttr_hours": ratio(
                to_hundredths("breakdown_time_hours"), "100 * failure_count"
            ),
        }
    )


def mtbf_kpi(reliability: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station's name, run hours, failure count and MTBF from the output of ``mtbf_mttr``."""
    enriched = with_station_name(reliability, stations)
    return enriched.select(
        "station_id", "station_name", "run_time_hours", "failure_count", "mtbf_hours"
    )


def mttr_kpi(reliability: DataFrame) -> DataFrame:
    """Return repair hours, repair count and MTTR for each station with at least one failure."""
    return reliability.filter("failure_count > 0").selectExpr(
        "station_id",
        "breakdown_time_hours AS repair_time_hours",
        "failure_count AS repair_count",
        "mttr_hours",
    )
