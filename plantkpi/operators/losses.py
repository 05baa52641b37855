"""Pareto analyses of time losses, with scrap and rework converted to equivalent time."""

from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plantkpi.functions.clock import SECONDS_PER_HOUR
from plantkpi.functions.exact import (
    MICROS_PER_HOUR,
    hours,
    to_hundredths,
    percent,
    ratio,
)
from plantkpi.operators.bookings import MatchMode, aggregate_outcome_counts
from plantkpi.operators.exact_pareto import exact_pareto
from plantkpi.operators.keys import STATION_KEY, STATION_DAY_KEY, sum_by
from plantkpi.operators.lookups import with_station_name

LOSS_CLASSES = ("BREAKDOWN", "MICRO_STOP", "PLANNED_STOP")
DEFAULT_RATE_PPH = 100

# Condition ids for each time loss type in the mart's daily Pareto.
TIME_LOSS_CODES = {"BREAKDOWN": (8, 12, 16), "MICRO_STOP": (5, 6)}

_LOSS_KEY = ["station_id", "production_day", "loss_type"]


def pareto_global(
    class_totals: DataFrame, reading_totals: DataFrame, rates: DataFrame
) -> DataFrame:
    """Rank the plant's five loss types by hours descending, with individual and cumulative percentages.

    Scrap and rework are converted to time at the station's nominal rate. They add nothing if it has no rate.
    """
    stops = class_totals.filter(
        F.col("condition_class").isin(*LOSS_CLASSES)
    ).selectExpr(
        "condition_class AS loss_type",
        "duration_us AS amount",
        f"{MICROS_PER_HOUR}BD AS per_hour",
    )
    defects = (
        sum_by(reading_totals, STATION_KEY, ["total_scrap", "total_rework"])
        .join(rates, "station_id")
        .selectExpr(
            "stack(2, 'SCRAP', total_scrap, 'REWORK', total_rework) AS (loss_type, amount)",
            "nominal_rate_pph AS per_hour",
        )
    )
    return exact_pareto(stops.unionByName(defects), always_listed=["SCRAP", "REWORK"])


def pareto_by_station(
    class_totals: DataFrame,
    reading_totals: DataFrame,
    rate_pph: float = DEFAULT_RATE_PPH,
) -> DataFrame:
    """Compute hours and percentages for each station's five loss types, using one rate for all stations.

    Time is scaled to a common unit so that both a microsecond and the time to make one part are integers.
    """
    rate_numerator, rate_denominator = Fraction(str(rate_pph)).as_integer_ratio()
    stops = (
        class_totals.filter(F.col("condition_class").isin(*LOSS_CLASSES))
        .groupBy("station_id", F.expr("condition_class AS loss_type"))
        .agg(F.expr(f"sum(duration_us) * {rate_numerator}BD AS lost"))
    )
    defects = reading_totals.groupBy("station_id").agg(
        F.expr(f"sum(total_scrap) * {rate_denominator * MICROS_PER_HOUR}BD AS SCRAP"),
        F.expr(f"sum(total_rework) * {rate_denominator * MICROS_PER_HOUR}BD AS REWORK"),
    )
    losses = stops.unionByName(defects.unpivot(STATION_KEY, None, "loss_type", "lost"))
    return losses.withColumn(
        "all_lost", F.sum("lost").over(Window.partitionBy("station_id"))
    ).select(
        "station_id",
        "loss_type",
        ratio("lost", f"{rate_numerator * MICROS_PER_HOUR}BD").alias("loss_hours"),
        percent("lost", "all_lost").alias("loss_pct"),
    )


def daily_mixed_losses(
    history: DataFrame,
    booking_totals: DataFrame,
    codes: Mapping[str, Collection[int]] = TIME_LOSS_CODES,
) -> DataFrame:
    """Compute rounded ``loss_hours`` per station, day and type. A scrapped or failed booking counts as one hour."""
    condition_id = F.col("condition_id")
    duration_seconds = F.col("duration_seconds")
    stops = history.groupBy(*STATION_DAY_KEY).agg(
        *(
            ratio(
                F.sum(F.when(condition_id.isin(*ids), duration_seconds)),
                SECONDS_PER_HOUR,
            ).alias(loss_type)
            for loss_type, ids in codes.items()
        )
    )
    defects = aggregate_outcome_counts(
        booking_totals, STATION_DAY_KEY, MatchMode.ANY_CASE
    ).selectExpr(
        *STATION_DAY_KEY,
        "double(nullifzero(scrap_count)) AS SCRAP",
        "double(nullifzero(fail_count)) AS REWORK",
    )
    stop_rows, defect_rows = (
        df.unpivot(STATION_DAY_KEY, None, "loss_type", "loss_hours")
        for df in (stops, defects)
    )
    return stop_rows.unionByName(defect_rows).filter("loss_hours IS NOT NULL")


def pareto_daily_mixed(mixed_losses: DataFrame) -> DataFrame:
    """Rank ``daily_mixed_losses`` within each station and day. Percentages are based on the rounded hours."""
    cumulative_window, total_window = _pareto_windows(STATION_DAY_KEY, "loss_hours")
    centihours = to_hundredths("loss_hours")
    ranked = mixed_losses.withColumns(
        {
            "running": F.sum(centihours).over(cumulative_window),
            "day_total": F.sum(centihours).over(total_window),
            "pareto_rank": F.row_number().over(cumulative_window),
        }
    )
    return ranked.select(
        *_LOSS_KEY,
        "loss_hours",
        percent(centihours, "day_total").alias("loss_pct"),
        percent("running", "day_total").alias("cumulative_pct"),
        "pareto_rank",
    )


def pareto_daily_states(
    label_totals: DataFrame, stations: DataFrame, cutoff_pct: float = 80
) -> DataFrame:
    """Rank all state labels, including Running, by hours within each station and day.

    The cumulative percentage is the sum of the rounded percentages. A label is critical if its cumulative
    percentage is at most ``cutoff_pct``, so a label that exceeds the cutoff on its own is not critical.
    """
    labels = label_totals.filter("condition_type IS NOT NULL").withColumnRenamed(
        "condition_type", "loss_type"
    )
    shares = labels.withColumn(
        "day_us", F.sum("duration_us").over(Window.partitionBy(*STATION_DAY_KEY))
    ).select(
        *_LOSS_KEY,
        hours("duration_us").alias("loss_hours"),
        percent("duration_us", "day_us").alias("loss_pct"),
    )
    cumulative_window, _ = _pareto_windows(STATION_DAY_KEY, "loss_hours")
    ranked = shares.withColumns(
        {
            "cumulative_pct": F.sum(to_hundredths("loss_pct")).over(cumulative_window)
            / 100,
            "pareto_rank": F.row_number().over(cumulative_window),
        }
    )
    return with_station_name(ranked, stations).selectExpr(
        *_LOSS_KEY,
        "station_name",
        "loss_hours",
        "loss_pct",
        "cumulative_pct",
        "pareto_rank",
        f"(cumulative_pct <= {cutoff_pct}) IS TRUE AS is_critical",
    )


def _pareto_windows(
    partition_by: Sequence[str], sort_column: str
) -> tuple[WindowSpec, WindowSpec]:
    """Return the cumulative and full-partition windows, both ordered by ``sort_column`` descending."""
    window = Window.partitionBy(*partition_by).orderBy(F.desc(sort_column), "loss_type")
    return (
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )
