"""Baseline OEE per station, estimated by sigma clipping."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantkpi.functions.exact import zero_if_negligible


def clipped_oee_baseline(daily_oee: DataFrame, sigmas: float = 3) -> DataFrame:
    """Iteratively clip days more than ``sigmas`` sample standard deviations from the mean, until convergence.

    Returns every day with the iteration that clipped it, if any, and the mean and standard deviation of the
    retained days. A station has one value per calendar day, so all its iterations run on one array in a single
    job. Values are scaled to hundredths and the outlier test avoids square roots and division, so ties are exact.
    """
    day_sql = "struct(production_day, oee_pct, rint(oee_pct * 100) AS value, int(NULL) AS removed_in_round)"
    series = daily_oee.groupBy("station_id").agg(
        F.expr(
            f"sort_array(collect_list({day_sql}) FILTER (WHERE oee_pct IS NOT NULL)) AS days"
        )
    )

    def run_iteration(state: Column, iteration: Column) -> Column:
        def remove_outliers(stats: Column) -> Column:
            days = F.transform(
                state.days, lambda day: _mark_outlier(day, stats, sigmas, iteration)
            )
            return F.struct(
                days.alias("days"),
                stats.n.alias("kept"),
                (stats.n == state.kept).alias("settled"),
            )

        return F.when(state.settled, state).otherwise(
            _aggregate_retained_days(state.days, remove_outliers)
        )

    initial_state = F.expr("struct(days, -1D AS kept, false AS settled)")
    clipped = series.withColumn(
        "days",
        F.aggregate(
            F.expr("sequence(1, size(days))"), initial_state, run_iteration
        ).days,
    )
    variance = F.try_divide(
        _scaled_variance(F.col("kept")), F.expr("kept.n * (kept.n - 1)")
    )
    return (
        clipped.withColumn("kept", _aggregate_retained_days(F.col("days")))
        .selectExpr("station_id", "kept", "inline(days)")
        .select(
            "production_day",
            "station_id",
            "oee_pct",
            "removed_in_round",
            zero_if_negligible("try_divide(kept.total, 100 * kept.n)").alias(
                "baseline_mean"
            ),
            zero_if_negligible(F.sqrt(variance) / 100).alias("baseline_std"),
        )
    )


def _aggregate_retained_days(
    days: Column, finish: Callable[[Column], Column] | None = None
) -> Column:
    """Compute the count ``n``, ``total`` and sum of ``squares`` of the retained days, then apply ``finish`` if given."""

    def accumulate(acc: Column, day: Column) -> Column:
        return F.struct(
            (acc.n + 1).alias("n"),
            (acc.total + day.value).alias("total"),
            (acc.squares + day.value * day.value).alias("squares"),
        )

    retained_days = F.filter(days, lambda day: day.removed_in_round.isNull())
    return F.aggregate(
        retained_days,
        F.expr("struct(0D AS n, 0D AS total, 0D AS squares)"),
        accumulate,
        finish,
    )


def _scaled_variance(stats: Column) -> Column:
    """Return the sample variance multiplied by n(n - 1)."""
    return F.greatest(stats.n * stats.squares - stats.total * stats.total, F.lit(0.0))


def _mark_outlier(
    day: Column, stats: Column, sigmas: float, iteration: Column
) -> Column:
    scaled_deviation = stats.n * day.value - stats.total
    is_outlier = scaled_deviation * scaled_deviation * (
        stats.n - 1
    ) > sigmas**2 * stats.n * _scaled_variance(stats)
    return day.withField(
        "removed_in_round",
        F.coalesce(day.removed_in_round, F.when(is_outlier, iteration)),
    )
