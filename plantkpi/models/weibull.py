"""Weibull analysis of each station's run time between breakdowns. A shape above 1 indicates wear-out."""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.functions.clock import SECONDS_PER_HOUR, time_bucket
from plantkpi.operators.availability import FAILURE_CODE, RUN_CODE
from plantkpi.operators.numbering import with_sum_before
from plantkpi.settings import slot_seconds
from plantkpi.sources.scratch import stored

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lifetimes_between_failures(
    history: DataFrame, run_code: int = RUN_CODE, failure_code: int = FAILURE_CODE
) -> DataFrame:
    """Return the run ``seconds`` before each station failure, plus a right-censored row (not ``finished``) after the last."""
    events = history.filter(
        F.col("condition_id").isin(run_code, failure_code)
    ).selectExpr(
        "station_id",
        "event_time",
        f"condition_id = {run_code} AS runs",
        f"int(condition_id = {failure_code}) AS failures",
        "duration_seconds",
    )
    slot = time_bucket("event_time", slot_seconds(history.sparkSession))
    numbered = with_sum_before(
        stored(events), ["station_id"], slot, ["event_time", "runs"], "failures", "life"
    )
    lives = numbered.groupBy("station_id", "life").agg(
        F.expr("sum(duration_seconds) FILTER (WHERE runs) AS seconds"),
        F.expr("max(failures) > 0 AS finished"),
    )
    return lives.filter("seconds > 0")


def fit_weibull(lives: DataFrame) -> DataFrame:
    """Estimate each station's Weibull shape, scale and B10 life (hours to 10% failure) by maximum likelihood.

    The estimates are null unless there are at least two distinct uncensored lifetimes. Equal lifetimes are
    pre-aggregated, which limits a station to about sqrt(2 * total run seconds) rows.
    """
    lifetime_counts = lives.groupBy("station_id", "seconds", "finished").count()
    schema = "station_id long, finished_lives long, unfinished_hours double, weibull_shape double, scale_hours double"
    fitted = lifetime_counts.groupBy("station_id").applyInArrow(_fit_station, schema)
    return fitted.withColumn(
        "b10_hours", F.expr("scale_hours * pow(-ln(0.9D), 1 / weibull_shape)")
    )


def _fit_station(lives: pa.Table) -> pa.Table:
    lives = lives.sort_by([("seconds", "ascending"), ("finished", "ascending")])
    seconds, uncensored, counts = (
        lives[name].to_numpy() for name in ("seconds", "finished", "count")
    )
    hours = seconds / SECONDS_PER_HOUR
    shape, scale = (
        _weibull_mle(hours, uncensored, counts)
        if uncensored.sum() > 1
        else (None, None)
    )
    return pa.table(
        {
            "station_id": lives["station_id"][:1],
            "finished_lives": [counts[uncensored].sum()],
            "unfinished_hours": [hours[~uncensored].sum()],
            "weibull_shape": pa.array([shape], pa.float64()),
            "scale_hours": pa.array([scale], pa.float64()),
        }
    )


def _weibull_mle(
    hours: np.ndarray, uncensored: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Return the shape and scale, found by bisection on the derivative of the profile log-likelihood.

    Lifetimes are normalised by their maximum so that exponentiation cannot overflow.
    """
    log_lifetimes = np.log(hours / hours.max())
    mean_uncensored_log = np.average(
        log_lifetimes[uncensored], weights=counts[uncensored]
    )

    def exceeds_mle(shape: float) -> bool:
        return (
            np.average(log_lifetimes, weights=counts * np.exp(shape * log_lifetimes))
            - 1 / shape
            > mean_uncensored_log
        )

    low, high = 0.0, 1.0
    while not exceeds_mle(high):
        low, high = high, 2 * high
    while low < (middle := (low + high) / 2) < high:
        low, high = (low, middle) if exceeds_mle(middle) else (middle, high)
    return high, hours.max() * math.pow(
        counts @ np.exp(high * log_lifetimes) / counts[uncensored].sum(), 1 / high
    )
