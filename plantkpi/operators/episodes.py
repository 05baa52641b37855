"""Sessionize closely spaced stops into episodes, so that each disruption is counted once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantkpi.functions.clock import SECONDS_PER_HOUR, micros_between, time_bucket
from plantkpi.functions.exact import MICROS_PER_SECOND
from plantkpi.operators.keys import STATION_KEY
from plantkpi.settings import slot_seconds

EPISODE_GAP_SECONDS = 300

_SLOT_KEY = ["station_id", "slot"]
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def is_stop() -> Column:
    """Return a predicate for parsed states with a positive duration and a label other than Running."""
    return F.expr("date_to > date_from AND condition_type <> 'Running'")


def stop_episodes(
    stops: DataFrame,
    gap_seconds: int = EPISODE_GAP_SECONDS,
    late_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Return one row per station and episode, a sequence of stops at most ``gap_seconds`` apart.

    ``stopped_seconds`` counts overlapping time once. ``late_stops`` counts stops ingested more than
    ``late_seconds`` after they ended. Stops are sessionized within time slots first, so station-wide sorts
    process only those sessions (at most 12 per hour with the default gap) and one row per slot.
    """
    bucketed = stops.withColumn(
        "slot", time_bucket("date_from", slot_seconds(stops.sparkSession))
    )
    prior_slots_window = (
        Window.partitionBy(STATION_KEY).orderBy("slot").rowsBetween(*_PRECEDING_ROWS)
    )
    prior_max_ends = bucketed.groupBy(_SLOT_KEY).agg(
        F.max(F.max("date_to")).over(prior_slots_window).alias("carried_to")
    )

    prior_stops_window = (
        Window.partitionBy(_SLOT_KEY)
        .orderBy("date_from", "id")
        .rowsBetween(*_PRECEDING_ROWS)
    )
    uncovered_from = F.greatest(
        "date_from", "carried_to", F.max("date_to").over(prior_stops_window)
    )
    initial_episodes = bucketed.join(prior_max_ends, _SLOT_KEY).withColumn(
        "uncovered_from", uncovered_from
    )
    initial_episodes = initial_episodes.select(
        *_SLOT_KEY,
        F.col("date_from").alias("episode_start"),
        F.col("date_to").alias("episode_end"),
        F.lit(1).alias("stop_count"),
        (micros_between("date_to", "created_at") > late_seconds * MICROS_PER_SECOND)
        .cast("int")
        .alias("late_stops"),
        F.greatest(micros_between("uncovered_from", "date_to"), F.lit(0))
        .cast("long")
        .alias("stopped_us"),
        F.struct("date_from", "id", "condition_type").alias("first_stop"),
    )
    return _sessionize(
        _sessionize(initial_episodes, _SLOT_KEY, gap_seconds), STATION_KEY, gap_seconds
    ).selectExpr(
        "* EXCEPT (stopped_us, first_stop)",
        "stopped_us / 1e6 AS stopped_seconds",
        "first_stop.condition_type AS first_stop_type",
    )


def _sessionize(episodes: DataFrame, key: Sequence[str], gap_seconds: int) -> DataFrame:
    """Merge episodes using a session window with a dynamic gap: each episode's duration plus ``gap_seconds``."""
    timeout_seconds = (
        micros_between("episode_start", "episode_end") / MICROS_PER_SECOND + gap_seconds
    )
    merged = episodes.groupBy(
        *key, F.session_window("episode_start", F.make_interval(secs=timeout_seconds))
    ).agg(
        F.min("episode_start").alias("episode_start"),
        F.max("episode_end").alias("episode_end"),
        *(
            F.sum(name).alias(name)
            for name in ("stop_count", "late_stops", "stopped_us")
        ),
        F.min("first_stop").alias("first_stop"),
    )
    return merged.drop("session_window")
