"""Parse raw machine states into typed intervals, and stage them by label or classify them by condition code."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkpi.functions.clock import micros_between, utc_day
from plantkpi.functions.text import parse_timestamp
from plantkpi.operators.keys import STATION_DAY_KEY, deduplicate_earliest
from plantkpi.operators.lookups import join_lookup

# Condition ids per class, as used by the counter-based reports. The mart interprets the same ids differently.
CONDITION_CLASSES = {
    "BREAKDOWN": (5, 6, 7),
    "SETUP": (8,),
    "WAITING": (9,),
    "MICRO_STOP": (10, 12),
    "PLANNED_STOP": (11, 13, 14, 15, 16),
    "RUN": (17,),
}
CLASS_FLAGS = {
    "is_run": "RUN",
    "is_failure": "BREAKDOWN",
    "is_planned_stop": "PLANNED_STOP",
    "is_setup": "SETUP",
    "is_micro_stop": "MICRO_STOP",
    "is_waiting": "WAITING",
}
UNCLASSIFIED = "UNCLASSIFIED"


def parse_state_timestamps(landed: DataFrame) -> DataFrame:
    """Parse ``date_from`` and ``date_to`` as timestamps. Unparseable values become null."""
    # Spark pushes a filter through a projection by duplicating its expressions. It cannot push one
    # through a generator, so this single-row generator prevents each string from being parsed twice.
    timestamps = F.stack(
        F.lit(1), parse_timestamp("date_from"), parse_timestamp("date_to")
    )
    other_columns = [
        column for column in landed.columns if column not in ("date_from", "date_to")
    ]
    return landed.select(*other_columns, timestamps.alias("date_from", "date_to"))


def filter_complete_states(landed: DataFrame) -> DataFrame:
    """Keep rows with a station, a condition and valid start and end timestamps, without deduplicating."""
    return _filter_valid_timestamps(
        landed.filter("station_id IS NOT NULL AND condition_id IS NOT NULL")
    )


def staged_states(
    landed: DataFrame, also: Sequence[str] = (), may_repeat: bool = True
) -> DataFrame:
    """Stage states for the dashboard, keeping the earliest complete version of each id.

    An interval that arrives open is therefore loaded once its closed version arrives. ``also`` lists additional
    input columns to keep.
    """
    return deduplicate_earliest(
        filter_complete_states(landed), may_repeat=may_repeat
    ).select(
        "id",
        "station_id",
        "condition_id",
        "condition_type",
        "date_from",
        "date_to",
        (micros_between("date_from", "date_to") / 1e6).alias("duration_seconds"),
        *also,
    )


def rejected_states(landed: DataFrame) -> DataFrame:
    """Return the raw rows that fail staging validation, with the first failed check as ``reason``."""
    reason = (
        F.when(F.isnull("station_id"), "no_station")
        .when(F.isnull("condition_id"), "no_condition")
        .when(F.isnull(parse_timestamp("date_from")), "unreadable_start")
        .when(F.isnull(parse_timestamp("date_to")), "unreadable_end")
    )
    return landed.withColumn("reason", reason).filter("reason IS NOT NULL")


def with_day_and_duration(states: DataFrame) -> DataFrame:
    """Add ``duration_us``, which may be negative, and the ``production_day`` the state starts on."""
    return states.withColumns(
        {
            "production_day": utc_day("date_from"),
            "duration_us": micros_between("date_from", "date_to"),
        }
    )


def label_totals(states: DataFrame) -> DataFrame:
    """Aggregate ``duration_us`` and ``events`` of staged states per station, start day and label."""
    return (
        with_day_and_duration(states)
        .groupBy(*STATION_DAY_KEY, "condition_type")
        .agg(F.expr("sum(duration_us) AS duration_us"), F.expr("count(*) AS events"))
    )


def build_class_lookup(
    spark: SparkSession, classes: Mapping[str, Collection[int]] = CONDITION_CLASSES
) -> DataFrame:
    """Build a lookup table mapping each classified ``condition_id`` to its ``condition_class`` and class flags."""
    values_sql = ", ".join(
        f"({code}L, {name!r})" for name, codes in classes.items() for code in codes
    )
    lookup = spark.sql(f"VALUES {values_sql} AS classes(condition_id, condition_class)")
    return lookup.selectExpr(
        "*",
        *(
            f"condition_class = '{name}' AS {flag}"
            for flag, name in CLASS_FLAGS.items()
        ),
    )


def classify_states(landed: DataFrame, class_lookup: DataFrame) -> DataFrame:
    """Return the states with valid timestamps, adding their class and ``duration_us``. Duplicates are kept.

    Conditions missing from ``class_lookup`` get a null class and null flags.
    """
    return with_day_and_duration(
        join_lookup(
            _filter_valid_timestamps(landed), class_lookup, "condition_id", "left"
        )
    )


def class_totals(landed: DataFrame, class_lookup: DataFrame) -> DataFrame:
    """Aggregate the same rows as ``classify_states`` per station and condition, and add the condition's class.

    ``duration_us`` includes all rows; ``positive_us`` and ``positive_events`` only those with a positive duration.
    """
    intervals = with_day_and_duration(_filter_valid_timestamps(landed))
    totals = intervals.groupBy("station_id", "condition_id").agg(
        F.expr("sum(duration_us) AS duration_us"),
        F.expr("sum(duration_us) FILTER (WHERE duration_us > 0) AS positive_us"),
        F.expr("count_if(duration_us > 0) AS positive_events"),
    )
    classified = join_lookup(
        totals, class_lookup, "condition_id", "left", spread_by="station_id"
    )
    return classified.drop(*CLASS_FLAGS).fillna(UNCLASSIFIED, ["condition_class"])


def _filter_valid_timestamps(landed: DataFrame) -> DataFrame:
    return parse_state_timestamps(landed).filter(
        "date_from IS NOT NULL AND date_to IS NOT NULL"
    )
