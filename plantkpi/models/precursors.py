"""Frequent sequences of stops that precede a breakdown, mined with PrefixSpan (Pei et al., 2001)."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantkpi.functions.clock import SECONDS_PER_DAY, micros_between, time_bucket
from plantkpi.functions.exact import MICROS_PER_SECOND
from plantkpi.settings import slot_seconds
from plantkpi.sources.scratch import stored
from plantkpi.sources.warehouse import create_empty_df

PATTERN_SCHEMA = (
    "pattern STRING, pattern_length INT, support BIGINT, support_pct DOUBLE"
)

_STATION_SLOT_KEYS = ["station_id", "slot"]


def breakdown_histories(
    stops: DataFrame,
    breakdown_label: str = "Breakdown",
    horizon_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Return each ``breakdown_id`` with the ``labels`` of the station's stops since its previous breakdown.

    Only stops within ``horizon_seconds`` of the breakdown are included. Each stop's next breakdown is first looked
    up within its time slot. The station-wide window, which finds the first breakdown after each slot, therefore
    processes only one row per slot.
    """
    breakdown_key = F.when(
        F.col("condition_type") == breakdown_label, F.struct("date_from", "id")
    )
    bucketed = stops.withColumn(
        "slot", time_bucket("date_from", slot_seconds(stops.sparkSession))
    )
    later_slots = (
        Window.partitionBy("station_id")
        .orderBy(F.desc("slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_by_slot = bucketed.groupBy(_STATION_SLOT_KEYS).agg(
        F.min(F.min(breakdown_key)).over(later_slots).alias("after_slot")
    )

    slot_window = Window.partitionBy(_STATION_SLOT_KEYS).orderBy(
        F.desc("date_from"), F.desc("id")
    )
    with_next = bucketed.join(next_by_slot, _STATION_SLOT_KEYS).withColumn(
        "next", F.coalesce(F.min(breakdown_key).over(slot_window), "after_slot")
    )
    in_horizon = with_next.filter(
        micros_between("date_from", "next.date_from")
        <= horizon_seconds * MICROS_PER_SECOND
    )
    stops_sql = "collect_list(struct(date_from, id, condition_type)) FILTER (WHERE id <> next.id)"
    histories = in_horizon.groupBy(F.col("next.id").alias("breakdown_id"))
    return histories.agg(F.expr(f"sort_array({stops_sql}).condition_type AS labels"))


def mine_frequent_patterns(
    histories: DataFrame, min_support: int = 5, min_pct: float = 1
) -> DataFrame:
    """Return the frequent subsequences of ``histories``, of any length and allowing gaps, with ``PATTERN_SCHEMA``.

    A pattern must occur in at least ``min_support`` histories and ``min_pct`` percent of all histories, including
    empty ones. Its labels are joined by ``>``; a ``>`` or backslash within a label is escaped with a backslash.
    """
    sequences = stored(
        histories.selectExpr("transform(labels, label -> array(label)) AS sequence")
    )
    n_histories, max_length = sequences.agg(
        F.count("*"), F.max(F.size("sequence"))
    ).first()
    min_count = max(
        min_support, math.ceil(Fraction(str(min_pct)) * n_histories / 100), 1
    )
    if n_histories < min_count or not max_length:
        return create_empty_df(
            histories.sparkSession, StructType.fromDDL(PATTERN_SCHEMA)
        )

    # PrefixSpan rounds minSupport * n_histories up, so subtracting 0.5 yields exactly min_count.
    prefix_span = PrefixSpan(
        minSupport=(min_count - 0.5) / n_histories, maxPatternLength=max_length
    )
    escaped = F.transform(
        F.flatten("sequence"), lambda label: F.regexp_replace(label, r"[>\\]", r"\\$0")
    )
    return prefix_span.findFrequentSequentialPatterns(sequences).select(
        F.array_join(escaped, ">").alias("pattern"),
        F.size("sequence").alias("pattern_length"),
        F.col("freq").alias("support"),
        (100 * F.col("freq") / n_histories).alias("support_pct"),
    )
