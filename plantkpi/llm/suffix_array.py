"""Build a distributed suffix array and its longest common prefix (LCP) array, using only DataFrame operations.

Uses prefix doubling (Manber and Myers, 1993): once suffixes are ranked by their first h symbols, the rank h
positions ahead extends the ranking to 2h symbols. Suffixes whose rank is final are excluded from later rounds.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantkpi.operators.lookups import salt
from plantkpi.operators.numbering import with_sum_before
from plantkpi.sources.scratch import release_scratch_tables, stored


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort the suffixes of a materialised DataFrame of ``doc_id``, ``position`` and a binary ``symbol``.

    A suffix ends at the end of its document or at a gap in the positions. Returns ``doc_id``, ``position``,
    ``length``, ``rank`` (the number of smaller suffixes, so equal suffixes tie), ``letter`` (the rank of the
    first symbol) and ``agreed``, a lower bound on the LCP with the next smaller suffix. The true LCP is
    less than twice that bound.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("position")
    segment_window = Window.partitionBy("doc_id", "segment")
    suffixes = symbols.withColumns({"rank": F.lit(0).cast("long"), "agreed": F.lit(0)})
    suffixes = _refine_ranks(
        suffixes, "symbol", F.substring(F.hex("symbol"), 1, 3), 0
    ).withColumn("letter", F.col("rank"))
    suffixes = suffixes.withColumn(
        "segment", F.col("position") - F.row_number().over(doc_window)
    )
    suffix_length = F.max("position").over(segment_window) - F.col("position") + 1
    segment_length = F.count("*").over(segment_window)
    suffixes = suffixes.withColumns(
        {"length": suffix_length, "longest": segment_length}
    ).drop("segment")

    bucket = F.floor(F.col("rank_ahead") / (math.isqrt(symbols.count()) + 1))
    finished_parts = []
    prefix_length = 1
    previous = suffixes
    while True:
        rank_ahead = F.when(
            F.col("length") > prefix_length,
            F.lead("rank", prefix_length).over(doc_window),
        ).otherwise(-1)
        suffixes = stored(suffixes.withColumn("rank_ahead", rank_ahead))
        release_scratch_tables(previous)
        if not suffixes.filter(f"tied AND length > {prefix_length}").count():
            result = reduce(DataFrame.unionByName, finished_parts, suffixes)
            result = stored(
                result.select(
                    "doc_id", "position", "length", "rank", "letter", "agreed"
                )
            )
            release_scratch_tables(suffixes, *finished_parts)
            return result
        # Segments that are too short for the next round get their final ranks in this one.
        needs_refinement = F.expr(f"tied AND length >= {prefix_length}")
        finished_parts.append(stored(suffixes.filter(f"longest < {prefix_length}")))
        unchanged = (
            suffixes.filter(f"longest >= {prefix_length}")
            .filter(~needs_refinement)
            .drop("rank_ahead")
        )
        previous = suffixes
        suffixes = _refine_ranks(
            suffixes.filter(needs_refinement), "rank_ahead", bucket, prefix_length
        ).unionByName(unchanged)
        prefix_length *= 2


def build_lcp_array(suffixes: DataFrame) -> DataFrame:
    """Return one row per distinct suffix with ``lcp``, its common prefix length with the next smaller suffix.

    Also returns ``rank``, ``n_copies``, ``length``, and the ``doc_id`` and ``position`` of the first occurrence.
    Symbols are compared only for left-maximal matches; within a match the LCP decreases by one per position.
    """
    distinct_suffixes = suffixes.groupBy("rank", "length", "agreed").agg(
        F.count("*").alias("n_copies"),
        F.min(F.struct("doc_id", "position")).alias("earliest"),
    )
    distinct_suffixes = stored(
        distinct_suffixes.select("rank", "n_copies", "length", "agreed", "earliest.*")
    )
    predecessors = distinct_suffixes.selectExpr(
        "rank + n_copies AS rank",
        "doc_id AS other_doc",
        "position AS other_position",
        "length AS other_length",
    )
    pairs = (
        distinct_suffixes.filter("agreed > 1")
        .join(predecessors, "rank")
        .selectExpr(
            "rank",
            "doc_id",
            "position",
            "other_doc",
            "other_position - position AS shift",
            "position + agreed AS unsure_from",
            "position + least(2 * agreed - 1, length, other_length) AS latest_end",
        )
    )
    alignment_window = Window.partitionBy("doc_id", "other_doc", "shift").orderBy(
        "position"
    )
    pairs = pairs.withColumn(
        "opens",
        ~F.lag("position").over(alignment_window).eqNullSafe(F.col("position") - 1),
    )
    match_id, max_end = (
        F.last(F.when(F.col("opens"), F.col(name)), True).over(alignment_window)
        for name in ("rank", "latest_end")
    )
    pairs = stored(pairs.withColumns({"match": match_id, "latest_end": max_end}))

    positions_to_check = pairs.filter("opens AND unsure_from < latest_end").selectExpr(
        "match",
        "doc_id",
        "other_doc",
        "shift",
        "explode(sequence(unsure_from, latest_end - 1)) AS position",
    )
    symbol_ranks = suffixes.select("doc_id", "position", "letter")
    symbol_pairs = positions_to_check.join(
        symbol_ranks, ["doc_id", "position"]
    ).withColumn("other_position", F.expr("position + shift"))
    symbol_pairs = symbol_pairs.join(
        symbol_ranks.toDF("other_doc", "other_position", "other"),
        ["other_doc", "other_position"],
    )
    first_mismatches = (
        symbol_pairs.filter("letter <> other")
        .groupBy("match")
        .agg(F.min("position").alias("mismatch"))
    )
    lcp_by_rank = pairs.join(first_mismatches, "match", "left").selectExpr(
        "rank", "coalesce(mismatch, latest_end) - position AS lcp"
    )
    return (
        distinct_suffixes.join(lcp_by_rank, "rank", "left")
        .withColumn("lcp", F.coalesce("lcp", "agreed"))
        .drop("agreed")
    )


def _refine_ranks(
    suffixes: DataFrame, order_col: str, bucket: Column, min_lcp: int
) -> DataFrame:
    """Break ties within each rank by ``order_col``. Rows with equal keys are aggregated first to avoid skew."""
    salted = suffixes.drop("tied").withColumn(
        "salt", salt(suffixes, "doc_id", "position")
    )
    groups = salted.groupBy("rank", order_col).agg(
        F.count("*").alias("n"), F.collect_set("salt").alias("salts")
    )
    groups = with_sum_before(groups, ["rank"], bucket, [order_col], "n", "smaller")
    groups = groups.selectExpr(
        "rank", order_col, "smaller", "n > 1 AS tied", "explode(salts) AS salt"
    )
    updates = {
        "rank": F.expr("rank + smaller"),
        "agreed": F.expr(f"if(smaller > 0, {min_lcp}, agreed)"),
    }
    return (
        salted.join(groups, ["rank", order_col, "salt"])
        .withColumns(updates)
        .drop(order_col, "salt", "smaller")
    )
