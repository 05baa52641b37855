"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantkpi.llm.frames import deduplicate_by_id
from plantkpi.llm.integer_vectors import most_common_dimension
from plantkpi.llm.multi_index import IndexConfig, build_index
from plantkpi.llm.window_search import search
from plantkpi.sources.scratch import scratch_scope, stored
from plantkpi.sources.warehouse import create_empty_df

TRIPLET_SCHEMA = """
    anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long
"""
# An inner product is bounded by the larger of the two squared norms, so this limit prevents 64-bit overflow.
MAX_SQUARED_NORM = 9 * 10**18


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    window_pct: tuple[int, int] = (80, 100),
    layout: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets from quantised vectors (``vec_id``, ``embedding``, ``label``).

    ``is_anchor`` is a predicate on ``vec_id``. Rows are scored by inner product with the anchor and ranked by
    descending score, then ascending id. An anchor's positives are the top ``n_positives`` other rows with the
    same label. For each positive, the negatives are the top ``n_negatives`` rows with a different label whose
    score is within the ``window_pct`` (low, high) percentage range of the positive's score, ranked from 1. A
    positive with a score below zero therefore has no negatives. The search is exact: ``layout`` only affects
    performance.

    Rows are dropped if the id or label is null, the vector does not have the most common dimension, or its
    squared norm is at least ``MAX_SQUARED_NORM``. Duplicate ids keep the row whose vector sorts first. Identical
    vectors with different ids are not deduplicated. The result is empty if there are no vectors or no anchors.

    The result follows ``TRIPLET_SCHEMA`` and is materialised in the shared scratch directory, after which the
    index is deleted from that directory.
    """
    with scratch_scope() as keep:
        return keep(
            stored(
                _build_triplets(
                    vectors, is_anchor, n_positives, n_negatives, window_pct, layout
                )
            )
        )


def _build_triplets(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int,
    n_negatives: int,
    window_pct: tuple[int, int],
    layout: IndexConfig,
) -> DataFrame:
    squared_norm = F.expr(
        "aggregate(embedding, 0D, (total, x) -> total + double(x) * x)"
    )
    valid_df = vectors.selectExpr(
        "bigint(vec_id) AS id", "embedding", "string(label) AS label"
    ).dropna()
    valid_df = stored(
        deduplicate_by_id(valid_df.filter(squared_norm < MAX_SQUARED_NORM), "id")
    )
    dimension, n_rows = most_common_dimension(valid_df)
    if not n_rows:
        return create_empty_df(vectors.sparkSession, StructType.fromDDL(TRIPLET_SCHEMA))
    index = build_index(valid_df.filter(F.size("embedding") == dimension), layout)
    anchors = (
        index.rows.withColumn("vec_id", F.col("id"))
        .filter(is_anchor)
        .select("id", "label", "vector")
    )

    full_range = F.expr(
        f"array(struct(0L AS window, -{MAX_SQUARED_NORM}L AS low, {MAX_SQUARED_NORM}L AS high))"
    )
    positives = search(
        index, anchors.withColumn("windows", full_range), n_positives, same_label=True
    )
    positives = stored(
        positives.selectExpr("query_id", "id AS window", "score AS positive_score")
    )

    negatives = search(
        index,
        anchors.join(_windows(positives, *window_pct), "id"),
        n_negatives,
        same_label=False,
    )
    return negatives.join(positives, ["query_id", "window"]).selectExpr(
        "query_id AS anchor_id",
        "window AS positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _windows(positives: DataFrame, low_pct: int, high_pct: int) -> DataFrame:
    """Collect each anchor's non-empty integer score ranges, from ``low_pct`` to ``high_pct`` of each positive score."""

    def bound_expr(rounding_func: str, pct: int) -> str:
        unclamped = (
            f"{rounding_func}(CAST(positive_score AS DECIMAL(19, 0)) * {pct:d} / 100)"
        )
        return f"bigint(greatest(least({unclamped}, {MAX_SQUARED_NORM}), -{MAX_SQUARED_NORM}))"

    bounds = (
        f"{bound_expr('ceil', low_pct)} AS low",
        f"{bound_expr('floor', high_pct)} AS high",
    )
    windows = positives.selectExpr("query_id AS id", "window", *bounds).filter(
        "low <= high"
    )
    return windows.groupBy("id").agg(
        F.collect_list(F.struct("window", "low", "high")).alias("windows")
    )
