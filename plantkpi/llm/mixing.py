"""Mix data sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. A van der Corput sequence,
mapped through the cumulative targets, assigns a source to each slot of the training order, and a source's n-th
slot gets its n-th block. Any contiguous range of slots therefore approximates the target proportions.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.llm.frames import join_by_id, deduplicate_by_id
from plantkpi.operators.lookups import join_salted
from plantkpi.operators.numbering import with_row_number, with_sum_before
from plantkpi.sources.scratch import stored

POINTS_PER_CELL = 256
SOURCES_PER_BUCKET = 4096

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Non-null join key that preserves the sort order of source, with nulls last.
_SOURCE_KEY_EXPR = "coalesce('0' || source, '1') AS source_key"

Weights = Mapping[str | None, float] | Sequence[float]


class MixPlan(NamedTuple):
    """The result of ``mix_sources``. All sizes are word counts.

    ``pieces`` is the training order: ``slot`` (zero-based), ``offset`` within that slot's block, ``source``,
    ``doc_id``, ``epoch`` (zero-based), and the ``first_word`` and ``n_words`` sampled from the document.
    ``documents`` has ``doc_id``, ``size``, ``source_size``, ``target`` (of its source), ``taken`` (words sampled),
    ``source`` and ``slots`` (the starting slot of each occurrence of the document).
    """

    pieces: DataFrame
    documents: DataFrame


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of documents (``doc_id``, ``text``, ``source``) sized at ``total_share`` of their total word count.

    ``weights`` is either a mapping from source to weight (unlisted sources get zero) or a sequence cycled over
    the sources in code point order, nulls last. Each source is capped at ``max_epochs`` epochs, and any shortfall
    is redistributed to the others by weight. Each source contributes exactly its rounded target word count, so
    its last block may be partial and its last document truncated. The plan is deterministic given input and seed.

    Null is treated as a regular source. Null or blank text has no words and is never sampled; long text spans
    multiple blocks. Rows with a null id are dropped, and duplicate ids keep the row whose text sorts first.
    Empty input returns an empty plan.
    """
    doc_sizes = deduplicate_by_id(
        documents.select("doc_id", "text", "source"), "doc_id"
    ).select(
        "doc_id",
        F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
        F.expr(_SOURCE_KEY_EXPR),
    )
    doc_sizes = stored(doc_sizes)
    sources = _with_targets(
        _assign_source_weights(doc_sizes, weights), total_share, max_epochs
    )
    sources = sources.selectExpr(
        "*",
        "bigint(round(target)) AS quota",
        f"ceil(quota / {block_words}) AS n_blocks",
    )
    bucket = F.expr(f"number div {SOURCES_PER_BUCKET}")
    sources = stored(
        with_sum_before(sources, [], bucket, ["number"], "n_blocks", "first_point")
    )

    doc_quotas = join_salted(doc_sizes, sources, "source_key", ["doc_id"], "inner")
    blocks = _split_into_blocks(
        doc_quotas, math.isqrt(doc_sizes.count()) + 1, block_words, seed
    )
    pieces = _schedule_blocks(sources).join(blocks, ["number", "block"])
    pieces = pieces.select(
        "slot", "offset", "source", "doc_id", "epoch", "first_word", "n_words"
    )
    slots = F.expr(
        "sort_array(collect_list(slot) FILTER (WHERE first_word = 0)) AS slots"
    )
    usage = doc_quotas.join(
        pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"), slots),
        "doc_id",
        "left",
    )
    usage_exprs = (
        "coalesce(taken, 0) AS taken",
        "source",
        "coalesce(slots, array()) AS slots",
    )
    return MixPlan(
        pieces,
        usage.selectExpr("doc_id", "size", "source_size", "target", *usage_exprs),
    )


def build_mixed_corpus(
    documents: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Repeat each whole document, with all columns, as often as ``mix_sources`` samples it, rounded to an integer.

    Rows are sorted into training order by starting slot. Any contiguous range of rows therefore approximates
    the target source proportions, and repeats of a document are one epoch apart on average.
    """
    unique_docs = deduplicate_by_id(documents, "doc_id")
    sampled = mix_sources(
        unique_docs, weights, total_share, max_epochs, block_words, seed
    ).documents.filter("taken > 0")
    doc_slots = stored(
        sampled.selectExpr(
            "doc_id", "explode(slice(slots, 1, int(round(taken / size)))) AS slot"
        )
    )
    rows = join_by_id(
        unique_docs.select("doc_id", F.struct("*").alias("row")), doc_slots, "doc_id"
    )
    return rows.orderBy("slot", "doc_id").select("row.*")


def _assign_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    sources = doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "source", F.expr("if(source_key = '1', NULL, substring(source_key, 2))")
    )
    sources = with_row_number(sources, ["source_key"], "number")
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    return sources.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    )


def _with_targets(sources: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no more sources reach their cap."""
    sources = sources.withColumn("cap", max_epochs * F.col("source_size"))
    budget = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        is_capped = F.col("cap") <= level * F.col("weight")
        capped_words = F.sum(F.when(is_capped, F.col("cap")))
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        capped_words, uncapped_weight = sources.agg(
            capped_words, uncapped_weight
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget - (capped_words or 0)) / uncapped_weight) <= level
        ):
            return sources.withColumn(
                "target", F.least(F.col("cap").cast("double"), level * F.col("weight"))
            )
        level = next_level


def _split_into_blocks(
    documents: DataFrame, n_buckets: int, block_words: int, seed: int
) -> DataFrame:
    """Reshuffle each source per epoch, split documents at block boundaries and truncate at the source's quota."""
    doc_epochs = documents.filter("size > 0 AND quota > 0")
    doc_epochs = doc_epochs.withColumn(
        "epoch", F.expr("explode(sequence(0L, (quota - 1) div source_size))")
    )
    doc_epochs = doc_epochs.withColumn(
        "lot", F.xxhash64(F.lit(seed), "epoch", "doc_id")
    )
    bucket = F.floor(F.col("lot") / 2.0**64 * n_buckets)
    doc_epochs = with_sum_before(
        doc_epochs, ["number", "epoch"], bucket, ["lot", "doc_id"], "size", "before"
    )
    doc_epochs = doc_epochs.selectExpr(
        "*",
        "epoch * source_size + before AS start",
        "least(start + size, quota) AS stop",
    )
    pieces = doc_epochs.filter("start < stop").withColumn(
        "block",
        F.expr(
            f"explode(sequence(start div {block_words}, (stop - 1) div {block_words}))"
        ),
    )
    return pieces.selectExpr(
        "number",
        "block",
        "source",
        "doc_id",
        "epoch",
        f"greatest(start - block * {block_words}, 0) AS offset",
        f"greatest(block * {block_words} - start, 0) AS first_word",
        f"least(stop, (block + 1) * {block_words}) - start - first_word AS n_words",
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` a source ``number`` and a ``block``, the slot's rank among that source's slots.

    Scaled by 2^m, the first 2^m van der Corput points are the bit-reversal permutation of the sequence indices
    (``tick``). Each value occurs once, so a source assigned one value per block gets exactly one slot per block.
    """
    n_blocks = sources.agg(F.sum("n_blocks")).first()[0] or 0
    n_bits = max(1, (n_blocks - 1).bit_length())

    def count_earlier_below(bound: str) -> str:
        """Build SQL that counts the earlier points below ``bound``.

        Each set bit of ``tick`` corresponds to an aligned range of earlier indices with evenly spaced points.
        """
        strides = ((bit, 1 << (n_bits - bit)) for bit in range(n_bits))
        return " + ".join(
            f"((tick >> {bit}) & 1) * (({bound} - point % {stride // 2} + {stride - 1}) div {stride})"
            for bit, stride in strides
        )

    bit_reversed = " + ".join(
        f"(((id >> {bit}) & 1) << {n_bits - 1 - bit})" for bit in range(n_bits)
    )
    points = sources.sparkSession.range(1 << n_bits).selectExpr(
        "id AS tick", f"{bit_reversed} AS point"
    )
    ranges = sources.filter("n_blocks > 0").selectExpr(
        "number", "first_point", "first_point + n_blocks AS end_point"
    )
    cells = f"explode(sequence(first_point div {POINTS_PER_CELL}, (end_point - 1) div {POINTS_PER_CELL})) AS cell"
    slots = points.selectExpr("*", f"point div {POINTS_PER_CELL} AS cell").join(
        ranges.selectExpr("*", cells), "cell"
    )
    return slots.filter("first_point <= point AND point < end_point").selectExpr(
        "number",
        f"({count_earlier_below('end_point')}) - ({count_earlier_below('first_point')}) AS block",
        f"{count_earlier_below(f'{n_blocks}L')} AS slot",
    )
