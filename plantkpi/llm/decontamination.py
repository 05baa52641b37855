"""Detect short benchmark items inside long documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny between an item and a long document that contains it.
Items are therefore partitioned by size, in powers of two, and for each partition the documents are split into
windows of that size. Containment then implies a known Jaccard similarity, which determines the number of hashes
per partition (Zhu et al., "LSH Ensemble", 2016). Items shorter than a shingle get separate partitions, with the
shingle width set to their word count.

Document text is read once and never shuffled. A document that matches a key emits only the shingles that may
occur in some item, so the cost of verifying a pair depends on the item size, not the document length.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.llm.batches import (
    limit_arrow_batch_size,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from plantkpi.llm.frames import select_unique_texts, exclude_doc_ids
from plantkpi.llm.shingles import Shingler
from plantkpi.operators.lookups import join_salted
from plantkpi.sources.scratch import stored

# The Bloom filter over item keys and shingles is capped at 32 MB. Beyond that, only its false positive rate grows.
BLOOM_BITS_PER_KEY = 256
BLOOM_ADDRESS_BITS = 28


class _SizePartition(NamedTuple):
    """A partition of items with ``smallest`` to ``window`` shingles of ``width`` words, and its required hash count."""

    width: int
    window: int
    smallest: int
    n_hashes: int


def find_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Find documents that contain at least a ``threshold`` fraction of a benchmark item's shingles.

    ``documents`` needs the columns ``doc_id`` and ``text``; ``benchmark`` needs ``item_id`` and ``text``.
    Returns ``doc_id``, ``item_id`` and ``containment``, computed on the full shingle sets. Case and
    punctuation are ignored, and in scripts without spaces each character is a word. A pair at the threshold is
    missed with probability at most ``miss_rate``, regardless of document length or where the shingles occur.

    An item with fewer words than a shingle is treated as one shingle, so it matches wherever it appears in full,
    even if it is a single common word. Text that is null or has no words matches nothing. Rows with a null id are
    dropped, and duplicate ids keep the row whose text sorts first. Empty input produces an empty result.
    """
    limit_arrow_batch_size(documents.sparkSession)
    shingler = Shingler(shingle_words, loose=True, pad=False)

    def get_hash_count(size: int, window: int) -> int:
        """Return the number of hashes needed to meet ``miss_rate``.

        Each shared shingle is the minimum of both the item and its window with probability over 1 / (size + window).
        """
        return (
            math.ceil(
                math.log(miss_rate) / math.log1p(-threshold * size / (size + window))
            )
            if window > 1
            else 1
        )

    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 64, size=get_hash_count(1, 2), dtype=np.uint64
        )
        | 1
    )
    items = stored(
        _item_signatures(
            select_unique_texts(benchmark, "item_id"), shingler, multipliers
        )
    )
    min_sizes = sorted(items.groupBy("width", "window").agg(F.min("size")).collect())
    partitions = [
        _SizePartition(width, window, size, get_hash_count(size, window))
        for width, window, size in min_sizes
    ]
    bloom = _build_bloom_filter(items.selectExpr("explode(keys || shingles) AS key"))

    candidate_docs = stored(
        _find_candidate_documents(
            select_unique_texts(documents, "doc_id"),
            shingler,
            multipliers,
            partitions,
            bloom,
            threshold,
        )
    )
    scored_pairs = _compute_containment(
        stored(_candidates(candidate_docs, items, threshold)), candidate_docs, items
    )
    return scored_pairs.filter(F.col("containment") >= threshold)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Drop the documents flagged by ``find_contaminated_documents``, preserving all columns."""
    return exclude_doc_ids(
        documents, find_contaminated_documents(documents, benchmark, threshold)
    )


def _item_signatures(
    items: DataFrame, shingler: Shingler, multipliers: np.ndarray
) -> DataFrame:
    """Compute each non-empty item's shingles, shingle count, partition window and window-tagged MinHash keys."""

    def build_signatures(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
        shingles, offsets = replace(shingler, width=width).sets(batch["text"])
        sizes = np.diff(offsets)
        windows = 1 << np.ceil(np.log2(sizes)).astype(np.int64)
        minhashes = [
            np.minimum.reduceat(shingles * multiplier, offsets[:-1])
            for multiplier in multipliers
        ]
        return pa.record_batch(
            {
                "item_id": batch["id"],
                "size": sizes,
                "width": np.full_like(sizes, width),
                "window": windows,
                "keys": list_array(
                    np.column_stack(minhashes).view(np.int64) ^ windows[:, None]
                ),
                "shingles": pa.ListArray.from_arrays(offsets, shingles.view(np.int64)),
            }
        )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            widths = np.minimum(shingler.word_counts(batch["text"]), shingler.width)
            yield from (
                build_signatures(batch.filter(widths == width), width)
                for width in set(widths.tolist()) - {0}
            )

    schema = "item_id long, size long, width long, window long, keys array<long>, shingles array<long>"
    return items.mapInArrow(process_batches, schema)


def _build_bloom_filter(keys: DataFrame) -> np.ndarray:
    """Build a Bloom filter as a byte array, setting two bits per ``key``."""
    n_bits = 1 << min(
        BLOOM_ADDRESS_BITS, (BLOOM_BITS_PER_KEY * (keys.count() + 1)).bit_length()
    )
    bits = keys.selectExpr(
        f"explode(array(key, shiftright(key, {BLOOM_ADDRESS_BITS}))) AS bit"
    )
    words = (
        bits.groupBy(F.expr(f"(bit & {n_bits - 1}) >> 6"))
        .agg(F.expr("bit_or(1L << int(bit & 63))"))
        .toArrow()
    )
    bloom = np.zeros(n_bits // 64, "<i8")
    bloom[words[0].to_numpy()] = words[1].to_numpy()
    return bloom.view(np.uint8)


def _probe_bloom_filter(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that may be in the filter. There are no false negatives."""

    def is_set(bits: np.ndarray) -> np.ndarray:
        return (
            bloom[(bits >> 3) & (len(bloom) - 1)] >> (bits.astype(np.uint8) & 7) & 1
        ).view(bool)

    indices = np.flatnonzero(is_set(keys))
    return indices[is_set(keys[indices] >> BLOOM_ADDRESS_BITS)]


def _window_keys(
    shingles: np.ndarray,
    offsets: np.ndarray,
    multipliers: np.ndarray,
    partitions: Sequence[_SizePartition],
    bloom: np.ndarray,
) -> np.ndarray:
    """Compute the window MinHash keys that pass the Bloom filter.

    Returns three rows, sorted by the first: the document index, the key and the partition's minimum item size.
    MinHashes of wider windows are derived from those of narrower ones.
    """
    levels, prev_window = [], 1
    for partition in partitions:
        counts = -(-np.diff(offsets) * prev_window // partition.window)
        starts = concat_ranges(offsets[:-1], counts, partition.window // prev_window)
        levels.append((partition, starts, np.repeat(np.arange(len(counts)), counts)))
        offsets = lengths_to_offsets(counts)
        prev_window = partition.window

    matches = [np.empty((3, 0), np.int64)]
    for i, multiplier in enumerate(
        multipliers[: max((partition.n_hashes for partition in partitions), default=0)]
    ):
        minhashes = shingles * multiplier
        for partition, starts, doc_indices in levels:
            minhashes = np.minimum.reduceat(minhashes, starts)
            if i < partition.n_hashes:
                keys = minhashes.view(np.int64) ^ partition.window
                hits = _probe_bloom_filter(bloom, keys)
                matches.append(
                    [
                        doc_indices[hits],
                        keys[hits],
                        np.full(len(hits), partition.smallest),
                    ]
                )
    matches = np.concatenate(matches, axis=1)
    return matches[:, np.argsort(matches[0])]


def _find_candidate_documents(
    texts: DataFrame,
    shingler: Shingler,
    multipliers: np.ndarray,
    partitions: Sequence[_SizePartition],
    bloom: np.ndarray,
    threshold: float,
) -> DataFrame:
    """Find documents that may match an item, along with their ``keys`` and ``shingles`` that pass the Bloom filter.

    A key is dropped if too few shingles pass to reach the threshold for any item in its partition. This prevents
    a boilerplate prefix shared by many items from pairing all of them with every document that contains it.
    Returns one row per document and shingle width.
    """
    broadcast_bloom = texts.sparkSession.sparkContext.broadcast(bloom)

    def match_batch(
        batch: pa.RecordBatch, width_shingler: Shingler, group: Sequence[_SizePartition]
    ) -> Iterator[pa.RecordBatch]:
        doc_indices, keys, min_sizes = _window_keys(
            *width_shingler.sequences(batch["text"]),
            multipliers,
            group,
            broadcast_bloom.value,
        )
        if not len(keys):
            return
        matched, doc_indices = np.unique(doc_indices, return_inverse=True)
        shingles, offsets = width_shingler.sets(batch["text"].take(matched))
        hits = _probe_bloom_filter(broadcast_bloom.value, shingles.view(np.int64))
        offsets = np.searchsorted(hits, offsets)
        has_enough_shingles = np.diff(offsets)[doc_indices] / min_sizes >= threshold
        n_keys = np.bincount(doc_indices[has_enough_shingles], minlength=len(matched))
        yield pa.record_batch(
            {
                "doc_id": batch["id"].take(matched),
                "keys": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_keys), keys[has_enough_shingles]
                ),
                "shingles": pa.ListArray.from_arrays(
                    offsets, shingles[hits].view(np.int64)
                ),
            }
        ).filter(n_keys > 0)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            for width, group in groupby(partitions, lambda partition: partition.width):
                yield from match_batch(
                    batch, replace(shingler, width=width), list(group)
                )

    return texts.mapInArrow(
        process_batches, "doc_id long, keys array<long>, shingles array<long>"
    )


def _candidates(
    candidate_docs: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Return document-item pairs that share a key and whose document has enough shingles to reach the threshold."""
    doc_keys = candidate_docs.selectExpr(
        "doc_id", "size(shingles) AS n_known", "array_distinct(keys) AS keys"
    )
    doc_keys = doc_keys.selectExpr("doc_id", "n_known", "explode(keys) AS key")
    pairs = join_salted(
        doc_keys,
        items.selectExpr("item_id", "size", "explode(keys) AS key"),
        "key",
        ["doc_id"],
        "inner",
    )
    return (
        pairs.filter(F.expr("n_known / size") >= threshold)
        .select("doc_id", "item_id")
        .distinct()
    )


def _compute_containment(
    candidate_pairs: DataFrame, candidate_docs: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute, for each candidate pair, the fraction of the item's shingles that occur in the document."""
    item_shingles = join_salted(
        candidate_pairs,
        items.select("item_id", "size", "shingles"),
        "item_id",
        ["doc_id"],
        "inner",
    )
    item_shingles = item_shingles.selectExpr(
        "doc_id", "item_id", "size", "explode(shingles) AS shingle"
    )
    doc_shingles = candidate_docs.selectExpr("doc_id", "explode(shingles) AS shingle")
    overlap = (
        item_shingles.join(doc_shingles, ["doc_id", "shingle"], "left_semi")
        .groupBy("doc_id", "item_id", "size")
        .count()
    )
    return overlap.selectExpr("doc_id", "item_id", "count / size AS containment")
