"""Near-duplicate detection using MinHash LSH with tensored banding.

Each document gets two small sets of half keys, and each (left, right) pair of half keys is the key for one
hash table (Christiani, "Fast locality-sensitive hashing frameworks", 2019). With the defaults, 144 minhashes
produce 324 tables keyed on 8 minhashes each, where standard banding would need 2,592.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.llm.batches import (
    to_binary_array,
    limit_arrow_batch_size,
    list_array,
    splitmix64,
    slice_batches,
)
from plantkpi.llm.bucket_links import find_bucket_edges
from plantkpi.llm.components import connected_components
from plantkpi.llm.frames import (
    broadcast_if_small,
    join_by_id,
    deduplicate_by_id,
    select_unique_texts,
    with_group_aggregates,
    exclude_doc_ids,
)
from plantkpi.llm.shingles import Shingler, compute_shingle_overlaps
from plantkpi.operators.lookups import join_salted
from plantkpi.sources.scratch import stored


def find_minhash_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    half_keys: int = 18,
    hashes_per_half: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``.
    A pair with similarity s shares a bucket with probability (1 - (1 - s^hashes_per_half)^half_keys)^2: with the
    defaults, 0.9998 at 0.8 and 0.999996 at 0.85. Every edge is verified against the full shingle sets.

    Buckets are never capped or expanded into all pairs. Identical sets are deduplicated before the search. Bucket
    members are compared with a single pivot first, and then only with members still in a different component.
    The texts are scanned twice: once to compute sketches, and once to materialise those that share a bucket.

    Null, empty or blank text has no shingles and matches nothing. Text shorter than ``shingle_words`` words forms
    a single shingle. Long texts are not truncated. Rows with a null id are dropped, and duplicate ids keep the
    row whose text sorts first. Empty input returns an empty result.
    """
    limit_arrow_batch_size(documents.sparkSession)
    shingler = Shingler(shingle_words)
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    texts = select_unique_texts(documents, "doc_id")
    sketches = stored(
        _compute_sketches(texts, shingler, half_keys, hashes_per_half, seed)
    )
    non_empty = sketches.filter("n_shingles > 0")
    exact_dups = with_group_aggregates(
        non_empty.select("id", "fingerprint"),
        ["fingerprint"],
        ["id"],
        original=F.min("id"),
    )
    exact_dups = stored(exact_dups.filter("id <> original").select("id", "original"))
    members = stored(
        _lsh_bucket_members(
            non_empty.join(broadcast_if_small(exact_dups), "id", "left_anti"), half_keys
        )
    )
    candidate_ids = stored(
        members.selectExpr("explode(array(id, pivot)) AS id").distinct()
    )
    texts = stored(join_by_id(texts, candidate_ids, "id"))

    members = stored(compute_shingle_overlaps(members, texts, shingler))
    is_similar = f"{min_jaccard.denominator} * shared >= {min_jaccard.numerator} * (n_shingles + pivot_shingles - shared)"
    components = connected_components(members.filter(is_similar).select("id", "pivot"))
    assigned = members.join(components, "id", "left")
    assigned = stored(
        assigned.selectExpr(
            "pivot", "id", "coalesce(component_id, id) AS part", "n_bytes", "n_shingles"
        )
    )
    cross_component_edges = stored(
        find_bucket_edges(assigned, texts, shingler, min_jaccard)
    )
    if cross_component_edges.count():
        components = connected_components(components.union(cross_component_edges))

    result = sketches.join(exact_dups, "id", "left").selectExpr(
        "id AS doc_id", "n_shingles", "coalesce(original, id) AS id"
    )
    result = join_salted(result, components, "id", ["doc_id"], "left")
    result = result.selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, id) AS component_id"
    )
    return result.withColumn("kept", F.expr("doc_id = component_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per ``find_minhash_duplicates`` cluster: the document with the smallest id, with all columns."""
    unique_docs = deduplicate_by_id(documents, "doc_id")
    return exclude_doc_ids(
        unique_docs,
        find_minhash_duplicates(unique_docs, shingle_words, threshold).filter(
            "NOT kept"
        ),
    )


def _compute_sketches(
    texts: DataFrame,
    shingler: Shingler,
    half_keys: int,
    hashes_per_half: int,
    seed: int,
) -> DataFrame:
    """Compute each text's shingle count, a 128-bit fingerprint of its shingle set, and its half keys."""
    multipliers = np.random.default_rng(seed).integers(
        1 << 32, size=(hashes_per_half, 2 * half_keys), dtype=np.uint32
    )

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingles, offsets = shingler.sets(batch["text"])
            non_empty = np.flatnonzero(np.diff(offsets))
            starts, high_bits = offsets[non_empty], (shingles >> 32).astype(np.uint32)

            halves = np.zeros((batch.num_rows, 2 * half_keys), np.uint64)
            for factors in multipliers | 1:
                minhashes = np.column_stack(
                    [
                        np.minimum.reduceat(high_bits * factor, starts)
                        for factor in factors
                    ]
                )
                halves[non_empty] = splitmix64(halves[non_empty] + minhashes)
            sums = np.zeros((batch.num_rows, 2), np.uint64)
            sums[non_empty] = np.column_stack(
                [
                    np.add.reduceat(terms, starts)
                    for terms in (shingles, splitmix64(shingles))
                ]
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": np.diff(offsets),
                    "fingerprint": to_binary_array(
                        sums.ravel(), 2 * np.arange(batch.num_rows + 1)
                    ),
                    "halves": list_array(halves.view(np.int64)),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "id long, n_shingles long, fingerprint binary, halves array<long>",
    )


def _lsh_bucket_members(sketches: DataFrame, half_keys: int) -> DataFrame:
    """Return distinct (``pivot``, ``id``) pairs linking each LSH bucket's pivot to its other members.

    Before pairing, half keys unique to one document are dropped, and the rest are replaced by a hash of the ids
    of the documents that share them. This deduplicates buckets that would otherwise repeat across tables.
    """
    halves = sketches.select("id", F.posexplode("halves").alias("place", "half"))
    halves = halves.selectExpr(
        "id", "xxhash64(place, half) AS half", f"place < {half_keys} AS is_left"
    )
    halves = with_group_aggregates(
        halves,
        ["half"],
        ["id"],
        "n > 1",
        n=F.count("*"),
        holders=F.bit_xor(F.xxhash64("id")),
    )
    halves_by_doc = halves.groupBy("id").agg(
        F.expr("collect_set(holders) FILTER (WHERE is_left) AS lefts"),
        F.expr("collect_set(holders) FILTER (WHERE NOT is_left) AS rights"),
    )
    bucket_keys = halves_by_doc.withColumn("lefts", F.explode("lefts")).withColumn(
        "rights", F.explode("rights")
    )
    bucket_keys = stored(
        bucket_keys.selectExpr("id", "xxhash64(lefts, rights) AS bucket")
    )
    members = with_group_aggregates(
        bucket_keys, ["bucket"], ["id"], pivot=F.min_by("id", F.xxhash64("id"))
    )
    return members.filter("id <> pivot").select("pivot", "id").distinct()
