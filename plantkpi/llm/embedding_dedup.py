"""Detect near-duplicate embeddings using multi-pass sorted random projections.

Each pass encodes the signs of a vector's random projections as a bit string, sorts the vectors by that key and
compares each with its following neighbours (Charikar, "Similarity estimation techniques from rounding
algorithms", 2002). Similar vectors agree on most signs, so some pass is likely to sort them close together.

The passes carry only a short signature of additional sign bits. The full vector is sent only to windows where
its signature is close to another, which avoids shuffling the bulk of the data once per pass.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.llm.batches import list_array, matrix_of
from plantkpi.llm.components import connected_components, local_connected_components
from plantkpi.llm.frames import join_by_id, deduplicate_by_id, with_group_aggregates
from plantkpi.operators.lookups import join_salted
from plantkpi.operators.numbering import with_row_number
from plantkpi.sources.scratch import stored

KEY_BITS = 62
BLOCK_ROWS = 512
SIGNATURE_KEYS = 4
# Bucket sizes are estimated from TRIAL_KEYS trial keys, and reduced by adding BITS_PER_STEP prefix bits at a time.
TRIAL_KEYS = 8
BITS_PER_STEP = 4
# Estimated cost of one extra pass per vector, measured in windows of comparisons.
PASS_COST = 4
# Fraction of the miss rate budget allocated to the signature filter. The rest goes to the passes.
SIGNATURE_MISS_RATE = 0.001

_TILE_KEYS = ["pass", "label", "dimensions", "low", "high"]
_VALID_VECTOR_CONDITION = """
    label IS NOT NULL
    AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
"""


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    window: int = 32,
    miss_rate: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``, ``label``) with the same label and cosine similarity >= ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of directly linked vectors), ``component_id`` (the smallest id in
    the connected component) and ``kept``. Similarity is computed in double precision, and pairs below the threshold
    are never linked.

    In each pass, a vector is compared with the next ``window`` vectors and any others that share its key prefix.
    The prefix is extended until these buckets average a few windows, even if the vectors are skewed in one direction.
    Only dense clusters of true duplicates, which a longer prefix would not split, are compared exhaustively, block by
    block. The number of passes is chosen so that a pair at the threshold is missed with probability at most
    ``miss_rate``. Identical vectors are searched only once.

    A vector is never linked if it or its label is null, if it is empty or zero, or if it contains a null or
    non-finite component. Vectors of different lengths are never linked. Rows with a null id are dropped, and
    duplicate ids keep the row whose vector sorts first. Empty input produces an empty result.
    """
    vectors = deduplicate_by_id(
        embeddings.selectExpr(
            "bigint(vec_id) AS id", "embedding", "string(label) AS label"
        ),
        "id",
    )
    valid_vectors = vectors.filter(_VALID_VECTOR_CONDITION).withColumn(
        "dimensions", F.size("embedding")
    )
    hashed = valid_vectors.selectExpr(
        "id", *(f"xxhash64({i}, label, embedding) AS hash{i}" for i in (1, 2))
    )
    copies = with_group_aggregates(
        hashed, ["hash1", "hash2"], ["id"], original=F.min("id"), n_copies=F.count("*")
    )
    copies = stored(copies.select("id", "original", "n_copies"))
    unique_vectors = stored(
        valid_vectors.join(copies.filter("id = original").drop("original"), "id")
    )

    flip_rate = math.acos(threshold) / math.pi

    def get_pass_count(bits: int) -> int:
        collision_prob = (1 - flip_rate) ** bits
        return (
            math.ceil(
                math.log((1 - SIGNATURE_MISS_RATE) * miss_rate)
                / math.log1p(-collision_prob)
            )
            if collision_prob < 1
            else 1
        )

    uniform_bits = max(1, (unique_vectors.count() // window).bit_length())
    bits = _choose_prefix_bits(
        stored(_sort_keys(unique_vectors, TRIAL_KEYS, 0, seed + 1)),
        uniform_bits,
        window,
        get_pass_count,
    )
    # Each sign bit is less informative for skewed vectors than for uniform ones, so scale up the signature too.
    n_signature_keys = round(SIGNATURE_KEYS * bits / uniform_bits)
    keys = stored(
        _sort_keys(unique_vectors, get_pass_count(bits), n_signature_keys, seed)
    )
    windows = stored(_windows(keys, window, bits))
    max_distance = _max_hamming_distance(
        n_signature_keys * KEY_BITS, flip_rate, SIGNATURE_MISS_RATE * miss_rate
    )
    prefiltered = _filter_candidates(_tiles(keys.join(windows, "id")), max_distance)
    candidates = stored(
        _filter_candidates(
            _with_earlier_passes(prefiltered, windows), max_distance
        ).drop("signature")
    )
    verified = stored(
        _verify(
            join_by_id(
                unique_vectors.select("id", "embedding", "n_copies"), candidates, "id"
            ),
            threshold,
        )
    )

    linked = verified.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    linked = stored(
        linked.join(connected_components(verified.select("id", "root")), "id", "left")
    )
    result = vectors.join(copies, "id", "left").selectExpr(
        "id AS vec_id", "n_copies", "coalesce(original, id) AS id"
    )
    result = join_salted(result, linked, "id", ["vec_id"], "left").selectExpr(
        "vec_id",
        "coalesce(n_copies - 1, 0) + coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, id) AS component_id",
    )
    return result.withColumn("kept", F.expr("vec_id = component_id"))


def _unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = matrix_of(embeddings).astype(np.float64)
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _max_hamming_distance(n: int, flip_rate: float, miss_rate: float) -> int:
    """Return the Hamming distance that two ``n``-bit signatures exceed with probability at most ``miss_rate``."""
    binomial_pmf = np.polynomial.polynomial.polypow([1 - flip_rate, flip_rate], n)
    return int(np.sum(np.cumsum(binomial_pmf[:0:-1]) > miss_rate))


def _choose_prefix_bits(
    trial_keys: DataFrame, bits: int, window: int, get_pass_count: Callable[[int], int]
) -> int:
    """Choose the prefix length, at least ``bits``, that minimises total pass and comparison cost on the trial keys."""
    keys = trial_keys.select(
        "label", "dimensions", F.posexplode("keys").alias("pass", "key")
    )

    def mean_bucket_size(bits: int) -> float:
        buckets = keys.groupBy(
            "pass", "label", "dimensions", F.shiftright("key", KEY_BITS - bits)
        ).count()
        return (
            buckets.agg(F.expr("sum(double(count) * count) / sum(count)")).first()[0]
            or 0
        )

    bucket_sizes = {bits: mean_bucket_size(bits)}
    while (
        bucket_sizes[bits] > 2 * window and (bits := bits + BITS_PER_STEP) <= KEY_BITS
    ):
        bucket_sizes[bits] = mean_bucket_size(bits)
    return min(
        bucket_sizes,
        key=lambda bits: get_pass_count(bits)
        * (PASS_COST * window + bucket_sizes[bits]),
    )


def _sort_keys(
    vectors: DataFrame, n_passes: int, n_signature_keys: int, seed: int
) -> DataFrame:
    """Compute each vector's ``signature`` and sort ``keys`` (one per pass), packing projection signs into integers."""

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions in pc.unique(batch["dimensions"]).to_pylist():
                rows = batch.filter(pc.equal(batch["dimensions"], dimensions))
                normalised = _unit_vectors(rows["embedding"])
                planes = np.random.default_rng(seed).standard_normal(
                    (n_passes + n_signature_keys, dimensions, KEY_BITS)
                )
                keys = np.column_stack(
                    [
                        (normalised @ plane > 0) @ (1 << np.arange(KEY_BITS))
                        for plane in planes
                    ]
                )
                rows = rows.select(["id", "label", "dimensions"]).append_column(
                    "keys", list_array(keys[:, :n_passes])
                )
                yield rows.append_column("signature", list_array(keys[:, n_passes:]))

    return vectors.mapInArrow(
        project,
        "id long, label string, dimensions int, keys array<long>, signature array<long>",
    )


def _windows(keys: DataFrame, window: int, prefix_bits: int) -> DataFrame:
    """Compute each vector's ``places``: its sort position and comparison window bounds in every pass."""
    keys = keys.select(
        "id", "label", "dimensions", F.posexplode("keys").alias("pass", "key")
    )
    ordered = with_row_number(
        keys, ["pass", "label", "dimensions", "key", "id"], "position"
    )
    ordered = ordered.withColumn("key", F.shiftright("key", KEY_BITS - prefix_bits))
    bounds = {"first": F.min("position"), "last": F.max("position")}
    bucketed = with_group_aggregates(
        ordered, ["pass", "label", "dimensions", "key"], ["id"], **bounds
    )
    fields = f"pass, position, least(first, position - {window}) AS first, greatest(last, position + {window}) AS last"
    return bucketed.groupBy("id").agg(
        F.expr(f"sort_array(collect_list(struct({fields}))) AS places")
    )


def _tiles(windows: DataFrame) -> DataFrame:
    """Replicate each vector to every tile its window overlaps. A tile is a block pair (``low``, ``high``) in a pass."""
    tiles = windows.selectExpr("*", "inline(places)").selectExpr(
        "id",
        "signature",
        "pass",
        "label",
        "dimensions",
        "array(position) AS positions",
        "array(last) AS lasts",
        f"position div {BLOCK_ROWS} AS block",
        f"explode(sequence(greatest(first, 0) div {BLOCK_ROWS}, last div {BLOCK_ROWS})) AS partner",
    )
    return tiles.selectExpr(
        "* EXCEPT (partner)",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )


def _with_earlier_passes(tiles: DataFrame, windows: DataFrame) -> DataFrame:
    """Prepend the values from earlier passes to each row's ``positions`` and ``lasts``."""
    history_cols = {
        f"{field}s": F.expr(f"slice(places.{field}, 1, pass + 1)")
        for field in ("position", "last")
    }
    return tiles.join(windows, "id").withColumns(history_cols).drop("places")


def _find_new_pairs(
    tile: pa.Table, is_similar: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> list[np.ndarray]:
    """Return the row indices of the tile's pairs that satisfy ``is_similar`` and share a window for the first time.

    A pair is counted only in the first pass where it shares a window, which deduplicates pairs across passes
    without materialising them.
    """
    positions = matrix_of(tile["positions"]).T
    window_ends = matrix_of(tile["lasts"]).T
    low_rows, high_rows = (
        np.flatnonzero(np.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    high_positions = positions[-1, high_rows]
    low_idx, high_idx = np.nonzero(
        (positions[-1, low_rows, None] < high_positions)
        & (high_positions <= window_ends[-1, low_rows, None])
    )
    similar = is_similar(low_rows[low_idx], high_rows[high_idx])
    a = low_rows[low_idx[similar]]
    b = high_rows[high_idx[similar]]
    for position, window_end in zip(positions[:-1], window_ends[:-1]):
        is_new = np.maximum(position[a], position[b]) > np.minimum(
            window_end[a], window_end[b]
        )
        a, b = a[is_new], b[is_new]
    return [a, b]


def _filter_candidates(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Keep the rows of each tile that belong to a new pair with signature Hamming distance <= ``max_distance``."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        keys = matrix_of(tile["signature"]).T

        def is_similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return (
                np.sum([np.bitwise_count(key[a] ^ key[b]) for key in keys], 0)
                <= max_distance
            )

        return tile.take(np.union1d(*_find_new_pairs(tile, is_similar)))

    return tiles.groupBy(_TILE_KEYS).applyInArrow(filter_tile, tiles.schema)


def _verify(tiles: DataFrame, threshold: float) -> DataFrame:
    """Verify new pairs by cosine similarity, returning the link count and component ``root`` per tile and vector."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        normalised = _unit_vectors(tile["embedding"])
        is_linked = normalised @ normalised.T >= threshold
        a, b = _find_new_pairs(tile, lambda a, b: is_linked[a, b])
        n_links = (
            np.bincount(a, n_copies[b], len(ids))
            + np.bincount(b, n_copies[a], len(ids))
        ).astype(np.int64)
        roots = ids[local_connected_components(len(ids), a, b)]
        return pa.table({"id": ids, "n_links": n_links, "root": roots}).filter(
            n_links > 0
        )

    return tiles.groupBy(_TILE_KEYS).applyInArrow(
        verify_tile, "id long, n_links long, root long"
    )
