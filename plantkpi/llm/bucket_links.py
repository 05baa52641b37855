"""Find exact similarity edges between MinHash bucket members still in different components after pivot comparison.

Members are compared in tiles (pairs of bounded-size blocks), and the tile count is quadratic in the bucket size.
Large buckets of dissimilar members come from a shared template combined with unique text per member. If any bucket
is oversized, members are first pruned in linear time by how many of their shingles occur in another component.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.llm.batches import slice_batches
from plantkpi.llm.frames import join_by_id
from plantkpi.llm.shingles import Shingler
from plantkpi.operators.lookups import join_salted
from plantkpi.sources.scratch import stored

# Target text size per block. Each row adds a fixed overhead, which also bounds the number of rows per block.
BLOCK_BYTES = 1 << 21
BYTES_PER_ROW = 2048
# Pruning shuffles one row per shingle, so it only pays off when each text would be copied to more tiles than this.
CROWDED_BLOCKS = 8


def find_bucket_edges(
    members: DataFrame, texts: DataFrame, shingler: Shingler, threshold: Fraction
) -> DataFrame:
    """Return enough edges to connect all components that have a pair of similar members under the same ``pivot``.

    ``members`` must be materialized, with columns ``pivot``, ``id``, ``part`` (component id), ``n_bytes`` and
    ``n_shingles``. Pruning only reduces the number of comparisons and does not change which components are merged.
    """
    members = members.withColumn("is_remote", F.lit(False))
    layout = stored(_plan_blocks(members))
    if layout.filter(F.col("outer_blocks") > CROWDED_BLOCKS).count():
        unresolved = stored(
            join_salted(members, layout.select("pivot"), "pivot", ["id"], "inner")
        )
        members = stored(_prune_members(unresolved, texts, shingler, threshold))
        layout = stored(_plan_blocks(members))
    return _find_spanning_edges(
        stored(_tiles(members, layout)), texts, shingler, threshold
    )


def _plan_blocks(members: DataFrame) -> DataFrame:
    """Compute the inner and outer block counts for each pivot whose members need to be compared.

    Inner members need not be compared with each other. They are either the largest component (``inner_part``)
    or the ``is_remote`` members (``inner_part`` is null), whichever has more text.
    """
    component_sizes = members.groupBy("pivot", "part").agg(
        F.expr(f"sum(n_bytes + {BYTES_PER_ROW}) AS size"),
        F.expr(f"sum(if(is_remote, n_bytes + {BYTES_PER_ROW}, 0)) AS remote_size"),
    )
    block_counts = component_sizes.groupBy("pivot").agg(
        F.expr(
            "if(sum(remote_size) > max(size), NULL, max(struct(size, part)).part) AS inner_part"
        ),
        F.expr(
            f"ceil(greatest(sum(remote_size), max(size)) / {BLOCK_BYTES}) AS inner_blocks"
        ),
        F.expr(
            f"ceil((sum(size) - greatest(sum(remote_size), max(size))) / {BLOCK_BYTES}) AS outer_blocks"
        ),
    )
    return block_counts.filter("outer_blocks > 0")


def _prune_members(
    members: DataFrame, texts: DataFrame, shingler: Shingler, threshold: Fraction
) -> DataFrame:
    """Drop members that cannot match any other component, and flag low-overlap members as ``is_remote``.

    Members of different components can only share shingles that occur in multiple components. For a threshold t,
    a match requires these shingles to make up at least t of each set, and 2t / (1 + t) of at least one set.
    Members below the second bound are flagged.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingles, offsets = shingler.sets(batch["text"])
            keys = batch.select(["id", "part"]).take(
                np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            )
            yield keys.append_column("shingle", pa.array(shingles.view(np.int64)))

    member_ids = stored(members.select("id", "part").distinct())
    postings = stored(
        join_by_id(texts, member_ids, "id").mapInArrow(
            explode_shingles, "id long, part long, shingle long"
        )
    )
    common = (
        postings.groupBy("shingle")
        .agg(F.expr("min(part) < max(part) AS is_common"))
        .filter("is_common")
    )
    counts = (
        join_salted(
            postings, stored(common.select("shingle")), "shingle", ["id"], "inner"
        )
        .groupBy("id")
        .count()
    )

    num, den = threshold.as_integer_ratio()
    candidates = members.join(counts, "id").filter(
        f"{den} * count >= {num} * n_shingles"
    )
    return candidates.withColumn(
        "is_remote", F.expr(f"{num + den} * count < {2 * num} * n_shingles")
    ).drop("count")


def _tiles(members: DataFrame, layout: DataFrame) -> DataFrame:
    """Replicate each member to every tile (``low``, ``high`` block pair) of its pivot that includes its ``block``."""
    joined = join_salted(members, layout, "pivot", ["id"], "inner")
    tiles = joined.withColumn(
        "is_inner", F.expr("coalesce(part = inner_part, is_remote)")
    ).selectExpr(
        "pivot",
        "id",
        "part",
        "if(is_inner, outer_blocks + pmod(hash(id), inner_blocks), pmod(hash(id), outer_blocks)) AS block",
        "explode(sequence(0L, outer_blocks + if(is_inner, 0, inner_blocks) - 1)) AS partner",
    )
    return tiles.selectExpr(
        "* EXCEPT (partner)",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )


def _find_spanning_edges(
    tiles: DataFrame, texts: DataFrame, shingler: Shingler, threshold: Fraction
) -> DataFrame:
    """Compare the two blocks of each tile on full shingle sets, and return a spanning forest of their components.

    The Hamming distance between two parity bitmaps is a lower bound on the size of their sets' symmetric
    difference, so the bitmaps cheaply filter out most pairs with no false negatives.
    """
    max_diff_ratio = (1 - threshold) / (1 + threshold)

    def meets_threshold(diff_size: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return (
            diff_size * max_diff_ratio.denominator
            <= total_size * max_diff_ratio.numerator
        )

    def compare_blocks(tile: pa.Table) -> pa.Table:
        shingles, offsets = shingler.sets(tile["text"].combine_chunks())
        sets = np.split(shingles, offsets[1:-1])
        sizes = np.diff(offsets)
        bitmaps = _parity_bitmaps(shingles, offsets)
        in_low, in_high = (
            np.equal(tile["block"], tile[side]) for side in ("low", "high")
        )
        components = tile["part"].to_numpy().copy()
        edges = []
        for a in np.flatnonzero(in_low):
            candidates = np.flatnonzero(in_high & (components != components[a]))
            hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[a]).sum(
                1, dtype=np.int64
            )
            for b in candidates[
                meets_threshold(hamming_distances, sizes[candidates] + sizes[a])
            ]:
                if components[a] != components[b] and meets_threshold(
                    len(np.setxor1d(sets[a], sets[b], True)), sizes[a] + sizes[b]
                ):
                    edges.append((components[a], components[b]))
                    components[components == components[b]] = components[a]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["left_id", "right_id"]
        )

    tiles = join_by_id(texts, tiles, "id").groupBy("pivot", "low", "high")
    return tiles.applyInArrow(compare_blocks, "left_id long, right_id long")


def _parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, setting each bit that an odd number of shingles hash to (about 4 bits per shingle)."""
    sizes = np.diff(offsets)
    width = 64 * (len(shingles) // (16 * len(sizes)) + 1)
    bit_indices = np.repeat(np.arange(len(sizes)) * width, sizes) + (
        shingles % width
    ).astype(np.int64)
    parity = np.bincount(bit_indices, minlength=len(sizes) * width).astype(np.uint8) & 1
    return np.packbits(parity).view(np.uint64).reshape(len(sizes), -1)
