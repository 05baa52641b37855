"""An inverted multi-index over integer vectors (Babenko and Lempitsky, "The inverted multi-index", 2012).

Vectors are split into two subspaces with one codebook each, and a vector's two nearest codewords identify its cell.
In each subspace, ``query . codeword + |query| * radius`` is an upper bound on the score of any vector assigned to
that codeword, and the two bounds sum to a bound for the cell. Cells are packed into shards, which tasks search
one at a time.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.llm.batches import (
    to_binary_array,
    list_array,
    matrix_of,
    lengths_to_offsets,
    to_byte_buffer,
)
from plantkpi.sources.scratch import stored

# Per-subspace limit. It caps the index at 262,144 cells, which bounds the data collected and broadcast.
MAX_CODEWORDS = 512
KMEANS_ITERATIONS = 10
# Relative margin added to upper bounds, well above the double-precision rounding error in computing them.
ROUNDING_TOLERANCE = 1e-9


class IndexConfig(NamedTuple):
    """Sample size for codebook training, and approximate row counts per cell, shard and query block."""

    sample_rows: int = 16_384
    cell_rows: int = 128
    shard_rows: int = 8192
    block_queries: int = 2048


class Codebook(NamedTuple):
    """Codewords for the subspace ``span``, with each codeword's maximum distance to its assigned vectors."""

    span: slice
    codewords: np.ndarray
    radii: np.ndarray | None = None

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each vector's nearest codeword and the distance to it."""
        subvectors = vectors[:, self.span].astype(np.float64)
        codes = (
            subvectors @ self.codewords.T - (self.codewords**2).sum(1) / 2
        ).argmax(1)
        return codes, np.linalg.norm(subvectors - self.codewords[codes], axis=1)

    def ranked(
        self, query: np.ndarray, codes: np.ndarray
    ) -> tuple[list[int], list[float]]:
        """Return ``codes`` and their upper bounds on the subspace score, sorted by descending bound."""
        subquery = query[self.span].astype(np.float64)
        codewords = self.codewords[codes]
        slack = np.linalg.norm(subquery) * self.radii[codes]
        bounds = (
            codewords @ subquery
            + slack
            + ROUNDING_TOLERANCE * (np.abs(codewords) @ np.abs(subquery) + slack)
        )
        order = np.argsort(-bounds, kind="stable")
        return codes[order].tolist(), bounds[order].tolist()


class Cells:
    """A set of non-empty cells, each with the id ``first code * MAX_CODEWORDS + second code``."""

    def __init__(self, codebooks: tuple[Codebook, Codebook], cell_ids: np.ndarray):
        self.codebooks = codebooks
        self._codes = [np.unique(codes) for codes in np.divmod(cell_ids, MAX_CODEWORDS)]
        self._places = {
            cell_id: position for position, cell_id in enumerate(cell_ids.tolist())
        }

    def by_bound(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """Yield each cell's upper bound and its position in ``cell_ids``, in descending order of bound.

        Uses the multi-sequence algorithm: a cell is pushed onto the heap only after its predecessor in one
        subspace's ranking is popped, so a caller that stops early avoids evaluating the remaining cells.
        """
        rankings = (
            codebook.ranked(query, codes)
            for codebook, codes in zip(self.codebooks, self._codes)
        )
        (first_codes, first_bounds), (second_codes, second_bounds) = rankings
        heap = [(-first_bounds[0] - second_bounds[0], 0, 0)]
        while heap:
            neg_bound, i, j = heapq.heappop(heap)
            if (
                position := self._places.get(
                    first_codes[i] * MAX_CODEWORDS + second_codes[j]
                )
            ) is not None:
                yield -neg_bound, position
            if j + 1 < len(second_codes):
                heapq.heappush(
                    heap, (-first_bounds[i] - second_bounds[j + 1], i, j + 1)
                )
            if j == 0 and i + 1 < len(first_codes):
                heapq.heappush(
                    heap, (-first_bounds[i + 1] - second_bounds[0], i + 1, 0)
                )


class CellDirectory(NamedTuple):
    """All non-empty cells and the shard range [``first_shards``, ``end_shards``) that holds each cell's rows."""

    cells: Cells
    first_shards: np.ndarray
    end_shards: np.ndarray


class MultiIndex(NamedTuple):
    """A built index. ``rows`` has ``id``, ``label``, ``cell``, ``shard`` and ``vector`` (packed ``entry_type`` values)."""

    rows: DataFrame
    directory: Broadcast
    entry_type: np.dtype
    layout: IndexConfig


def unpack_vectors(vectors: pa.ChunkedArray | pa.Array, dtype: np.dtype) -> np.ndarray:
    """Decode a non-empty array of packed index vectors into a matrix."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return to_byte_buffer(combined)[0].view(dtype).reshape(len(vectors), -1)


def build_index(vectors: DataFrame, layout: IndexConfig = IndexConfig()) -> MultiIndex:
    """Index vectors (``id``, ``label``, integer ``embedding``). The input must be non-empty and of uniform dimension."""
    spark = vectors.sparkSession
    row_max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    n_rows, max_abs = vectors.agg(F.count("*"), F.max(row_max_abs)).first()
    dtype = np.min_scalar_type(-max_abs - 1)
    codebooks = _fit_codebooks(vectors, n_rows, layout)
    encoded = stored(_encode_vectors(vectors, codebooks, dtype))

    radius_aggs = (
        F.max(F.col("distances")[subspace]).alias(f"radius{subspace}")
        for subspace in (0, 1)
    )
    cell_stats = (
        encoded.groupBy("cell")
        .agg(F.count("*"), *radius_aggs)
        .toArrow()
        .sort_by("cell")
    )
    cell_ids, sizes, *distances = (column.to_numpy() for column in cell_stats.columns)
    radii = np.zeros((2, MAX_CODEWORDS))
    for subspace, codes in enumerate(np.divmod(cell_ids, MAX_CODEWORDS)):
        np.maximum.at(radii[subspace], codes, distances[subspace])
    cells = Cells(
        tuple(
            codebook._replace(radii=code_radii)
            for codebook, code_radii in zip(codebooks, radii)
        ),
        cell_ids,
    )

    # Adjacent cells share a shard. A skewed cell larger than a shard (e.g. many duplicates) is split across several.
    first_shards = lengths_to_offsets(sizes)[:-1] // layout.shard_rows
    n_shards = -(-sizes // layout.shard_rows)
    cell_shards = spark.createDataFrame(
        pa.table({"cell": cell_ids, "first_shard": first_shards, "n_shards": n_shards})
    )
    rows = encoded.join(F.broadcast(cell_shards), "cell").selectExpr(
        "id",
        "label",
        "cell",
        "first_shard + pmod(xxhash64(id), n_shards) AS shard",
        "vector",
    )
    directory = CellDirectory(cells, first_shards, first_shards + n_shards)
    return MultiIndex(rows, spark.sparkContext.broadcast(directory), dtype, layout)


def _fit_codebooks(
    vectors: DataFrame, n_rows: int, layout: IndexConfig
) -> list[Codebook]:
    """Fit one k-means codebook per subspace on a deterministic sample selected by id hash."""
    id_hash = F.xxhash64("id")
    sample = vectors.filter(
        F.pmod(id_hash, F.lit(n_rows)) < 2 * layout.sample_rows + 100
    )
    sample = matrix_of(
        sample.orderBy(id_hash, "id").limit(layout.sample_rows).toArrow()["embedding"]
    )
    n_codewords = min(math.isqrt(n_rows // layout.cell_rows) + 1, MAX_CODEWORDS)

    def fit_codebook(span: slice) -> Codebook:
        subvectors = sample[:, span].astype(np.float64)
        unique_indices = np.sort(np.unique(subvectors, axis=0, return_index=True)[1])
        codebook = Codebook(span, subvectors[unique_indices[:n_codewords]])
        for _ in range(KMEANS_ITERATIONS):
            codes, _ = codebook.nearest(sample)
            codebook = Codebook(
                span,
                np.array(
                    [subvectors[codes == code].mean(0) for code in np.unique(codes)]
                ),
            )
        return codebook

    midpoint = sample.shape[1] // 2
    return [fit_codebook(slice(midpoint)), fit_codebook(slice(midpoint, None))]


def _encode_vectors(
    vectors: DataFrame, codebooks: list[Codebook], dtype: np.dtype
) -> DataFrame:
    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = matrix_of(batch["embedding"])
            (first_codes, second_codes), distances = zip(
                *(codebook.nearest(matrix) for codebook in codebooks)
            )
            offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "label": batch["label"],
                    "vector": to_binary_array(matrix.astype(dtype).ravel(), offsets),
                    "cell": first_codes * MAX_CODEWORDS + second_codes,
                    "distances": list_array(np.column_stack(distances)),
                }
            )

    return vectors.mapInArrow(
        encode_batches,
        "id long, label string, vector binary, cell long, distances array<double>",
    )
