"""Exact top-k inner product search over a multi-index, restricted to the given score windows.

Cells are scanned in descending order of their upper bound. A window's result is final once the next bound is below
its threshold, which starts at the window's lower limit and rises to its k-th best score, so early termination
never misses a row.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantkpi.llm.batches import lengths_to_offsets, concat_ranges
from plantkpi.llm.frames import broadcast_if_small
from plantkpi.llm.multi_index import Cells, Codebook, MultiIndex, unpack_vectors
from plantkpi.sources.scratch import stored

# Cells are scored in batches. The batch size starts at this many rows and doubles until the search terminates.
FIRST_STEP_ROWS = 64

_HIT_COLUMNS = ["query_id", "window", "id", "score"]


def search(
    index: MultiIndex, queries: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Return the top ``k`` rows for each window of each query, excluding the query row itself.

    Matches have the query's label if ``same_label`` is true, and a different label otherwise.
    ``queries`` are index rows with a ``windows`` column: a list of ``window`` (its id), ``low`` and ``high``.
    Returns ``query_id``, ``window``, ``id``, ``score`` and ``rank``; ties are broken by the smaller id.

    Each query first searches only its most promising (home) shard. Those hits raise its score thresholds, and it
    is then routed only to the other shards that have a cell whose upper bound reaches one of the thresholds.
    """
    home_queries = stored(_route_queries(index, queries, only_first=True))
    home_hits = stored(_search_shards(index, home_queries, k, same_label))
    hit_stats = home_hits.groupBy("query_id", "window").agg(
        F.min("score").alias("floor"), F.count("*").alias("n")
    )
    thresholds = hit_stats.filter(F.col("n") == k).groupBy(
        F.col("query_id").alias("id")
    )
    thresholds = thresholds.agg(
        F.expr("map_from_entries(collect_list(struct(window, floor))) AS floors")
    )

    windows_sql = "transform(windows, w -> struct(w.window, greatest(w.low, floors[w.window]) AS low, w.high)) AS windows"
    narrowed = home_queries.join(thresholds, "id", "left").selectExpr(
        "id", "label", "vector", windows_sql, "shard AS home"
    )
    rerouted_queries = stored(
        _route_queries(index, narrowed, only_first=False).filter("shard <> home")
    )
    hits = home_hits.union(_search_shards(index, rerouted_queries, k, same_label))
    rank = F.row_number().over(
        Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


class Shard:
    """An in-memory index shard. The input rows must be sorted by cell."""

    def __init__(
        self, rows: pa.Table, codebooks: tuple[Codebook, Codebook], entry_type: np.dtype
    ):
        cell_ids, self.sizes = np.unique(rows["cell"].to_numpy(), return_counts=True)
        self.cells, self.starts = Cells(codebooks, cell_ids), lengths_to_offsets(
            self.sizes
        )
        self.ids = rows["id"].to_numpy()
        self.vectors = unpack_vectors(rows["vector"], entry_type)
        self.longest = np.sqrt(
            np.einsum("ij,ij->i", self.vectors, self.vectors, dtype=np.float64).max()
        )

    def best(
        self, query: np.ndarray, eligible: np.ndarray, windows: list[dict], k: int
    ) -> list[np.ndarray]:
        """Return the ids and scores of the top ``k`` eligible rows in each window."""
        top_k = [np.empty((2, 0), np.int64)] * len(windows)
        thresholds = [window["low"] for window in windows]
        typed_query = query.astype(
            _choose_score_dtype(self.longest * np.linalg.norm(query))
        )
        max_score = max(window["high"] for window in windows)
        for rows in self.visit(query, thresholds):
            rows = rows[eligible[rows]]
            scores = (
                self.vectors.take(rows, 0).astype(typed_query.dtype) @ typed_query
            ).astype(np.int64)
            if not (
                in_range := (min(thresholds) <= scores) & (scores <= max_score)
            ).any():
                continue
            scored = np.array([self.ids[rows[in_range]], scores[in_range]])
            for i, window in enumerate(windows):
                in_window = (thresholds[i] <= scored[1]) & (scored[1] <= window["high"])
                if in_window.any():
                    candidates = np.hstack([top_k[i], scored[:, in_window]])
                    top_k[i] = candidates[
                        :, np.lexsort([candidates[0], -candidates[1]])[:k]
                    ]
                    if top_k[i].shape[1] == k:
                        thresholds[i] = int(top_k[i][1, -1])
        return top_k

    def visit(self, query: np.ndarray, thresholds: list[int]) -> Iterator[np.ndarray]:
        """Yield batches of row indices from the cells whose upper bound reaches one of the ``thresholds``.

        The caller raises ``thresholds`` in place between batches.
        """
        cell_indices = []
        n_rows = 0
        batch_size = FIRST_STEP_ROWS
        min_threshold = min(thresholds)
        for bound, cell_index in self.cells.by_bound(query):
            if bound < min_threshold:
                break
            cell_indices.append(cell_index)
            n_rows += self.sizes[cell_index]
            if n_rows >= batch_size:
                yield concat_ranges(self.starts[cell_indices], self.sizes[cell_indices])
                cell_indices = []
                n_rows = 0
                batch_size = 2 * batch_size
                min_threshold = min(thresholds)
        if cell_indices:
            yield concat_ranges(self.starts[cell_indices], self.sizes[cell_indices])


def _choose_score_dtype(bound: float) -> type:
    """Return the fastest dtype that is exact for integers up to ``bound``, with one spare bit for its rounding error.

    No partial sum of an inner product exceeds the product of the two norms, regardless of summation order.
    """
    return next(
        (
            dtype
            for dtype in (np.float32, np.float64)
            if bound < 1 << np.finfo(dtype).nmant
        ),
        np.int64,
    )


def _route_queries(
    index: MultiIndex, queries: DataFrame, only_first: bool
) -> DataFrame:
    """Return one row per query and ``shard`` with a cell whose upper bound reaches one of the query's windows.

    With ``only_first``, each query is routed to its most promising shard only.
    """
    directory_broadcast = index.directory
    entry_type = index.entry_type

    def find_shards(query_id: int, query: np.ndarray, threshold: int) -> np.ndarray:
        cells, first_shards, end_shards = directory_broadcast.value
        candidate_cells = takewhile(
            lambda cell: cell[0] >= threshold, cells.by_bound(query)
        )
        indices = [
            cell_index
            for _, cell_index in islice(candidate_cells, 1 if only_first else None)
        ]
        shards = np.unique(
            concat_ranges(
                first_shards[indices], end_shards[indices] - first_shards[indices]
            )
        )
        return shards[[query_id % len(shards)]] if only_first and indices else shards

    @F.arrow_udf("array<long>")
    def route(ids: pa.Array, vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        routes = map(
            find_shards,
            ids.to_pylist(),
            unpack_vectors(vectors, entry_type),
            thresholds.to_pylist(),
        )
        return pa.array(routes, pa.list_(pa.int64()))

    return queries.withColumn(
        "shard", F.explode(route("id", "vector", F.array_min("windows.low")))
    )


def _search_shards(
    index: MultiIndex, routed: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Return each shard's top ``k`` hits per query and window. Hot shards are searched in several query blocks."""
    codebooks = index.directory.value.cells.codebooks
    entry_type = index.entry_type

    def iter_hits(rows: pa.Table, queries: pa.Table) -> Iterable[np.ndarray]:
        rows = rows.sort_by("cell")
        shard = Shard(rows, codebooks, entry_type)
        unique_labels = pc.unique(rows["label"])
        row_labels, query_labels = (
            pc.index_in(table["label"], unique_labels).fill_null(-1).to_numpy()
            for table in (rows, queries)
        )
        vectors = unpack_vectors(queries["vector"], entry_type).astype(np.int64)
        for query_id, label, query, windows in zip(
            queries["id"].to_numpy(),
            query_labels,
            vectors,
            queries["windows"].to_pylist(),
        ):
            eligible = ((row_labels == label) == same_label) & (shard.ids != query_id)
            for window, top_k in zip(windows, shard.best(query, eligible, windows, k)):
                yield np.array(np.broadcast_arrays(query_id, window["window"], *top_k))

    def search_block(rows: pa.Table, queries: pa.Table) -> pa.Table:
        return pa.table(list(np.hstack(list(iter_hits(rows, queries)))), _HIT_COLUMNS)

    block_counts = routed.groupBy("shard").agg(
        F.ceil(F.count("*") / index.layout.block_queries).alias("n_blocks")
    )
    block_counts = broadcast_if_small(
        block_counts, int(index.directory.value.end_shards.max())
    )
    queries = routed.join(block_counts, "shard").withColumn(
        "block", F.expr("pmod(xxhash64(id), n_blocks)")
    )
    rows = index.rows.join(
        queries.selectExpr("shard", "block AS wanted_by").distinct(), "shard"
    )
    cogrouped = rows.groupBy("shard", "wanted_by").cogroup(
        queries.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        search_block, ", ".join(f"{name} long" for name in _HIT_COLUMNS)
    )
