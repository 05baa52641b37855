"""Test multi-index hard negative mining against brute-force scoring of every row for every anchor."""

import math
from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantkpi.llm import window_search
from plantkpi.llm.hard_negatives import mine_hard_negatives
from plantkpi.llm.integer_vectors import quantise_embeddings
from plantkpi.llm.multi_index import IndexConfig, build_index, unpack_vectors
from tests.building import create_df, list_scratch_tables, values
from tests.llm.corpus import sample_rows, with_clashing_columns

SMALL_LAYOUT = IndexConfig(
    sample_rows=300, cell_rows=8, shard_rows=100, block_queries=7
)


def vectors(spark, rows, scale=1):
    df = create_df(spark, "vec_id long, embedding array<double>, label int", rows)
    return quantise_embeddings(with_clashing_columns(df.coalesce(3)), scale)


def brute_force_triplets(
    rows: list[tuple], anchor_stride: int, scale: int = 1
) -> list[tuple]:
    rows, triplets = [
        (vec_id, [math.floor(scale * x) for x in vector], label)
        for vec_id, vector, label in rows
    ], []
    for anchor_id, query, anchor_label in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        ranked = sorted(
            (-sum(map(mul, query, vector)), i, label)
            for i, vector, label in rows
            if i != anchor_id
        )
        for pos_score, pos_id in [
            (-distance, i) for distance, i, label in ranked if label == anchor_label
        ][:5]:
            negatives = [
                (i, -distance)
                for distance, i, label in ranked
                if label != anchor_label
                and 80 * pos_score <= -100 * distance <= 100 * pos_score
            ]
            triplets += [
                (anchor_id, pos_id, rank, neg_id, pos_score, neg_score)
                for rank, (neg_id, neg_score) in enumerate(negatives[:5], 1)
            ]
    return sorted(triplets)


def make_clustered_rows(n_rows: int, n_clusters: int, seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centroids = rng.standard_normal((n_clusters, 16))
    centroids *= 100 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = centroids[rng.integers(n_clusters, size=n_rows)] + rng.standard_normal(
        (n_rows, 16)
    )
    return [
        (vec_id, point.tolist(), int(rng.integers(3)))
        for vec_id, point in enumerate(points)
    ]


def test_sample_vectors_match_brute_force(spark, sample_dir):
    rows = sample_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    tables_before = list_scratch_tables(spark)
    actual = values(
        mine_hard_negatives(vectors(spark, rows, 256), F.col("vec_id") % 50 == 0)
    )
    assert actual == brute_force_triplets(rows, 50, 256) != []
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_handles_tied_scores_and_skewed_cell(spark, like_a_cluster):
    rng = np.random.default_rng(1)
    points = rng.permutation(
        np.concatenate(
            [rng.integers(-3, 4, (600, 7)), np.full((300, 7), 2), np.zeros((20, 7))]
        )
    )
    rows = [
        (vec_id, point.tolist(), int(rng.integers(4)))
        for vec_id, point in enumerate(points, -100)
    ]
    triplets_df = mine_hard_negatives(
        vectors(spark, rows), F.col("vec_id") % 10 == 0, layout=SMALL_LAYOUT
    )
    assert values(triplets_df) == brute_force_triplets(rows, 10)


def test_index_orders_cells_by_descending_upper_bound_and_splits_skewed_cell(spark):
    rows = make_clustered_rows(600, 20, seed=2) + [
        (vec_id, [5.0] * 16, 0) for vec_id in range(600, 1200)
    ]
    index = build_index(
        vectors(spark, rows).selectExpr(
            "vec_id AS id", "embedding", "string(label) AS label"
        ),
        SMALL_LAYOUT,
    )
    table = index.rows.toArrow()
    assert sorted(table["id"].to_pylist()) == list(range(1200))
    assert np.bincount(table["shard"].to_numpy()).max() < 2.5 * SMALL_LAYOUT.shard_rows

    matrix = unpack_vectors(table["vector"], index.entry_type).astype(int)
    cell_ids, cell_indices = np.unique(table["cell"].to_numpy(), return_inverse=True)
    for query in matrix[::100]:
        bounds, visited = zip(*index.directory.value.cells.by_bound(query))
        assert sorted(visited) == list(range(len(cell_ids))) and list(bounds) == sorted(
            bounds, reverse=True
        )
        assert all(
            (matrix[cell_indices == cell] @ query).max() <= bound
            for bound, cell in zip(bounds, visited)
        )


def test_search_prunes_most_shards_on_clustered_data(spark, monkeypatch):
    probe_counts = []
    search_shards = window_search._search_shards

    def search_shards_spy(index, routed_df, *args):
        probe_counts.append(routed_df.count())
        return search_shards(index, routed_df, *args)

    monkeypatch.setattr(window_search, "_search_shards", search_shards_spy)
    rows = make_clustered_rows(4000, 20, seed=3)
    index_config = IndexConfig(cell_rows=1, shard_rows=200)
    triplets_df = mine_hard_negatives(
        vectors(spark, rows), F.col("vec_id") % 100 == 0, layout=index_config
    )
    assert values(triplets_df) == brute_force_triplets(rows, 100)
    n_searches, n_anchors, n_shards = 2, 40, 20
    assert sum(probe_counts) < n_searches * n_anchors * n_shards / 5


@pytest.mark.parametrize("size", [1400, 2100, 3 * 10**7, 5 * 10**7])
def test_scores_are_exact_around_float32_and_float64_precision_limits(spark, size):
    points = size + np.random.default_rng(4).integers(0, 4, (60, 4))
    rows = [
        (vec_id, point.astype(float).tolist(), vec_id % 3)
        for vec_id, point in enumerate(points)
    ]
    assert values(
        mine_hard_negatives(vectors(spark, rows), F.col("vec_id") % 20 == 0)
    ) == brute_force_triplets(rows, 20)


def test_edge_case_rows(spark):
    valid = [
        (0, [10.0], 1),
        (1, [10.0], 1),
        (2, [9.0], 2),
        (3, [8.0], 2),
        (4, [7.9], 2),
        (5, [-4.0], 1),
        (6, [0.0], 1),
    ]
    valid += [
        (7, [0.5], 2),
        (8, [2.9e9], 3),
        (9, [2.9e9 - 1], 3),
        (10, [2.9e9 - 2], 4),
        (11, [1.0], 5),
    ]
    invalid_vectors = [
        None,
        [],
        [None],
        [math.nan],
        [math.inf],
        [1e300],
        [4e9],
        [9.0, 9.0],
    ]
    invalid = [(vec_id, vector, 2) for vec_id, vector in enumerate(invalid_vectors, 20)]
    invalid += [(30, [9.0], None), (None, [9.0], 2), valid[2], (3, [9.0], 2)]
    assert values(
        mine_hard_negatives(vectors(spark, valid + invalid), F.lit(True))
    ) == brute_force_triplets(valid, 1)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0, 2.0], 1)], [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)]]
)
def test_returns_no_triplets_without_vectors_positives_or_anchors(spark, rows):
    triplets_df = mine_hard_negatives(vectors(spark, rows), F.col("vec_id") == 0)
    assert (
        values(triplets_df) == []
        and triplets_df.dtypes[2] == ("rank", "int")
        and len(triplets_df.columns) == 6
    )
