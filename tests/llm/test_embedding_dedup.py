"""Test sorted-projection embedding deduplication against a brute-force pairwise comparison."""

import math

import numpy as np

from plantkpi.llm import embedding_dedup, queries
from plantkpi.llm.embedding_dedup import find_embedding_duplicates
from tests.building import create_df, values
from tests.llm.corpus import (
    components_of,
    capture_results,
    sample_rows,
    with_clashing_columns,
)


def embeddings(spark, rows):
    return with_clashing_columns(
        create_df(
            spark, "vec_id long, embedding array<double>, label int", rows
        ).coalesce(3)
    )


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = components_of(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return sorted(
        (i, degree, roots[i], i == roots[i])
        for i, degree in zip(ids.tolist(), adjacency.sum(1).tolist())
    )


def test_finds_near_duplicates_exact_duplicates_and_cluster_larger_than_window(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((250, 24))
    near_duplicates = base_vectors[:100] + 0.2 * rng.standard_normal((100, 24))
    cluster = base_vectors[0] + 0.12 * rng.standard_normal((200, 24))
    vectors = rng.permutation(
        np.concatenate(
            [base_vectors, near_duplicates, cluster, np.repeat(cluster[:2], 30, 0)]
        )
    )
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 5 == 0))
        for vec_id, vector in enumerate(vectors)
    ]
    assert values(
        find_embedding_duplicates(embeddings(spark, rows), window=4, miss_rate=1e-7)
    ) == brute_force_dedup(rows)


def test_sample_vectors_match_brute_force(spark, sample_dir):
    expected = brute_force_dedup(
        sample_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    )
    assert values(queries.near_duplicate_vectors(spark, sample_dir)) == expected


def test_verifies_only_vectors_with_similar_signatures(spark, monkeypatch):
    tile_dfs, verify = [], embedding_dedup._verify
    monkeypatch.setattr(
        embedding_dedup,
        "_verify",
        lambda df, threshold: tile_dfs.append(df) or verify(df, threshold),
    )
    rng = np.random.default_rng(4)
    base_vectors = rng.standard_normal((400, 48))
    vectors = np.concatenate(
        [base_vectors, base_vectors[:5] + 0.1 * rng.standard_normal((5, 48))]
    )
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    assert values(
        find_embedding_duplicates(embeddings(spark, rows))
    ) == brute_force_dedup(rows)
    assert values(tile_dfs[0], "id") == [
        (vec_id,) for vec_id in (*range(5), *range(400, 405))
    ]


def test_windows_stay_small_and_find_duplicates_for_anisotropic_vectors(
    spark, monkeypatch
):
    window_dfs = capture_results(monkeypatch, embedding_dedup, "_windows")
    rng = np.random.default_rng(5)
    base_vectors = 2 + rng.standard_normal((6000, 64))
    vectors = np.concatenate(
        [base_vectors, base_vectors[:300] + 0.42 * rng.standard_normal((300, 64))]
    )
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    actual = values(find_embedding_duplicates(embeddings(spark, rows)))
    assert (
        actual == brute_force_dedup(rows)
        and sum(not is_kept for *_, is_kept in actual) > 200
    )
    assert (
        window_dfs[0]
        .selectExpr("inline(places)")
        .selectExpr("avg(last - position)")
        .first()[0]
        < 4 * 32
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)] + [
        (12, [1.0, 0.0], None),
        (13, [1.0, 0.0], None),
    ]
    chain_rows = [(20, [1.0, 0.0], 1), (21, [1e300, 1.9e299], 1), (22, [1.0, 0.39], 1)]
    isolated_rows = [
        (30, [1.0, 0.0], 2),
        (31, [1.0, 0.0, 0.0], 1),
        (32, [1.0] * 5000, 1),
    ]
    bad_id_rows = [chain_rows[0], (20, [5.0, 5.0], 1), (None, [1.0, 0.0], 1)]
    actual = values(
        find_embedding_duplicates(
            embeddings(spark, rows + chain_rows + isolated_rows + bad_id_rows)
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows + isolated_rows]
    assert actual == sorted(
        [*singletons, (20, 1, 20, True), (21, 2, 20, False), (22, 1, 20, False)]
    )


def test_empty_input(spark):
    assert values(find_embedding_duplicates(embeddings(spark, []))) == []
