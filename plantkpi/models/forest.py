"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies are rows that can be isolated by few random splits.

Spark draws a small sample for each tree and builds the trees in parallel. The forest, whose size is
bounded by its parameters, is then shipped to the scoring tasks in the UDF closure.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantkpi.models.sampling import draw_samples
from plantkpi.sources.scratch import materialize

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Trees are stored in binary heap layout: node n has children 2n + 1 and 2n + 2.
_TREE_SCHEMA = "tree INT, feature ARRAY<BIGINT>, threshold ARRAY<DOUBLE>, path_length ARRAY<DOUBLE>"

Forest = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def isolation_forest(
    rows: DataFrame,
    features: Sequence[str],
    key: Sequence[str],
    trees: int = 100,
    sample_size: int = 256,
    cutoff: float = 0.6,
    seed: int = 0,
) -> DataFrame:
    """Add ``anomaly_score``, in (0, 1], and ``is_anomaly``, true for a score above ``cutoff``.

    ``key`` uniquely identifies a row. Rows with a null feature get a null score, as do all rows if fewer
    than two are complete. Scores are deterministic for the same rows and seed.
    """
    rows = materialize(rows)
    is_complete = F.expr(" AND ".join(f"{feature} IS NOT NULL" for feature in features))
    complete_df = rows.where(is_complete).select(*key, *features)
    row_count = complete_df.count()

    score = F.lit(None).cast("double")
    if row_count >= 2:
        samples = draw_samples(complete_df, key, row_count, trees, sample_size, seed)
        mean_path = _mean_path_length(
            _build_forest(samples, features, trees, seed), features
        )
        score = F.when(
            is_complete,
            F.pow(2.0, -mean_path / expected_path_length(min(sample_size, row_count))),
        )
    scored = rows.withColumn("anomaly_score", score)
    return scored.withColumn(
        "is_anomaly", F.expr(f"(anomaly_score > {cutoff}) IS TRUE")
    )


def expected_path_length(size: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``size`` rows, c(n) in the paper."""
    if size <= 2:
        return max(size - 1, 0)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def _build_forest(
    samples: DataFrame, features: Sequence[str], trees: int, seed: int
) -> Forest:
    def fit_tree(sample: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(sample["sample"].iloc[0])
        points = sample[list(features)].to_numpy(dtype=float)
        max_depth = math.ceil(math.log2(len(points)))
        random_values = _latin_hypercube_samples(trees, 2**max_depth - 1, seed)[tree_id]
        return pd.DataFrame(
            [{"tree": tree_id, **_build_tree(points, max_depth, random_values)}]
        )

    tree_rows = (
        samples.select("sample", *features)
        .groupBy("sample")
        .applyInPandas(fit_tree, _TREE_SCHEMA)
        .collect()
    )
    return [
        (np.array(t.feature), np.array(t.threshold), np.array(t.path_length))
        for t in sorted(tree_rows)
    ]


def _latin_hypercube_samples(trees: int, n_nodes: int, seed: int) -> np.ndarray:
    """Draw a uniform value in [0, 1) per tree and node, stratified across trees (Latin hypercube sampling).

    Each tree has the same distribution as with independent draws, but the forest's scores vary less with the seed.
    """
    rng = np.random.default_rng(seed)
    strata = rng.permuted(np.tile(np.arange(trees)[:, None], n_nodes), axis=0)
    return (strata + rng.random((trees, n_nodes))) / trees


def _build_tree(
    points: np.ndarray, max_depth: int, random_values: np.ndarray
) -> dict[str, np.ndarray]:
    """Split at random down to ``max_depth``. A shallower leaf routes its rows to its leftmost descendant."""
    n_internal_nodes = len(random_values)
    feature = np.zeros(n_internal_nodes, dtype=np.int64)
    threshold = np.full(n_internal_nodes, np.inf)
    path_length = np.zeros(n_internal_nodes + 1)

    stack = [(0, 0, points)]
    while stack:
        node, depth, subset = stack.pop()
        splittable_features = (
            np.flatnonzero(np.ptp(subset, axis=0))
            if depth < max_depth and len(subset) > 1
            else []
        )
        if len(splittable_features) == 0:
            leaf_node = (node + 1) * 2 ** (max_depth - depth) - 1
            path_length[leaf_node - n_internal_nodes] = depth + expected_path_length(
                len(subset)
            )
            continue
        feature_index, split_fraction = divmod(
            random_values[node] * len(splittable_features), 1
        )
        feature[node] = splittable_features[int(feature_index)]
        values = subset[:, feature[node]]
        threshold[node] = values.min() + split_fraction * np.ptp(values)
        is_right = values > threshold[node]
        stack += [
            (2 * node + 1, depth + 1, subset[~is_right]),
            (2 * node + 2, depth + 1, subset[is_right]),
        ]
    return {"feature": feature, "threshold": threshold, "path_length": path_length}


def _mean_path_length(forest: Forest, features: Sequence[str]) -> Column:
    @F.pandas_udf("double")
    def traverse_trees(batch: pd.DataFrame) -> pd.Series:
        points = batch.to_numpy(dtype=float)
        row_indices = np.arange(len(points))
        total = np.zeros(len(points))
        for feature, threshold, path_length in forest:
            node = np.zeros(len(points), dtype=np.int64)
            for _ in range(len(feature).bit_length()):
                node = (
                    2 * node
                    + 1
                    + (points[row_indices, feature[node]] > threshold[node])
                )
            total += path_length[node - len(feature)]
        return pd.Series(total / len(forest))

    return traverse_trees(F.struct(*features))
