"""K-means clustering of stations by their time loss profile.

K-means needs many restarts. They are initialised and iterated together, so each step is one pass over all stations.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantkpi.operators.states import with_day_and_duration
from plantkpi.sources.scratch import materialize

# Maps each share column of a loss profile to its state label.
LOSS_SHARES = {
    "breakdown_share": "Breakdown",
    "micro_stop_share": "Micro Stop",
    "waiting_share": "Waiting",
    "setup_share": "Setup",
    "shortage_share": "Part Shortage",
}

Centroids = list[list[float]]


class _LloydStep(NamedTuple):
    """The result of one Lloyd iteration for one run: the cost of its centroids and the resulting cluster means."""

    cost: float
    centres: Centroids
    means: Centroids
    is_complete: bool


def loss_profiles(
    states: DataFrame, share_labels: Mapping[str, str] = LOSS_SHARES
) -> DataFrame:
    """Return each station's time per state label, normalised to sum to 1 over the given labels."""
    state_label = F.col("condition_type")
    duration = F.col("duration_us")
    losses = with_day_and_duration(states).filter(
        state_label.isin(*share_labels.values()) & (duration > 0)
    )
    total = F.sum(duration).cast("double")
    return losses.groupBy("station_id").agg(
        *(
            (F.sum(F.when(state_label == label, duration).otherwise(0)) / total).alias(
                name
            )
            for name, label in share_labels.items()
        )
    )


def cluster_stations(
    profiles: DataFrame,
    n_clusters: int = 4,
    starts: int = 32,
    tolerance: float = 0.001,
    seed: int = 0,
) -> DataFrame:
    """Add ``cluster_id`` and ``centre_distance`` to ``profiles`` (a ``station_id`` and any number of share columns).

    Uses the lowest-cost of ``starts`` runs. No cluster is empty, and there are fewer than ``n_clusters`` only if
    there are fewer distinct profiles. A run converges once no centroid moves by more than ``tolerance``.
    """
    share_cols = [column for column in profiles.columns if column != "station_id"]
    points = materialize(profiles.withColumn("point", F.array(*share_cols)))
    active_runs, converged_runs = (
        _init_kmeans_plus_plus(points, n_clusters, starts, seed),
        [],
    )
    while active_runs:
        steps, active_runs = (
            _run_lloyd_iteration(
                points, [sorted(centroids) for centroids in active_runs]
            ),
            [],
        )
        for step in steps:
            if (
                step.is_complete
                and np.linalg.norm(np.subtract(step.means, step.centres), axis=1).max()
                <= tolerance
            ):
                converged_runs.append(step)
            elif step.means not in active_runs:
                active_runs.append(step.means)
    best = min(converged_runs, default=_LloydStep(0.0, [], [], True))
    distance = F.sqrt(
        _squared_distances(_centroids_literal([best.means])[0])[F.col("cluster_id")]
    )
    return _assign_clusters(points, [best.centres]).select(
        *profiles.columns, "cluster_id", distance.alias("centre_distance")
    )


def _init_kmeans_plus_plus(
    points: DataFrame, n_clusters: int, starts: int, seed: int
) -> list[Centroids]:
    """Sample each run's initial centroids from all points, weighted by squared distance to the nearest one so far."""
    run_centroids = [[] for _ in range(starts)]
    for cluster in range(n_clusters):
        uniform_sql = f"(pmod(xxhash64({seed}, {cluster}, start, station_id), 1L << 52) + 1) / pow(2, 52)"
        weighted = _assign_clusters(points, run_centroids).withColumn(
            "pull", F.expr("coalesce(array_min(distances), 1)")
        )
        sampled = (
            weighted.filter("pull > 0")
            .groupBy("start")
            .agg(F.expr(f"min_by(point, -ln({uniform_sql}) / pull)"))
        )
        for run_id, point in sampled.collect():
            run_centroids[run_id].append(point)
    return [centroids for centroids in run_centroids if centroids]


def _run_lloyd_iteration(
    points: DataFrame, starts: Sequence[Centroids]
) -> list[_LloydStep]:
    """Advance all runs in one pass. An empty cluster is reinitialised at the point farthest from its centroid."""
    mean_sql = ", ".join(f"avg(point[{axis}])" for axis in range(len(starts[0][0])))
    cluster_stats = (
        _assign_clusters(points, starts)
        .groupBy("start", "cluster_id")
        .agg(
            F.expr(f"array({mean_sql}) AS mean"),
            F.expr("float(sum(array_min(distances))) AS cost"),
            F.expr("max(struct(array_min(distances), point)) AS worst"),
        )
    )
    steps = []
    for run_id, rows in groupby(
        sorted(cluster_stats.collect()), key=lambda row: row.start
    ):
        rows, centroids = list(rows), starts[run_id]
        means_by_id, farthest_point = {row.cluster_id: row.mean for row in rows}, max(
            row.worst for row in rows
        ).point
        means = [
            means_by_id.get(cluster, farthest_point)
            for cluster in range(len(centroids))
        ]
        steps.append(
            _LloydStep(
                sum(row.cost for row in rows),
                centroids,
                means,
                len(rows) == len(centroids),
            )
        )
    return steps


def _assign_clusters(points: DataFrame, starts: Sequence[Centroids]) -> DataFrame:
    """Return one row per point and ``start``, with squared ``distances`` and the nearest centroid as ``cluster_id``."""
    exploded = points.select(
        "*", F.posexplode(_centroids_literal(starts)).alias("start", "centres")
    )
    with_distances = exploded.withColumn(
        "distances", _squared_distances(F.col("centres"))
    )
    return with_distances.withColumn(
        "cluster_id", F.expr("int(array_position(distances, array_min(distances))) - 1")
    )


def _centroids_literal(starts: Sequence[Centroids]) -> Column:
    return F.from_json(F.lit(json.dumps(starts)), "ARRAY<ARRAY<ARRAY<DOUBLE>>>")


def _squared_distances(centroids: Column) -> Column:
    squares_sql = "zip_with(point, centre, (x, c) -> (x - c) * (x - c))"
    return F.call_function(
        "transform",
        centroids,
        F.expr(f"centre -> aggregate({squares_sql}, 0D, (sum, x) -> sum + x)"),
    )
