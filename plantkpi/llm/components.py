"""Distributed connected components, for graphs that need not fit in a single task."""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.operators.lookups import salt
from plantkpi.sources.scratch import stored

BATCHES_PER_MERGE = 100
_EDGE_SCHEMA = "id long, root long"


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` (the smallest reachable id) for an edge list given as two id columns.

    The smallest id of each component is omitted from the result. In each iteration, tasks contract their local
    edges to stars, then pointer jumping redirects every edge to its root's root, halving the length of long chains.
    """
    edges = id_pairs.toDF("id", "root").mapInArrow(_contract_to_stars, _EDGE_SCHEMA)
    while True:
        forest = stored(
            edges.repartition("id").mapInArrow(_contract_to_stars, _EDGE_SCHEMA)
        )
        forest = forest.withColumn("salt", salt(forest, "id"))
        roots = forest.selectExpr("root AS id", "salt")
        endpoints = forest.drop("salt").unionByName(roots, allowMissingColumns=True)
        nodes = endpoints.groupBy("id").agg(
            F.min("root").alias("component_id"),
            F.max("root").alias("last_root"),
            F.collect_set("salt").alias("salts"),
        )
        nodes = stored(nodes.filter("component_id IS NOT NULL"))
        if not nodes.filter("component_id <> last_root OR size(salts) > 0").count():
            return nodes.select("id", "component_id")
        parents = nodes.selectExpr(
            "id AS root", "component_id", "explode(salts) AS salt"
        )
        edges = forest.join(parents, ["root", "salt"], "left").selectExpr(
            "id", "coalesce(component_id, root) AS root"
        )


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node of an in-memory graph whose nodes are numbered from 0."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    while chunk := list(islice(batches, BATCHES_PER_MERGE)):
        edges = pa.Table.from_batches(chunk)
        ids, nodes = np.unique(
            np.concatenate([edges["id"], edges["root"]]), return_inverse=True
        )
        roots = ids[local_connected_components(len(ids), *np.split(nodes, 2))]
        yield pa.record_batch({"id": ids, "root": roots}).filter(ids != roots)
