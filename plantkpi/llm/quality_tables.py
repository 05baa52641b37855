"""Convert a quality model to and from a DataFrame, to inspect it and to score later crawls with the same model.

Each row holds ``log_odds`` and the ``bins`` a text must fall in for the row to apply: none for the intercept, one
for a main effect and two for a pairwise interaction. A text's score is the sigmoid of the sum over matching rows.
"""

import math
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from plantkpi.llm.additive_model import AdditiveModel
from plantkpi.llm.quality_features import FEATURE_NAMES

ENTRY_SCHEMA = (
    "bins array<struct<feature: string, above: double, up_to: double>>, log_odds double"
)


def model_to_tables(spark: SparkSession, model: AdditiveModel) -> DataFrame:
    """Return one row per lookup table entry, with schema ``ENTRY_SCHEMA``. The outermost bins are unbounded."""

    def build_bins(feature_idx: int, edges: np.ndarray) -> list[tuple]:
        return [
            (FEATURE_NAMES[feature_idx], *bounds)
            for bounds in pairwise([-math.inf, *edges.tolist(), math.inf])
        ]

    entries = [
        (list(bins), log_odds)
        for term, table in model.tables.items()
        for bins, log_odds in zip(
            product(*map(build_bins, term, model.edges(term))),
            table.tolist(),
            strict=True,
        )
    ]
    return spark.createDataFrame(entries, ENTRY_SCHEMA)


def model_from_tables(entries_df: DataFrame) -> AdditiveModel:
    """Rebuild a model from the output of ``model_to_tables``, in any row order. Its scores match the original's.

    The rows are collected to the driver. Their count depends only on the bins and interactions, and is a few
    thousand by default. Raises ValueError if the intercept is missing or a table's entry and bin counts differ.
    """
    entries_by_term = defaultdict(list, {(): []})
    for entry in sorted(entries_df.select("bins", "log_odds").collect()):
        entries_by_term[
            tuple(
                FEATURE_NAMES.index(feature_bin.feature) for feature_bin in entry.bins
            )
        ].append(entry)

    def get_bin_edges(feature_idx: int) -> np.ndarray:
        bounds = np.unique(
            [entry.bins[0][1:] for entry in entries_by_term.get((feature_idx,), [])]
        )
        return bounds[np.isfinite(bounds)]

    tables = {
        term: np.array([entry.log_odds for entry in entries_by_term[term]])
        for term in sorted(sorted(entries_by_term), key=len)
    }
    model = AdditiveModel(
        [get_bin_edges(feature_idx) for feature_idx in range(len(FEATURE_NAMES))],
        tables,
    )
    for term, table in tables.items():
        if len(table) != (expected_size := math.prod(model.shape(term))):
            term_name = (
                " & ".join(FEATURE_NAMES[feature_idx] for feature_idx in term)
                or "The intercept"
            )
            raise ValueError(
                f"{term_name} has {len(table)} entries instead of {expected_size}"
            )
    return model
