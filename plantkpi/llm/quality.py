"""Text quality scoring with an interpretable additive model, whose scores decompose into feature contributions."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantkpi.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
    probability,
)
from plantkpi.llm.batches import limit_arrow_batch_size, list_array, slice_batches
from plantkpi.llm.frames import join_by_id, select_unique_texts
from plantkpi.llm.quality_features import FEATURE_NAMES, features
from plantkpi.sources.scratch import stored


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 100_000,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Train a model on documents (``doc_id``, ``text``) and labels (``doc_id``, ``quality``: 1 for good, else 0).

    Up to ``max_training_rows`` labelled documents are sampled by id hash. Training is deterministic and does
    not depend on how the input is partitioned.

    Null labels, null ids and labels with no matching document are ignored. Null text is treated as empty.
    Duplicate ids keep the text that sorts first and the lowest label. Identical (text, label) pairs are
    deduplicated. With only one class, the model always predicts that label; with no labels, it predicts 0.5.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = select_unique_texts(documents, "doc_id")
    valid_labels = labels.filter("quality IS NOT NULL").groupBy(
        F.col("doc_id").alias("id")
    )
    valid_labels = valid_labels.agg(F.expr("double(min(quality) > 0) AS label")).join(
        texts, "id", "left_semi"
    )
    sampled_labels = stored(
        valid_labels.orderBy(F.xxhash64("id"), "id").limit(max_training_rows)
    )
    training_df = join_by_id(texts, sampled_labels, "id").select(
        F.xxhash64("text").alias("lot"),
        "label",
        _apply_to_features(list_array, "array<double>").alias("features"),
    )
    return fit_additive_model(
        stored(training_df.distinct()), len(FEATURE_NAMES), boosting
    )


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability that the full ``text`` is good) and ``weakest``.

    ``weakest`` is the feature or feature pair with the most negative contribution (the first on ties), or null if
    none is negative. Scores depend only on the text, and null text is treated as empty. Returns exactly one row
    per input row, including those with null or duplicate ids. Requires no shuffle.
    """
    return documents.select(
        "doc_id", _quality_prediction(documents, model).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_low_quality(
    documents: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows with a quality score of at least ``threshold``, preserving all columns."""
    return documents.filter(_quality_prediction(documents, model)["score"] >= threshold)


def _quality_prediction(documents: DataFrame, model: AdditiveModel) -> Column:
    limit_arrow_batch_size(documents.sparkSession)
    term_names = [
        " & ".join(FEATURE_NAMES[feature] for feature in term) or None
        for term in model.tables
    ]

    def predict(feature_matrix: np.ndarray) -> pa.Array:
        contributions = model.contributions(model.bins(feature_matrix))
        score = probability(contributions.sum(0))
        contributions[term_names.index(None)] = 0
        weakest = pa.array(term_names, pa.string()).take(contributions.argmin(0))
        return pa.StructArray.from_arrays(
            [pa.array(score), weakest], ["score", "weakest"]
        )

    return _apply_to_features(predict, "struct<score: double, weakest: string>")


def _apply_to_features(
    func: Callable[[np.ndarray], pa.Array], return_type: str
) -> Column:
    """Extract features from ``text`` in bounded-size chunks and apply ``func`` to the resulting matrix."""

    @F.arrow_udf(return_type)
    def features_udf(texts: pa.Array) -> pa.Array:
        chunks = [
            features(batch["text"])
            for batch in slice_batches([pa.record_batch({"text": texts})], "text")
        ]
        return func(np.concatenate([np.empty((0, len(FEATURE_NAMES))), *chunks]))

    return features_udf(F.coalesce("text", F.lit("")))
