"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is also learned from the labels. To avoid target leakage, training features use an out-of-fold
lexicon, so the trees learn how reliable the lexicon is on unseen text.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkpi.llm.batches import limit_arrow_batch_size
from plantkpi.llm.frames import broadcast_if_small, select_unique_texts
from plantkpi.llm.toxicity_features import (
    FEATURE_NAMES,
    STEM_LENGTHS,
    STRENGTH_THRESHOLDS,
    Lexicon,
    features,
    extract_normalised_words,
)
from plantkpi.sources.scratch import stored

FOLDS = 8
CALIBRATION_FOLDS = 2
EXAMPLES_PER_TASK = 10_000
# Pseudo-count of texts added to every term, split between the classes according to the base rate.
SMOOTHING_PRIOR_COUNT = 2.0
# Weight of the raw tree score in the final score; breaks ties between equal calibrated scores.
TIE_BREAK_WEIGHT = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. If either class was missing in training, ``trees`` is None and all scores are ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    n_trees: int = 12,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train a model on documents (``doc_id``, ``text``) and their labels (``doc_id``, ``toxic``: 0 or 1).

    At most ``max_training_rows`` labelled documents are sampled by id hash. This also bounds the size of the
    lexicon, which keeps every predictive term in the sample. Null labels and labels without a matching document
    are ignored. Identical texts are deduplicated and treated as toxic if any of their labels is toxic.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    texts = select_unique_texts(documents, "doc_id")
    valid_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = stored(
        valid_labels.join(texts, "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_training_rows)
    )
    examples = (
        texts.join(broadcast_if_small(sampled_labels), "id")
        .groupBy("text")
        .agg(F.expr("double(max(toxic)) AS label"))
    )
    examples = stored(examples.withColumn("lot", F.xxhash64("text")))
    min_hashes = (
        F.min(F.when(F.col("label") == label, F.col("lot"))) for label in (0, 1)
    )
    n_examples, base_rate, *min_hashes = examples.agg(
        F.count("*"), F.avg("label"), *min_hashes
    ).first()
    if None in min_hashes:
        return ToxicityModel(base_rate or 0.0)
    # Offset each class's folds so its lowest-hash example is in a training fold; the trees then always see both classes.
    fold_offset = F.lit(
        [(CALIBRATION_FOLDS - min_hash) % FOLDS for min_hash in min_hashes]
    )[F.col("label").cast("int")]
    examples = examples.withColumn(
        "fold", F.pmod(F.col("lot") % FOLDS + fold_offset, F.lit(FOLDS)).cast("int")
    )

    lexicon = _fit_lexicon(examples, base_rate)
    features_df = stored(
        examples.select(
            "lot", "fold", "label", _feature_vector(spark, lexicon, F.col("fold"))
        )
    )
    # Partitioning and row order depend only on the examples, which makes training reproducible.
    train_df = features_df.filter(f"fold >= {CALIBRATION_FOLDS}")
    train_df = train_df.repartition(
        math.ceil(n_examples / EXAMPLES_PER_TASK), "lot"
    ).sortWithinPartitions("lot")
    trees = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        maxBins=128,
        minInstancesPerNode=2,
        seed=0,
    )
    trees = trees.fit(train_df)

    # Anchor points at 0 and 1 keep the calibration curve defined over the full range, even with few examples.
    anchors = spark.range(0, 2, 1, 1).selectExpr(
        "double(id) AS vote", "double(id) AS label"
    )
    raw_scores = _with_raw_score(
        features_df.filter(f"fold < {CALIBRATION_FOLDS}"), trees
    ).select("vote", "label")
    raw_scores = (
        raw_scores.union(anchors)
        .groupBy("vote")
        .agg(F.avg("label").alias("label"), F.count("*").alias("weight"))
    )
    calibration = IsotonicRegression(
        featuresCol="vote", weightCol="weight", predictionCol="calibrated"
    ).fit(raw_scores)
    return ToxicityModel(
        base_rate,
        Lexicon(lexicon.terms, lexicon.weights[:, FOLDS:]),
        trees,
        calibration,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the row's full ``text`` is toxic.

    The score depends only on the text, and null text is scored as an empty string. Returns one row per input
    row, including rows with null or duplicate ids; empty input gives an empty result. Does not shuffle.
    """
    return _score_documents(documents, F.col("doc_id"), model).toDF("doc_id", "score")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return (
        _score_documents(documents, F.struct("*"), model)
        .filter(F.col("score") < threshold)
        .select("carried.*")
    )


def _score_documents(
    documents: DataFrame, passthrough_col: Column, model: ToxicityModel
) -> DataFrame:
    passthrough_col = passthrough_col.alias("carried")
    if model.trees is None:
        return documents.select(passthrough_col, F.lit(model.base_rate).alias("score"))
    limit_arrow_batch_size(documents.sparkSession)
    features_df = documents.select(
        passthrough_col,
        _feature_vector(documents.sparkSession, model.lexicon, F.lit(0)),
    )
    calibrated = model.calibration.transform(_with_raw_score(features_df, model.trees))
    score = (1 - TIE_BREAK_WEIGHT) * F.col("calibrated") + TIE_BREAK_WEIGHT * F.col(
        "vote"
    )
    return calibrated.select("carried", score.alias("score"))


def _with_raw_score(features_df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "vote", vector_to_array(F.col("probability"))[1]
    )


def _feature_vector(spark: SparkSession, lexicon: Lexicon, version: Column) -> Column:
    broadcast_lexicon = spark.sparkContext.broadcast(tuple(lexicon))

    @F.arrow_udf("array<double>")
    def compute_features(texts: pa.Array, versions: pa.Array) -> pa.Array:
        return features(texts, versions, Lexicon(*broadcast_lexicon.value))

    vector = array_to_vector(compute_features(F.coalesce("text", F.lit("")), version))
    return vector.alias(
        "features", metadata={"ml_attr": {"num_attrs": len(FEATURE_NAMES)}}
    )


def _fit_lexicon(examples: DataFrame, base_rate: float) -> Lexicon:
    """Compute smoothed log odds for each word and stem: one version per held-out fold, then one using all folds."""

    @F.arrow_udf("array<string>")
    def extract_words(texts: pa.Array) -> pa.Array:
        return extract_normalised_words(texts)

    words = examples.select(
        "fold",
        "label",
        F.explode(F.array_distinct(extract_words("text"))).alias("word"),
    )
    words = (
        words.filter("word <> ''")
        .groupBy("word", "fold", "label")
        .agg(F.count("*").alias("n"))
    )
    stems = (
        F.when(F.length("word") >= length, F.substring("word", 1, length))
        for length in STEM_LENGTHS
    )
    terms = words.withColumn(
        "term", F.explode(F.array(F.expr("word || ' '"), *stems))
    ).filter("term IS NOT NULL")

    def compute_log_odds(held_out_fold: int) -> Column:
        n_toxic, n_clean = (
            F.expr(f"sum(if(label = {label} AND fold <> {held_out_fold}, n, 0))")
            for label in (1, 0)
        )
        return F.log(
            (n_toxic / base_rate + SMOOTHING_PRIOR_COUNT)
            / (n_clean / (1 - base_rate) + SMOOTHING_PRIOR_COUNT)
        )

    term_weights = terms.groupBy("term").agg(
        F.array(*map(compute_log_odds, range(FOLDS + 1))).alias("weights")
    )
    table = term_weights.filter(
        F.array_max("weights") >= STRENGTH_THRESHOLDS[0]
    ).toArrow()
    weights = np.array(table["weights"].to_pylist(), np.float32).reshape(-1, FOLDS + 1)
    return Lexicon(table["term"].combine_chunks(), weights)
