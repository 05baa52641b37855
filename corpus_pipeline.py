"""Corpus pipeline: toxicity filtering, near-duplicate removal, decontamination, source mixing and tokenization.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve their input columns, regardless of name.

Null and empty texts pass the three filters but are not sampled into the mix, because they contain no words.
Texts are never truncated. Near-duplicate removal drops rows with a null id and keeps one row per duplicate
id. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from plantkpi.llm.decontamination import drop_contaminated
from plantkpi.llm.frames import write_order_keys
from plantkpi.llm.minhash_dedup import drop_near_duplicates
from plantkpi.llm.mixing import build_mixed_corpus
from plantkpi.llm.queries import (
    MIX_SHARE,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read_table,
    store_token_shards,
)
from plantkpi.llm.toxicity import drop_toxic, fit_toxicity
from plantkpi.sources.scratch import release_scratch_tables, scratch_scope, stored


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, each at most twice, and return them in schedule order."""
    return build_mixed_corpus(docs, SOURCE_WEIGHTS, MIX_SHARE)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode rows into token shards in write order, and return each row's location, length and checksum."""
    return store_token_shards(docs, output_dir, order_by=write_order_keys())


STAGES = [
    ("toxicity", filter_toxicity),
    ("minhash_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_shards", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    Once a result is written, the stage's scratch tables and the previous result are deleted. Token shards are
    written to ``output_dir``, which must not already exist, or to the shared directory by default.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as retain:
            result = (
                encode(spark, docs, sf_dir, output_dir)
                if stage is encode
                else stage(spark, docs, sf_dir)
            )
            materialized = retain(stored(result))
        release_scratch_tables(docs)
        docs = materialized
    return docs
