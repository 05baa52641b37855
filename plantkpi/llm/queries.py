"""Queries that run the corpus operators, with production settings, on the tables in an input directory.

The directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as ``<table>.parquet``.
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkpi.llm.decontamination import find_contaminated_documents
from plantkpi.llm.embedding_dedup import find_embedding_duplicates
from plantkpi.llm.identifiers import DETECTORS
from plantkpi.llm.line_dedup import remove_repeated_lines
from plantkpi.llm.minhash_dedup import find_minhash_duplicates
from plantkpi.llm.mixing import mix_sources
from plantkpi.llm.quality import fit_quality, score_quality
from plantkpi.llm.sanitisation import sanitise
from plantkpi.llm.token_counts import count_tokens
from plantkpi.llm.token_shards import read_token_shards, write_token_shards
from plantkpi.llm.toxicity import fit_toxicity, score_toxicity
from plantkpi.llm.warc import assemble_captures, read_warc, write_warc
from plantkpi.operators.lookups import join_salted
from plantkpi.sources.scratch import new_scratch_path, stored

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def near_duplicate_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's links and connected component within its label, at a cosine similarity of 0.98."""
    return find_embedding_duplicates(read_table(spark, input_dir, "embeddings"))


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    return count_tokens(
        read_table(spark, input_dir, "documents"),
        _resolve_tokenizer_path(tokenizer_dir, COUNTING_TOKENIZER),
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove repeated line sequences and repeated long lines from the documents, keeping first occurrences."""
    return remove_repeated_lines(read_table(spark, input_dir, "documents"))


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain 80% of a benchmark item's five-word shingles, and list the matching items."""
    documents = read_table(spark, input_dir, "documents")
    contaminated = find_contaminated_documents(
        documents, read_table(spark, input_dir, "benchmark")
    )
    items_by_doc = contaminated.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(struct(item_id, containment))) AS items")
    )
    return (
        documents.select("doc_id")
        .dropna()
        .distinct()
        .join(items_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "coalesce(array_max(items.containment), 0) AS containment",
            "coalesce(items, array()) AS items",
        )
    )


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's connected component, linking documents that share 80% of their two-word shingles."""
    return find_minhash_duplicates(
        read_table(spark, input_dir, "documents"), shingle_words=2
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity. A quarter of the ids are held out of training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, input_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, input_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality score and weakest feature. A third of the ids are held out for evaluation."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")
    documents = read_table(spark, input_dir, "documents")
    model = fit_quality(
        documents, read_table(spark, input_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", held_out, "score", predicted, "weakest"
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, using each source at most twice."""
    return mix_sources(
        read_table(spark, input_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE
    ).documents


def token_shard_digests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token shards, read them back and return a digest per document."""
    return store_token_shards(
        read_table(spark, input_dir, "documents"), output_dir, tokenizer_dir
    )


def store_token_shards(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Write token shards, by default to scratch storage, and return each document's offset, length and checksum."""
    spark = documents.sparkSession
    shard_dir = output_dir or new_scratch_path(spark)
    tokenizer_file = _resolve_tokenizer_path(tokenizer_dir, ENCODING_TOKENIZER)
    write_token_shards(
        documents, shard_dir, tokenizer_file, EOS_TOKEN_ID, order_by=order_by
    )
    digest_exprs = (
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )
    return read_token_shards(spark, shard_dir).selectExpr(
        "doc_id", "start", *digest_exprs
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a hash of the PII spans, all redacted spans and the sanitised text."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [detector.kind for detector in DETECTORS]
    return sanitise(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in kinds
        ),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind.isin(kinds))), 256
        ).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        "text",
    )


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, read them back and return each page's payload size, digest and record type."""
    warc_dir = output_dir or new_scratch_path(spark)
    write_warc(read_table(spark, input_dir, "pages"), warc_dir)
    records = read_warc(spark, warc_dir).selectExpr(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "if(record_type = 'response', struct(bigint(length(payload)) AS size, sha1(payload) AS digest), NULL) AS body",
        r"if(record_type = 'metadata', bigint(regexp_extract(string(payload), 'page-id: (\\S+)')), NULL) AS page_id",
    )
    captures = assemble_captures(records).selectExpr(
        "metadata[0].page_id AS page_id",
        "answer.record_type",
        "answer.body",
        "coalesce(answer.refers_to, capture_id) AS response_id",
    )
    captures = stored(captures)
    responses = captures.filter("record_type = 'response'")
    originals = responses.selectExpr("response_id", "body", "page_id AS refers_to")
    revisits = captures.filter("record_type = 'revisit'").drop("body")
    revisits = join_salted(revisits, originals, "response_id", ["page_id"], "left")
    return responses.unionByName(revisits, allowMissingColumns=True).selectExpr(
        "page_id",
        "body.size AS payload_bytes",
        "body.digest AS payload_digest",
        "record_type",
        "refers_to",
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
