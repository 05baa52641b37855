"""Compute exact token counts for a SentencePiece model without materialising the tokens."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from plantkpi.llm.batches import (
    MAX_BATCH_BYTES,
    limit_arrow_batch_size,
    broadcast_with_worker_cache,
    to_byte_buffer,
    slice_batches,
)
from plantkpi.llm.transducer import Transducer

# Token counts for these texts differ for unsupported models: unigram, normalising, or without byte fallback.
_PROBE_TEXTS = [
    "Unbelievably re-tokenized xylophonists, naïvely",
    "  two  spaces\t\r\n",
    "ﬁ①Ａ\u0301 𒀀𒀁 2025",
    "a",
    ".",
]


def count_tokens(
    documents: DataFrame, model_file: str, max_tokens: int = 4096
) -> DataFrame:
    """Count tokens per row (``doc_id``, ``text``), returning ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Counts match SentencePiece's, excluding BOS and EOS tokens. ``model_file`` must be a BPE model with byte
    fallback and no normalisation, or ValueError is raised. The file is only needed on the driver.

    Null or empty text has zero tokens, and long texts are not truncated. Returns one row per input row,
    including rows with null or duplicate ids, so empty input gives empty output. No shuffle is required.
    """
    limit_arrow_batch_size(documents.sparkSession)
    get_transducer = broadcast_with_worker_cache(
        documents.sparkSession,
        partial(Transducer, prefix=b" "),
        load_piece_scores(model_file),
    )

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", size=MAX_BATCH_BYTES):
            counts = get_transducer().count(*to_byte_buffer(batch["text"]))
            yield batch.select(["doc_id", "n_bytes"]).append_column(
                "n_tokens", pa.array(counts)
            )

    text = F.coalesce("text", F.lit(""))
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.replace(text, F.lit("▁"), F.lit(" ")).alias("text"),
    )
    counts = texts.mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def load_piece_scores(model_file: str) -> dict[bytes, float]:
    """Load the merge score of each regular piece, replacing SentencePiece's whitespace marker with a space."""
    model = SentencePieceProcessor(model_file=model_file)
    scores = {
        model.id_to_piece(token_id)
        .replace("▁", " ")
        .encode(): model.get_score(token_id)
        for token_id in range(len(model))
        if not (
            model.is_byte(token_id)
            or model.is_control(token_id)
            or model.is_unknown(token_id)
        )
    }
    probe_counts = Transducer(scores, prefix=b" ").count(
        *to_byte_buffer(pa.array(_PROBE_TEXTS))
    )
    if not np.array_equal(
        probe_counts, [len(model.encode(probe)) for probe in _PROBE_TEXTS]
    ):
        raise ValueError(
            f"{model_file} is not a byte-pair model with byte fallback and no normalisation."
        )
    return scores
