"""Tokenized documents stored as Re-Pair grammars, with random access to individual documents.

The output directory contains Parquet files with one row per shard. Binary columns hold little-endian
unsigned integers.

========== ==========================================================================================
shard       shard id, increasing in document order
n_tokens    number of tokens in the shard
min_doc_id  minimum document id in the shard
max_doc_id  maximum document id in the shard
doc_ids     document ids in storage order
doc_ends    end offset of each document's tokens within the shard
width       bytes per symbol in ``rules`` and ``sequence``: 2 or 4
terminals   32-bit: token id of each terminal symbol (terminals are numbered first)
rules       pair of symbols that each nonterminal expands to
lengths     32-bit: number of tokens that each symbol expands to
sequence    compressed symbol sequence of the shard
========== ==========================================================================================
"""

from collections.abc import Collection, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkpi.llm.batches import (
    MAX_BATCH_BYTES,
    to_binary_array,
    limit_arrow_batch_size,
    list_array,
    broadcast_with_worker_cache,
    slice_batches,
)
from plantkpi.llm.frames import broadcast_if_small
from plantkpi.llm.grammar import Grammar, compress
from plantkpi.llm.token_ids import Encoder
from plantkpi.operators.numbering import with_sum_before
from plantkpi.sources.scratch import stored
from plantkpi.sources.sinks import MAX_ID_RANGES

SHARD_SCHEMA = """
    shard long, n_tokens long, min_doc_id long, max_doc_id long, doc_ids array<long>, doc_ends array<long>,
    width long, terminals binary, rules binary, lengths binary, sequence binary
"""
# Readers fetch whole row groups, so limit each row group to a few shards.
_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": "8",
    "parquet.enable.dictionary": "false",
}


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = MAX_BATCH_BYTES,
    order_by: Sequence[Column] = (),
) -> None:
    """Tokenize documents (``doc_id``, ``text``), append ``end_id``, and write them sorted by ``order_by`` and id.

    ``path`` must not exist. Documents of any length are kept whole, and each shard holds up to about
    ``shard_bytes`` of text or one Arrow batch. ``tokenizer_file`` is a JSON file for the tokenizers library
    and is only needed on the driver.

    Null or empty text is encoded as ``end_id`` alone. All rows are written: duplicate ids are ordered
    deterministically by text hash, and null ids sort last. Empty input produces no shards.
    """
    limit_arrow_batch_size(documents.sparkSession)
    get_encoder = broadcast_with_worker_cache(
        documents.sparkSession,
        Encoder,
        Path(tokenizer_file).read_text(encoding="utf-8"),
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, batch in enumerate(
            slice_batches(batches, "text", size=shard_bytes), first_shard_id
        ):
            yield _encode_shard(shard_id, batch, get_encoder(), end_id)

    sort_keys = {f"key{i}": key for i, key in enumerate(order_by)}
    texts = documents.withColumns(sort_keys).selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text", *sort_keys
    )
    # The last sort key only mitigates skew: it lets many identical rows be split across tasks.
    texts = texts.selectExpr(
        "*", "xxhash64(text) AS text_hash", "spark_partition_id() AS origin"
    )
    sorted_texts = texts.orderBy(
        *sort_keys, F.asc_nulls_last("doc_id"), "text_hash", "origin"
    )
    sorted_texts.mapInArrow(encode_partition, SHARD_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_token_shards(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read shards as ``doc_id``, ``start`` (global token offset) and ``token_ids`` (little-endian uint32).

    If ``doc_ids`` is given, row groups are pruned by id range and only the symbols covering the requested
    documents are expanded.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    shard_sizes = shards.select("shard", "n_tokens")
    shard_offsets = with_sum_before(
        shard_sizes, [], F.shiftright("shard", 32), ["shard"], "n_tokens", "start"
    )
    requested_ids = None if doc_ids is None else set(doc_ids)
    if requested_ids is not None:
        shards = shards.filter(
            _shard_pruning_predicate(requested_ids)
            & F.exists("doc_ids", lambda doc_id: doc_id.isin(requested_ids))
        )

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            grammar, ids, offsets = (
                _deserialise_grammar(shard),
                shard["doc_ids"],
                np.array([0, *shard["doc_ends"]]),
            )
            doc_ranges = (
                [(0, len(ids))]
                if requested_ids is None
                else [
                    (i, i + 1)
                    for i, doc_id in enumerate(ids)
                    if doc_id in requested_ids
                ]
            )
            for start, stop in doc_ranges:
                doc_offsets = offsets[start : stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(ids[start:stop], pa.int64()),
                        "start": shard["start"] + doc_offsets[:-1],
                        "token_ids": to_binary_array(
                            grammar.extract(doc_offsets[0], doc_offsets[-1]),
                            doc_offsets - doc_offsets[0],
                        ),
                    }
                )

    shards_with_offsets = shards.join(
        broadcast_if_small(stored(shard_offsets.select("shard", "start"))), "shard"
    )
    return shards_with_offsets.mapInArrow(
        decode_partition, "doc_id long, start long, token_ids binary"
    )


def _shard_pruning_predicate(doc_ids: Collection[int]) -> Column:
    """Build a predicate, small enough for Parquet pushdown, that matches every shard containing any of the ids."""
    id_groups = (
        group.tolist()
        for group in np.array_split(sorted(doc_ids), MAX_ID_RANGES)
        if len(group)
    )
    return F.expr(
        " OR ".join(
            f"min_doc_id <= {group[-1]} AND max_doc_id >= {group[0]}"
            for group in id_groups
        )
        or "false"
    )


def _encode_shard(
    shard_id: int, documents: pa.RecordBatch, encoder: Encoder, end_id: int
) -> pa.RecordBatch:
    token_ids, doc_ends = encoder.encode(documents["text"])
    token_ids = np.insert(token_ids, doc_ends, end_id)
    grammar = compress(token_ids)
    columns = {
        "shard": [shard_id],
        "n_tokens": [len(token_ids)],
        "min_doc_id": pa.repeat(pc.min(documents["doc_id"]), 1),
        "max_doc_id": pa.repeat(pc.max(documents["doc_id"]), 1),
        "doc_ids": pa.ListArray.from_arrays([0, len(doc_ends)], documents["doc_id"]),
        "doc_ends": list_array(doc_ends[None] + np.arange(1, len(doc_ends) + 1)),
        "width": [grammar.sequence.itemsize],
    }
    return pa.record_batch(
        columns | {name: [array.tobytes()] for name, array in grammar._asdict().items()}
    )


def _deserialise_grammar(shard: dict) -> Grammar:
    symbol_dtype = f"<u{shard['width']}"
    return Grammar(
        np.frombuffer(shard["terminals"], "<u4"),
        np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
        np.frombuffer(shard["lengths"], "<u4"),
        np.frombuffer(shard["sequence"], symbol_dtype),
    )
