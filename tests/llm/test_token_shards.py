"""Test that Re-Pair token shards round-trip exactly, using the tokenizers library as the reference."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plantkpi.llm import queries
from plantkpi.llm.grammar import compress
from plantkpi.llm.token_ids import Encoder
from plantkpi.llm.token_shards import read_token_shards, write_token_shards
from tests.building import values
from tests.llm.corpus import documents, generate_words, sample_rows

FRAGMENTS = [
    *" \t\n\x1c\xa0\0.,!'sJIÉßΣ7日",
    "\u030c",
    "\u0307",
    "The",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir) -> str:
    return str(tokenizer_dir / queries.ENCODING_TOKENIZER)


@pytest.fixture(
    scope="module", params=[queries.ENCODING_TOKENIZER, "byte_bpe_50k.json"]
)
def both_encoders(request, tokenizer_dir) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = (tokenizer_dir / request.param).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_rows(tokenizer_file: str, rows: list[tuple]) -> list[tuple]:
    encode = Tokenizer.from_file(tokenizer_file).encode
    id_arrays = [
        np.array([*encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for _, text in rows
    ]
    return [
        (doc_id, start, ids.tobytes())
        for (doc_id, _), start, ids in zip(
            rows, accumulate(map(len, id_arrays), initial=0), id_arrays
        )
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_ids_match_tokenizers_library(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, end_offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, end_offsets[:-1])
    ] == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), min_size=1), st.integers(1, 40)),
        min_size=1,
    ),
    st.data(),
)
def test_grammar_decodes_any_slice_exactly(repeats, data):
    ids = np.concatenate([phrase * count for phrase, count in repeats]) * 40_000
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert compress(ids).extract(start, stop).tolist() == ids[start:stop].tolist()


def test_repeats_compress_to_nested_rules():
    grammar = compress(np.tile([5, 6, 7, 8], 1024))
    assert len(grammar.sequence) + grammar.rules.size < 60
    assert grammar.lengths[grammar.sequence].sum() == 4096


def test_supports_vocabulary_beyond_uint16_range():
    ids = np.concatenate([np.arange(70_000), np.tile([3, 69_999], 5000)])
    grammar = compress(ids)
    assert len(grammar.rules) and (grammar.extract(0, len(ids)) == ids).all()


def test_sample_corpus_round_trips_and_is_compressed(
    spark, sample_dir, output_dir, tokenizer_file
):
    expected = reference_token_rows(
        tokenizer_file, sorted(sample_rows(sample_dir, "documents", "doc_id", "text"))
    )
    actual = values(queries.token_shard_digests(spark, sample_dir, output_dir))
    assert actual == [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, start, ids in expected
    ]
    bytes_per_token_expr = (
        "sum(length(terminals || rules || lengths || sequence)) / sum(n_tokens)"
    )
    assert (
        spark.read.parquet(output_dir).selectExpr(bytes_per_token_expr).first()[0] < 1.6
    )


def test_edge_case_rows_and_random_access_across_shards(
    spark, like_a_cluster, output_dir, tokenizer_file
):
    rows = [
        (-5, None),
        (-4, ""),
        (-3, " \n"),
        (-2, "again"),
        (-2, "again"),
        (-1, " ".join(generate_words(0, 400) * 100)),
    ]
    rows += [
        *((doc_id, " ".join(generate_words(doc_id, 30))) for doc_id in range(200)),
        (None, "no id"),
    ]
    write_token_shards(
        documents(spark, rows[::-1]),
        output_dir,
        tokenizer_file,
        end_id=1,
        shard_bytes=4000,
    )
    expected = reference_token_rows(tokenizer_file, rows)
    assert values(read_token_shards(spark, output_dir)) == expected
    doc_ids = [-2, 77, 999]
    assert values(read_token_shards(spark, output_dir, doc_ids)) == [
        row for row in expected if row[0] in doc_ids
    ]


def test_doc_id_lookup_uses_predicate_pushdown(
    spark, output_dir, tokenizer_file, capsys
):
    write_token_shards(
        documents(spark, [(doc_id, "text") for doc_id in range(200)]),
        output_dir,
        tokenizer_file,
        1,
        40,
    )
    read_token_shards(spark, output_dir, [7]).explain("formatted")
    assert "LessThanOrEqual(min_doc_id,7)" in capsys.readouterr().out
    for doc_ids in ([], [7], range(0, 200, 3)):
        assert values(read_token_shards(spark, output_dir, doc_ids), "doc_id") == [
            (doc_id,) for doc_id in doc_ids
        ]


def test_empty_input(spark, output_dir, tokenizer_file):
    write_token_shards(documents(spark, []), output_dir, tokenizer_file, end_id=1)
    assert values(read_token_shards(spark, output_dir)) == []
