"""Test the token-counting transducer against the SentencePiece library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from plantkpi.llm import queries, transducer
from plantkpi.llm.batches import to_byte_buffer
from plantkpi.llm.token_counts import count_tokens, load_piece_scores
from tests.building import values
from tests.llm.corpus import documents, generate_words, sample_rows

FRAGMENTS = st.sampled_from(
    [
        " ",
        "the",
        "in",
        "g",
        "é",
        "ß",
        "日本",
        "𒀀",
        "\r\n",
        "=",
        "-",
        "a",
        "<s>",
        "<0x41>",
        "1",
    ]
)
TEXTS = st.lists(
    st.builds(str.__mul__, FRAGMENTS, st.sampled_from([1, 2, 3, 90, 301])), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def model_file(tokenizer_dir) -> str:
    return str(tokenizer_dir / queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def counter(model_file) -> transducer.Transducer:
    return transducer.Transducer(load_piece_scores(model_file), prefix=b" ")


def reference_token_counts(library, rows: list[tuple]) -> list[tuple]:
    counts = (
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in rows
    )
    return [(*row, row[2] > 4096) for row in counts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        TEXTS | st.text(st.characters(codec="utf-8", exclude_characters="▁")),
        min_size=1,
        max_size=5,
    )
)
def test_chunked_counts_match_sentencepiece(counter, library, texts):
    assert counter.count(*to_byte_buffer(pa.array(texts))).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_counts_are_unchanged_after_state_table_reset(counter, library, monkeypatch):
    monkeypatch.setattr(transducer, "MAX_STATES", 10)
    for text in (" ".join(generate_words(seed, 300)) for seed in range(3)):
        assert counter.count(*to_byte_buffer(pa.array([text]))) == len(
            library.encode(text)
        )


def test_sample_corpus_matches_reference(spark, sample_dir, library):
    expected = reference_token_counts(
        library, sorted(sample_rows(sample_dir, "documents", "doc_id", "text"))
    )
    assert values(queries.token_counts(spark, sample_dir)) == expected


def test_edge_case_rows(spark, like_a_cluster, model_file, library):
    texts = [
        None,
        "",
        " ",
        "a▁▁b",
        "\0</s>",
        "7" * 4095,
        "7" * 4096,
        "a" * 400_000,
        " ".join(generate_words(1, 500) * 100),
    ]
    rows = [*enumerate(texts), (9, "twice"), (9, "twice"), (None, "no id")]
    actual = values(count_tokens(documents(spark, rows), model_file))
    assert actual == reference_token_counts(library, rows)
    assert [row[2:] for row in actual[5:7]] == [(4096, False), (4097, True)]


def test_empty_input(spark, model_file):
    assert values(count_tokens(documents(spark, []), model_file)) == []
