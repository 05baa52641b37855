"""Test MinHash near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantkpi.llm import bucket_links, queries
from plantkpi.llm.minhash_dedup import drop_near_duplicates, find_minhash_duplicates
from plantkpi.llm.shingles import Shingler
from tests.building import values
from tests.llm.corpus import (
    components_of,
    documents,
    generate_words,
    word_ngrams,
    sample_rows,
    split_words,
)


def shingle_set(text: str | None, shingle_size: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return word_ngrams(words, min(shingle_size, len(words))) if words else set()


def brute_force_dedup(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingles = {doc_id: shingle_set(text, shingle_size) for doc_id, text in rows}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if x
        and 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y))
        and 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    return sorted(
        (i, len(shingles[i]), root, i == root)
        for i, root in components_of(shingles, edges).items()
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aAé\0 \t\n\x1c\xa0", max_size=40), min_size=2, max_size=4),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_intersection_sizes(texts, shingle_size):
    shingles, offsets = Shingler(shingle_size).sets(pa.array(texts))
    hashed = [set(doc_hashes) for doc_hashes in np.split(shingles, offsets[1:-1])]
    exact = [shingle_set(text, shingle_size) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in exact for b in exact
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(
        sample_rows(sample_dir, "documents", "doc_id", "text"), 2
    )
    assert values(queries.near_duplicate_documents(spark, sample_dir)) == expected


@pytest.mark.parametrize("crowded_blocks", [1, 1000], ids=["screened", "unscreened"])
def test_finds_all_duplicates_in_large_buckets_near_threshold(
    spark, like_a_cluster, monkeypatch, crowded_blocks
):
    """With one hash per half key, buckets hold many false positives and most edges do not involve the pivot."""
    monkeypatch.setattr(bucket_links, "BLOCK_BYTES", 40_000)
    monkeypatch.setattr(bucket_links, "CROWDED_BLOCKS", crowded_blocks)
    rng, shared_words, texts = random.Random(2), generate_words("passage", 60), []
    for group in range(30):
        base_words = shared_words + generate_words(group, 12)
        texts += [
            base_words + generate_words((group, i), rng.randrange(14))
            for i in range(rng.choice([1, 2, 3, 20]))
        ]
    rows = list(enumerate(" ".join(words) for words in rng.sample(texts, len(texts))))
    result_df = find_minhash_duplicates(
        documents(spark, rows), half_keys=8, hashes_per_half=1
    )
    assert values(result_df) == brute_force_dedup(rows, 5)


def test_edge_case_rows(spark):
    short_doc = generate_words("short", 14)
    long_doc = generate_words("long", 60_000)
    rows = [
        *enumerate([None, "", " \t", None, "One two", "one  TWO\n", "Été", "été"]),
        (10, " ".join(short_doc)),
        (11, " ".join(short_doc[:12])),
        (12, " ".join(short_doc[:10])),
        (20, " ".join(long_doc)),
        (21, " ".join(long_doc[:50_000])),
        (22, " ".join(long_doc[:30_000] + generate_words("other", 30_000))),
    ]
    actual = values(
        find_minhash_duplicates(
            documents(spark, [*rows, rows[4], (4, "Zebra"), (None, "one two")])
        )
    )
    assert actual == brute_force_dedup(rows, 5)
    assert [(doc_id, root) for doc_id, _, root, is_kept in actual if not is_kept] == [
        (5, 4),
        (11, 10),
        (21, 20),
    ]


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    docs_df = documents(
        spark, [(3, "a b c"), (2, "A b c"), (2, "A b c"), (5, None), (6, None)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id", "id") == [
        (2, "extra"),
        (5, "extra"),
        (6, "extra"),
    ]


def test_empty_input(spark):
    assert values(find_minhash_duplicates(documents(spark, []))) == []
