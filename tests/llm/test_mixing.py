"""Test source mixing: per-source word targets, the interleaving schedule and block packing."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from plantkpi.llm import queries
from plantkpi.llm.mixing import mix_sources, build_mixed_corpus
from tests.building import create_df, values
from tests.llm.corpus import (
    uses_python_udf,
    sample_rows,
    with_clashing_columns,
    split_words,
)


def create_documents_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, "doc_id long, text string, source string", rows).coalesce(3)
    )


def reference_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(capped.values())
        ) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * source_sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        capped |= {source: 2 * source_sizes[source] for source in over_cap}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_sample_corpus_meets_targets_to_nearest_word(spark, sample_dir):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = reference_targets(source_sizes)

    result_df = queries.source_mix(spark, sample_dir)
    for actual, (doc_id, text, source) in zip(
        values(result_df), sorted(rows), strict=True
    ):
        assert actual[:4] == (
            doc_id,
            len(split_words(text)),
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= actual[4] <= 2 * actual[1]
        sampled_words[source] += actual[4]
    assert sampled_words == pytest.approx(targets, abs=0.5)
    assert not uses_python_udf(result_df)


def test_slots_follow_van_der_corput_sequence_and_hold_full_blocks(
    spark, like_a_cluster
):
    rows = [
        (doc_id, "w " * (5 + doc_id % 11), "abc"[doc_id % 3]) for doc_id in range(330)
    ]
    weights = {"a": 6, "b": 1, "c": 3}
    pieces = values(
        mix_sources(create_documents_df(spark, rows), weights, block_words=10).pieces
    )

    points = [point for i in range(512) if (point := int(f"{i:09b}"[::-1], 2)) < 330]
    slot_sources = [
        "a" if point < 198 else "b" if point < 231 else "c" for point in points
    ]
    piece_sizes = defaultdict(list)
    words_read = Counter()
    for slot, offset, source, doc_id, epoch, first_word, n_words in pieces:
        assert source == slot_sources[slot] == rows[doc_id][2]
        assert (
            offset == sum(piece_sizes[slot]) and first_word == words_read[doc_id, epoch]
        )
        piece_sizes[slot].append(n_words)
        words_read[doc_id, epoch] += n_words
    assert [sum(piece_sizes[slot]) for slot in range(330)] == [10] * 330
    assert all(
        abs(n - 0.6 * i) < 3
        for i, n in enumerate(accumulate(source == "a" for source in slot_sources), 1)
    )
    first_epoch_ids = [
        doc_id for doc_id, epoch in words_read if epoch == 0 and doc_id % 3 == 0
    ]
    assert first_epoch_ids != sorted(first_epoch_ids)

    assert (
        values(
            mix_sources(
                create_documents_df(spark, rows[::-1]).repartition(4),
                weights,
                block_words=10,
            ).pieces
        )
        == pieces
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None, ""),
        (2, " \t", ""),
        (3, "w " * 100_000, "É"),
        (4, "a\xa0b c", "z"),
        (5, "a b\nc d", None),
    ]
    mix = mix_sources(
        create_documents_df(spark, [*rows, rows[3], (None, "no id", "z")]),
        (3, 1, 2),
        total_share=1.5,
    )
    assert values(mix.documents.drop("slots")) == [
        (1, 0, 0, 0.0, 0, ""),
        (2, 0, 0, 0.0, 0, ""),
        (3, 100_000, 100_000, 149_997.0, 149_997, "É"),
        (4, 2, 2, 4.0, 4, "z"),
        (5, 4, 4, 8.0, 8, None),
    ]


def test_mixed_corpus_repeats_or_drops_whole_documents(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "a b", "up"), (2, "c d", "up"), (3, "e f g h", "out"), (4, None, "up")],
    )
    mixed_df = build_mixed_corpus(docs_df, {"up": 1})
    assert mixed_df.columns == docs_df.columns
    assert values(mixed_df, "doc_id", "text") == [
        (1, "a b"),
        (1, "a b"),
        (2, "c d"),
        (2, "c d"),
    ]


def test_mixed_corpus_follows_sampling_plan_without_shuffle_join(spark, tmp_path):
    rows = [
        (
            i,
            "w " * (i % 13),
            ["a", "a", "a", "b", "b", "b", "b", "c", "d", None][i % 10],
        )
        for i in range(400)
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents"))
    docs_df = spark.read.parquet(str(tmp_path / "documents"))
    sampling_plan = values(
        mix_sources(docs_df, (3, 1, 2), 1.4, seed=5).documents,
        "doc_id",
        "size",
        "taken",
    )
    expected = Counter(
        {
            doc_id: (2 * taken + size) // (2 * size)
            for doc_id, size, taken in sampling_plan
            if size
        }
    )
    assert set(expected.values()) == {0, 1, 2}

    mixed_df = build_mixed_corpus(docs_df, (3, 1, 2), 1.4, seed=5)
    assert Counter(doc_id for (doc_id,) in values(mixed_df, "doc_id")) == expected
    assert (
        "hashpartitioning"
        not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_mixed_corpus_is_ordered_by_slot_and_every_prefix_has_target_proportions(spark):
    docs_df = create_documents_df(
        spark, [(i, "w " * (5 + i % 11), "abc"[i // 200]) for i in range(600)]
    )
    weights = {"a": 6, "b": 1, "c": 3}
    mix = mix_sources(docs_df, weights, block_words=20)
    start_slots = values(mix.pieces.filter("first_word = 0"), "slot", "doc_id")
    assert values(mix.documents.selectExpr("explode(slots)", "doc_id")) == start_slots

    mixed_rows = build_mixed_corpus(docs_df, weights, block_words=20).collect()
    schedule = iter(start_slots)
    word_counts = Counter()
    assert len(mixed_rows) >= len(start_slots) - len(weights)
    for row in mixed_rows:
        assert any(doc_id == row.doc_id for _, doc_id in schedule)
        word_counts[row.source] += len(split_words(row.text))
        assert all(
            abs(word_counts[source] - weight / 10 * word_counts.total()) < 4 * 20
            for source, weight in weights.items()
        )


def test_empty_input(spark):
    assert [
        values(df) for df in mix_sources(create_documents_df(spark, []), (3, 1, 2))
    ] == [[], []]
