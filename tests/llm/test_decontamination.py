"""Test the containment search against a brute-force comparison of all documents and benchmark items."""

import random
import string
import unicodedata

from plantkpi.llm import decontamination, queries
from plantkpi.llm.decontamination import find_contaminated_documents, drop_contaminated
from tests.building import create_df, values
from tests.llm.corpus import (
    documents,
    generate_words,
    capture_results,
    word_ngrams,
    sample_rows,
    with_clashing_columns,
    split_words,
)


def benchmark(spark, rows):
    return with_clashing_columns(create_df(spark, "item_id long, text string", rows))


def normalised_words(text: str | None) -> list[str]:
    def normalise_char(char: str) -> str:
        if char in string.punctuation or unicodedata.category(char)[0] in "PZ":
            return " "
        is_unspaced_script = unicodedata.name(char, "").startswith(
            ("CJK", "HIRAGANA", "THAI")
        )
        return f" {char} " if is_unspaced_script else char

    lowercased = (text or "").lower()
    return split_words(
        lowercased.translate(
            {ord(char): normalise_char(char) for char in set(lowercased)}
        )
    )


def brute_force_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    items, scores = [
        (item_id, words) for item_id, text in items if (words := normalised_words(text))
    ], []
    for n in {min(len(words), 5) for _, words in items}:
        item_ngrams = [
            (item_id, word_ngrams(words, n))
            for item_id, words in items
            if min(len(words), 5) == n
        ]
        for doc_id, doc_ngrams in (
            (doc_id, word_ngrams(normalised_words(text), n)) for doc_id, text in docs
        ):
            scores += [
                (doc_id, item_id, len(doc_ngrams & ngrams) / len(ngrams))
                for item_id, ngrams in item_ngrams
            ]
    return sorted(row for row in scores if row[2] >= 0.8)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    docs = sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = brute_force_contamination(
        docs, sample_rows(sample_dir, "benchmark", "item_id", "text")
    )
    actual = queries.benchmark_contamination(spark, sample_dir).collect()
    assert len(actual) == len(docs) and all(
        row.contaminated == bool(row["items"]) for row in actual
    )
    assert (
        sorted((row.doc_id, *item) for row in actual for item in row["items"])
        == expected
        != []
    )


def test_full_truncated_and_split_items_of_varying_length(spark, like_a_cluster):
    items = {
        size: generate_words(size, size) for size in (5, 6, 9, 14, 24, 54, 104, 700)
    }
    docs = []
    for size, item in items.items():
        filler = generate_words(("filler", size), 900)
        min_match_words = 4 + -(-4 * (size - 4) // 5)
        docs += [
            filler + item,
            item[:min_match_words] + filler,
            item[: min_match_words - 1] + filler,
        ]
        docs += [item[size // 2 :] + filler + item[: size // 2]]
    docs.append(
        generate_words("long", 100_000) + [f"{word.upper()}!" for word in items[14]]
    )
    docs, items = list(enumerate(map(" ".join, docs))), [
        (size, " ".join(item)) for size, item in items.items()
    ]
    actual = values(
        find_contaminated_documents(documents(spark, docs), benchmark(spark, items))
    )
    assert actual == brute_force_contamination(docs, items)
    assert (13, 14, 0.8) in actual and (32, 14, 1.0) in actual


def test_boilerplate_yields_no_candidates_and_full_benchmark_leak_is_detected(
    spark, monkeypatch
):
    candidate_dfs = capture_results(monkeypatch, decontamination, "_candidates")
    phrase = generate_words("phrase", 12)
    items = [
        (i, " ".join(phrase + generate_words(("item", i), 10 + i % 30)))
        for i in range(300)
    ]
    docs = [(i, " ".join(generate_words(i, 40) + phrase)) for i in range(500)]
    docs += [(500, " ".join(text for _, text in items)), (501, items[0][1])]
    actual = values(
        find_contaminated_documents(documents(spark, docs), benchmark(spark, items))
    )
    assert actual == brute_force_contamination(docs, items) and len(actual) == 301
    assert set(values(candidate_dfs[0], "doc_id")) == {(500,), (501,)}


def test_short_items_and_scripts_without_spaces(spark):
    rng = random.Random(8)
    vocabulary = [*generate_words("short", 25), *"山川のはกข", "，", "“", "\u3000"]
    items = [(i, " ".join(rng.choices(vocabulary, k=1 + i % 7))) for i in range(70)]
    docs = [
        (
            i,
            rng.choice(["", " "]).join(
                [*rng.choices(vocabulary, k=30), items[i % 70][1]]
            ),
        )
        for i in range(150)
    ]
    items += [(100, "Who wrote Finnegans Wake?"), (101, "长江有多长？"), (102, "?!")]
    docs += [
        (200, "Quiz: “who wrote Finnegans Wake?”"),
        (201, "他问：长江有多长。"),
        (202, "Who wrote Finnegans"),
    ]
    actual = values(
        find_contaminated_documents(documents(spark, docs), benchmark(spark, items))
    )
    assert actual == brute_force_contamination(docs, items) and actual[-2:] == [
        (200, 100, 1.0),
        (201, 101, 1.0),
    ]


def test_edge_case_rows(spark):
    leak = "one two three four five six"
    docs_df = documents(
        spark, [(1, None), (2, ""), (3, "one two"), (4, leak), (4, leak), (None, leak)]
    )
    items_df = benchmark(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "one two"),
            (4, leak),
            (4, leak),
            (5, leak),
            (None, leak),
        ],
    )
    assert values(find_contaminated_documents(docs_df, items_df)) == [
        (3, 3, 1.0),
        (4, 3, 1.0),
        (4, 4, 1.0),
        (4, 5, 1.0),
    ]
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id") == [(1,), (2,), (None,)]


def test_empty_input(spark):
    rows = [(1, "one two three four five")]
    assert (
        values(
            find_contaminated_documents(documents(spark, rows), benchmark(spark, []))
        )
        == []
    )
    assert (
        values(
            find_contaminated_documents(documents(spark, []), benchmark(spark, rows))
        )
        == []
    )
