"""Test the suffix array and line deduplication against pure-Python reference implementations."""

import random
from bisect import bisect_left
from collections import Counter
from collections.abc import Container
from os.path import commonprefix

from plantkpi.llm import queries
from plantkpi.llm.line_dedup import remove_repeated_lines
from plantkpi.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.building import create_df, values
from tests.llm.corpus import documents, uses_python_udf, sample_rows


def reference_line_dedup(
    rows: list[tuple], frequent_lines: Container[str] = ()
) -> list[tuple]:
    """Remove repeats of long lines, frequent lines and consecutive line pairs. Assumes there are no blank lines."""
    seen, cleaned = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        stripped_lines = [line.strip(" \t\r") for line in lines]
        for i, line in enumerate(stripped_lines):
            for length in [1] * (len(line) >= 200 or line in frequent_lines) + [2] * (
                i + 1 < len(lines)
            ):
                if (span := tuple(stripped_lines[i : i + length])) in seen:
                    removed.update(range(i, i + length))
                seen.add(span)
        cleaned.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                len(removed),
            )
        )
    return cleaned


def test_suffix_and_lcp_arrays_match_naive_suffix_sort(spark, like_a_cluster):
    rng = random.Random(4)
    base = "".join(rng.choices("ab", k=40))
    texts = [
        base,
        base,
        base[:16],
        base[5:29] + "c" + base[:11],
        "a" * 19,
        "ab" * 8,
        "abc_abc_ab",
        "b",
        base[:4],
    ]
    symbols = [
        (doc_id, pos, char.encode())
        for doc_id, text in enumerate(texts)
        for pos, char in enumerate(text)
    ]
    symbols = [row for row in symbols if row[2] != b"_"]
    suffixes = {
        (doc_id, pos): texts[doc_id][pos:].partition("_")[0]
        for doc_id, pos, _ in symbols
    }
    ordered = sorted(suffixes.values())
    distinct = sorted(set(suffixes.values()))

    suffix_df = build_suffix_array(
        create_df(spark, "doc_id long, position int, symbol binary", symbols)
    )
    assert values(suffix_df, "doc_id", "position", "rank") == [
        (*key, bisect_left(ordered, s)) for key, s in suffixes.items()
    ]
    expected = [
        (bisect_left(ordered, b), len(commonprefix([a, b])))
        for a, b in zip(["", *distinct], distinct)
    ]
    assert values(build_lcp_array(suffix_df), "rank", "lcp") == expected


def test_sample_corpus_matches_reference(spark, sample_dir):
    deduped_df = queries.deduplicated_lines(spark, sample_dir)
    expected = reference_line_dedup(
        sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert values(deduped_df, "doc_id", "text", "n_removed") == expected
    assert not uses_python_udf(deduped_df)


def test_random_long_and_short_lines_match_reference(spark):
    rng, long_line = random.Random(10), "L" * 200
    lines = [*"abcdefghijkl", *(letter * 200 for letter in "ABCDEFGH")]
    texts = [f"{long_line}\nfooter", f"{long_line}\nfooter", f"{long_line}\nother"]
    rows = list(
        enumerate(
            texts
            + ["\n".join(rng.choices(lines, k=rng.randint(1, 7))) for _ in range(120)]
        )
    )
    actual = values(
        remove_repeated_lines(documents(spark, rows)), "doc_id", "text", "n_removed"
    )
    assert actual == reference_line_dedup(rows) and actual[1:3] == [
        (1, "", 2),
        (2, "other", 1),
    ]


def test_removes_single_short_lines_at_frequency_threshold(spark):
    rng = random.Random(11)
    lines = [
        *map(str, range(150)),
        *["Share this"] * 40,
        *["Back to top"] * 10,
        "L" * 200,
    ]
    texts = ["just enough"] * 8 + ["one too few"] * 7
    rows = list(
        enumerate(
            texts
            + ["\n".join(rng.choices(lines, k=rng.randint(1, 7))) for _ in range(120)]
        )
    )
    line_counts = Counter(line for _, text in rows for line in text.split("\n"))
    deduped_df = remove_repeated_lines(documents(spark, rows), frequent_line_copies=8)
    actual = values(deduped_df, "doc_id", "text", "n_removed")
    assert actual == reference_line_dedup(
        rows, {line for line, count in line_counts.items() if count >= 8}
    )
    assert [text for _, text, _ in actual[:15]] == [
        "just enough",
        *[""] * 7,
        *["one too few"] * 7,
    ]
    assert not uses_python_udf(deduped_df)


def test_edge_case_rows(spark):
    long_line = "x" * 300_000
    many_lines = "\n".join(map(str, range(20_000)))
    rows = [
        (1, f"a\nb\nc\n{long_line}"),
        (2, "new\n a\r\n\nb\nc\n\nend\nb"),
        (3, f"{many_lines}\n{long_line}\nmid\nb\nc"),
        (4, "a\nb"),
        (4, "a\nb"),
        (5, "p\nq\nr\np\nq"),
        (6, None),
        (7, ""),
        (8, "\n\n"),
        (None, "a\nb"),
    ]
    actual = remove_repeated_lines(documents(spark, rows)).collect()
    assert sorted((*row[:4], list(map(tuple, row.removed))) for row in actual) == [
        (1, rows[0][1], 4, 0, []),
        (2, "new\n\nend\nb", 8, 4, [(1, 4)]),
        (3, f"{many_lines}\nmid", 20_004, 3, [(20_000, 1), (20_002, 2)]),
        (4, "", 2, 2, [(0, 2)]),
        (5, "p\nq\nr", 5, 2, [(3, 2)]),
        (6, None, 0, 0, []),
        (7, "", 1, 0, []),
        (8, "\n\n", 3, 0, []),
    ]


def test_empty_input(spark):
    assert values(remove_repeated_lines(documents(spark, []))) == []
