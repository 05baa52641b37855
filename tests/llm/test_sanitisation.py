"""Test PII detection against Python's regular expressions, and disclosing-term redaction on a synthetic corpus.

All addresses and numbers in these tests are fictitious.
"""

import hashlib
import math
import random
import re
from collections import Counter

from plantkpi.llm import queries, sanitisation
from plantkpi.llm.sanitisation import sanitise
from tests.building import values
from tests.llm.corpus import documents, capture_results, uses_python_udf, sample_rows


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def identifiers(text: str) -> list[tuple]:
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def redacted(text: str) -> str:
    segments, cursor = [], 0
    for kind, start, end in identifiers(text):
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(segments) + text[cursor:]


def test_sample_corpus_matches_reference(spark, sample_dir):
    result_df = queries.personal_data(spark, sample_dir)
    rows = sorted(sample_rows(sample_dir, "documents", "doc_id", "text"))
    for actual, (doc_id, text) in zip(values(result_df), rows, strict=True):
        spans = identifiers(text)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PII_PATTERNS]
        assert actual[:6] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in actual[6].split(",")
            if span and not span.startswith("term")
        ] == formatted_spans
        assert actual[6] or actual[7] == text
    assert not uses_python_udf(result_df)


def test_adjacent_overlapping_and_invalid_identifiers(spark):
    rng = random.Random(5)
    fragments = [*"@.-_+ (x0\n😀\ufeff", "a@b.c", "1.2.3.4", "256", "007"]
    fragments += ["4111 1111 1111 1111", "+4 000000000006", "+1 (555) 01"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)]
    actual = sorted(
        sanitise(documents(spark, enumerate(texts)), max_disclosure=1).collect()
    )
    assert [[span[:3] for span in row.spans] for row in actual] == list(
        map(identifiers, texts)
    )
    assert [row.text for row in actual] == list(map(redacted, texts))


def test_disclosing_terms_are_generalised_or_removed_in_all_documents(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(sanitisation, "MAX_BROADCAST_ROWS", 14)
    frequent_term_dfs = capture_results(monkeypatch, sanitisation, "_commonest")
    texts = ["ask the Quartermaster Zyx at q@example.org"] * 9 + [
        "the ZYX or the quartermaster?",
        "glad about Tuesday",
    ]
    texts += ["ask the queen at the quay", "they take it"] * 60 + [
        "take retrovir, it treats HIV"
    ] * 3
    texts += ["ask Thackwray at +1 555 010 0199"]
    actual = dict(
        values(
            sanitise(documents(spark, enumerate(texts)), protected=["hiv"]),
            "doc_id",
            "text",
        )
    )
    assert actual[0] == "ask the Qu* [REMOVED] at [EMAIL]"
    assert actual[9] == "the [REMOVED] or the qu*?"
    assert [actual[doc_id] for doc_id in (10, 11, 12)] == texts[10:13]
    assert actual[131] == "take [REMOVED], it [REMOVED] [PROTECTED]"
    assert actual[134] == "ask Th* at [PHONE]"
    terms = {term for (term,) in values(frequent_term_dfs[0], "term")}
    assert len(terms) <= 14 and {"the", "zyx"} <= terms and "retrovir" not in terms


def find_disclosing_spans(texts: list[str], context_words: int) -> list[list[tuple]]:
    """For each text, return (start, end, replacement) for words disclosing over 95% of any entity's information."""
    words = [list(re.finditer(r"[^\W_]+", text)) for text in texts]
    doc_freq, doc_entities, cooccurrences = (
        Counter(
            term
            for doc_words in words
            for term in {word[0].lower() for word in doc_words}
        ),
        set(),
        set(),
    )
    for doc_id, text in enumerate(texts):
        for _, start, end in identifiers(text):
            context = [word for word in words[doc_id] if word.start() < start][
                -context_words:
            ]
            context += [word for word in words[doc_id] if word.start() >= end][
                :context_words
            ]
            doc_entities.add((doc_id, text[start:end].lower()))
            cooccurrences |= {
                (doc_id, text[start:end].lower(), word[0].lower()) for word in context
            }
    information = {
        entity: math.log(len(texts) / n)
        for entity, n in Counter(entity for _, entity in doc_entities).items()
    }

    def find_risky_terms(prefix_len: int | None) -> set[str]:
        counts = {term[:prefix_len]: n for term, n in reversed(doc_freq.most_common())}
        joint_counts = Counter(
            row[1:]
            for row in {
                (doc_id, entity, term[:prefix_len])
                for doc_id, entity, term in cooccurrences
            }
        )
        return {
            t
            for (entity, t), n in joint_counts.items()
            if math.log(min(n / counts[t], 1)) > -0.05 * information[entity]
        }

    risky_terms = find_risky_terms(None)
    risky_prefixes = find_risky_terms(2)
    spans = [[] for _ in texts]
    for doc_id, word in (
        (doc_id, word)
        for doc_id, doc_words in enumerate(words)
        for word in doc_words
        if word[0].lower() in risky_terms
    ):
        if not any(
            start <= word.start() < end for _, start, end in identifiers(texts[doc_id])
        ):
            can_generalise = (
                len(word[0]) > 2 and word[0][:2].lower() not in risky_prefixes
            )
            spans[doc_id].append(
                (*word.span(), f"{word[0][:2]}*" if can_generalise else "[REMOVED]")
            )
    return spans


def test_disclosing_terms_match_python_reference(spark):
    rng = random.Random(11)
    common = [
        "the",
        "and",
        "42",
        "7-11",
        "is,",
        "1.2.3.999",
        "4111111111111111",
        "+1 555 010 0199",
    ]
    rare = [f"{rng.choice(['Th', 'an', 'Zy', 'Qu'])}{n}x" for n in range(300)] + [
        f"u{n}@b.co" for n in range(40)
    ]
    texts = [
        " ".join(rng.choice(rng.choice([common, common, rare])) for _ in range(9))
        for _ in range(150)
    ]
    actual = sorted(
        sanitise(documents(spark, enumerate(texts)), context_words=3).collect()
    )
    expected = find_disclosing_spans(texts, 3)
    assert [
        [tuple(span[1:]) for span in row.spans if span.kind == "term"] for row in actual
    ] == expected
    assert len({replacement for spans in expected for *_, replacement in spans}) > 1


def test_redacts_names_near_numbers_and_recently_added_unicode_letters(spark):
    texts = [
        "Zyxwell is 42 and card 4111111111111111",
        "\ua7cb a@b.co Quorrin",
        *["\u0264 is 42 and card"] * 20,
    ]
    actual = values(sanitise(documents(spark, enumerate(texts))), "doc_id", "text")
    assert actual[:2] == [
        (0, "[REMOVED] is 42 and card [CARD]"),
        (1, "\ua7cb [EMAIL] [REMOVED]"),
    ]


def test_edge_case_rows(spark):
    long_text = "@ .1 +2 " + "a" * 200_000 + " " + "1 " * 100_000 + "9" * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "é 1.1.1.1;" * 20_000),
        (5, "a@b.c"),
        (5, "a@b.c"),
        (None, "a@b.c"),
    ]
    actual = values(sanitise(documents(spark, rows)), "doc_id", "text")
    assert actual == [
        (1, ""),
        (2, ""),
        (3, long_text),
        (4, "[REMOVED] [IP];" * 20_000),
        (5, "[EMAIL]"),
    ]


def test_empty_input(spark):
    assert values(sanitise(documents(spark, []))) == []
