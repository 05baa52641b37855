"""Test toxicity features against reference values and the model on held-out documents. All insults are synthetic."""

import math
import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest

from plantkpi.llm import queries, toxicity
from plantkpi.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from plantkpi.llm.toxicity_features import (
    FEATURE_NAMES,
    LEETSPEAK_MAP,
    SECOND_PERSON_PRONOUNS,
    STRENGTH_THRESHOLDS,
    Lexicon,
    features,
)
from tests.building import create_df, values
from tests.llm.corpus import (
    documents,
    generate_words,
    sample_rows,
    with_clashing_columns,
)

VOCABULARY = generate_words("vocabulary", 200)


def labels(spark, rows):
    return with_clashing_columns(create_df(spark, "doc_id long, toxic int", rows))


def text(seed: int, n_words: int, *insults: str) -> str:
    return " ".join([*random.Random(seed).choices(VOCABULARY, k=n_words), *insults])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, text(i, 20 + i % 50, *["grobnik", f"snarfel{i}x"] * (i % 5 == 0)))
        for i in range(400)
    ]
    label_rows = [(i, int(i % 5 == 0)) for i in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (400, 0),
    ]
    return fit_toxicity(
        documents(spark, [*rows, rows[0], (400, None)]),
        labels(spark, label_rows),
        max_training_rows=350,
    )


def test_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["dolt ", "nitw"]), np.array([[6.0], [3.0]], np.float32))
    texts = pa.array(
        ["YOU are a d0lt! Dolt, dolts and also nitwits, too", "dolt", "you", ""]
    )
    actual = features(texts, pa.array([0] * 4), lexicon).tolist()
    first, second, _, empty = (dict(zip(FEATURE_NAMES, row)) for row in actual)
    assert (first["lexicon_density_2.3"], first["lexicon_density_5.3"]) == (0.3, 0.2)
    assert [first[name] for name in FEATURE_NAMES[-6:]] == [
        0.2,
        0.1,
        0.1,
        0.1,
        0.1,
        math.log(10),
    ]
    assert second["second_person_proximity"] == 0
    assert set(empty.values()) == {0}


def reference_features(text: str, weights: dict[str, float]) -> list[float]:
    tokens = text.split()
    normalised = [token.strip(string.punctuation).lower() for token in tokens]
    obfuscated = [
        bool(re.search(r"[a-z][0-9@$*]+[a-z]|^[0-9][a-z]{2}", word))
        for word in normalised
    ]
    words = [
        word.translate(str.maketrans(LEETSPEAK_MAP)) if is_obfuscated else word
        for word, is_obfuscated in zip(normalised, obfuscated)
    ]
    strengths = [
        max(weights.get(term, 0) for term in (f"{w} ", w[:4], w[:5], w[:6], w[:7]))
        for w in words
    ]
    n_words = max(sum(map(bool, words)), 1)
    lexicon_features = []
    for hits in (
        [word for word, strength in zip(words, strengths) if strength >= threshold]
        for threshold in STRENGTH_THRESHOLDS
    ):
        lexicon_features += [
            len(hits) / n_words,
            len(set(hits)) / n_words,
            len(set(hits)),
        ]
    pronoun_positions = [
        i for i, word in enumerate(words) if word in SECOND_PERSON_PRONOUNS
    ]
    near_pronoun = [
        s >= STRENGTH_THRESHOLDS[0] and any(abs(i - j) <= 5 for j in pronoun_positions)
        for i, s in enumerate(strengths)
    ]
    counts = [
        sum(near_pronoun),
        len(pronoun_positions),
        sum(map(str.isupper, tokens)),
        sum(t[-1] in "!?" for t in tokens),
        sum(obfuscated),
    ]
    return [
        *lexicon_features,
        *(count / n_words for count in counts),
        math.log(n_words),
    ]


def test_features_match_python_reference():
    rng = random.Random(9)
    weights = {"dolt ": 6.0, "nitw": 3.0, "grobni": 4.5}
    tokens = [
        "you",
        "YOUR",
        "dolt",
        "D0LT!",
        "dolts",
        "nitwit?",
        "n1twits",
        "grobnik,",
        "...",
        "a",
        "b",
        "c",
        "d",
        "e",
    ]
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(300)]
    lexicon = Lexicon(
        pa.array(list(weights)), np.array([list(weights.values())], np.float32).T
    )
    actual = features(pa.array(texts), pa.array([0] * len(texts)), lexicon).tolist()
    np.testing.assert_allclose(
        actual, [reference_features(text, weights) for text in texts], rtol=1e-12
    )


def test_held_out_f1_and_no_label_leakage(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(toxicity, "EXAMPLES_PER_TASK", 100)
    results = {
        row[0]: row[1:] for row in values(queries.toxicity_scores(spark, sample_dir))
    }
    assert len(results) == len(sample_rows(sample_dir, "documents", "doc_id"))
    for doc_id, (held_out, score, predicted) in results.items():
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )
    label_rows = sample_rows(sample_dir, "labels", "doc_id", "toxic")
    label_prediction_pairs = [
        (toxic, results[doc_id][2])
        for doc_id, toxic in label_rows
        if results[doc_id][0]
    ]
    assert (
        2 * label_prediction_pairs.count((1, 1)) / sum(map(sum, label_prediction_pairs))
        > 0.7
    )

    spark.read.parquet(f"{sample_dir}/documents.parquet").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels(
        spark, [(doc_id, toxic ^ results[doc_id][0]) for doc_id, toxic in label_rows]
    ).write.parquet(str(tmp_path / "labels.parquet"))
    rerun_scores = values(
        queries.toxicity_scores(spark, str(tmp_path)), "doc_id", "score"
    )
    assert dict(rerun_scores) == pytest.approx(
        {doc_id: score for doc_id, (_, score, _) in results.items()}, abs=1e-12
    )


def test_drops_documents_with_unseen_or_obfuscated_insults(spark, model):
    texts = [
        text(1001, 40),
        text(1002, 40, "Snarfeling", "grobniks"),
        text(1003, 40, "GR0BN1K!", "sn@rfel"),
    ]
    docs_df = documents(spark, enumerate(texts, 1))
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id", "score") == [(1, "extra")]


def test_edge_case_rows(spark, model):
    text_with_toxic_suffix = text(
        7, 100_000, *(f"snarfel{n}y grobnik" for n in range(2500))
    )
    rows = [
        (1, None),
        (2, ""),
        (3, text(7, 100_000)),
        (4, text_with_toxic_suffix),
        *((doc_id, text(8, 30)) for doc_id in (5, 5, None)),
    ]
    scores = [
        score for _, score in values(score_toxicity(documents(spark, rows), model))
    ]
    assert scores[0] == scores[1] and scores[4] == scores[5] == scores[6]
    assert [score >= 0.3 for score in scores] == [
        False,
        False,
        False,
        True,
        False,
        False,
        False,
    ]
    assert values(score_toxicity(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    "marks, score", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, score):
    docs_df = documents(spark, [(1, "a"), (2, "b")])
    assert values(
        score_toxicity(docs_df, fit_toxicity(docs_df, labels(spark, marks)))
    ) == [(1, score), (2, score)]


@pytest.mark.parametrize("texts", ["ab", "cd", "ef"])
def test_fits_trees_with_two_examples_and_empty_lexicon(spark, texts):
    docs_df = documents(spark, enumerate(texts, 1))
    fitted = fit_toxicity(docs_df, labels(spark, [(1, 0), (2, 1)]), n_trees=2)
    scores = values(score_toxicity(docs_df, fitted), "score")
    assert (
        fitted.trees is not None
        and len(scores) == 2
        and all(0 <= score <= 1 for (score,) in scores)
    )
