"""Test quality features against a pure-Python reference and the model on held-out rows. All texts are synthetic."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from plantkpi.llm import queries
from plantkpi.llm.additive_model import BoostingParams, fit_additive_model, probability
from plantkpi.llm.quality import drop_low_quality, fit_quality, score_quality
from plantkpi.llm.quality_features import BYTE_CLASSES, FEATURE_NAMES, features
from plantkpi.llm.quality_tables import model_to_tables, model_from_tables
from tests.building import create_df, values
from tests.llm.corpus import (
    documents,
    generate_words,
    sample_rows,
    with_clashing_columns,
    split_words,
)


def labels(spark, rows):
    return with_clashing_columns(create_df(spark, "doc_id long, quality int", rows))


def text(seed: int, n_words: int, is_good: bool = True) -> str:
    words = generate_words(seed, n_words)
    junk = [f"{word}###" for word in words] if seed % 2 else words[:1] * 40
    return " ".join(words) + "." if is_good else " ".join(junk)


def reference_features(text: str) -> list[float]:
    def mean(terms, population=None) -> float:
        terms = list(terms)
        return sum(terms) / max(len(terms if population is None else population), 1)

    words, lines = split_words(text), [
        stripped for line in text.split("\n") if (stripped := line.strip(" \t\r\v\f"))
    ]
    return [
        *(
            mean(byte in members for byte in text.encode())
            for members in BYTE_CLASSES.values()
        ),
        len(words),
        mean(map(len, words)),
        mean(len(word) <= 3 for word in words),
        mean(len(word) > 20 for word in words),
        mean(map(str.isalpha, words)),
        math.log1p(len(set(words))) / math.log1p(max(len(words), 1)),
        mean([max(Counter(words).values(), default=0)], words),
        mean((count - 1 for count in Counter(pairwise(words)).values()), words),
        mean(len(line.encode()) for line in lines),
        mean(len(line.encode()) < 30 for line in lines),
        mean(line[-1] in '.!?"。' for line in lines),
        mean([len(lines) - len(set(lines))], lines),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, text(i, 20 + i % 50, i % 5 > 0)) for i in range(400)]
    label_rows = [(i, int(i % 5 > 0)) for i in range(400)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
        (400, 0),
    ]
    return fit_quality(
        documents(spark, [*rows, rows[0], (400, None)]),
        labels(spark, label_rows),
        max_training_rows=350,
    )


def test_features_match_python_reference():
    rng = random.Random(1)
    fragments = [*" \n\t\r.,!|é7Q。", "the ", "word ", "x" * 21, "a line.\n", "😀"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)
    ] + ["", " ", "\n"]
    for batch in (pa.array(texts), pa.array(texts)[7:20], pa.array([""])):
        actual = features(batch)
        assert actual.shape[1] == len(FEATURE_NAMES)
        np.testing.assert_allclose(
            actual, [reference_features(text) for text in batch.to_pylist()], rtol=1e-12
        )


def test_pairwise_interaction_learns_xor_regardless_of_partitioning(spark):
    points = np.random.default_rng(2).random((3000, 4))
    y_true = (points[:, 1] > 0.5) ^ (points[:, 3] > 0.5)
    rows = [
        (i, float(label), point.tolist())
        for i, (label, point) in enumerate(zip(y_true, points[:2000]))
    ]
    train_df = create_df(spark, "lot long, label double, features array<double>", rows)
    params = BoostingParams(bag_rows=1000)

    def accuracy(model) -> float:
        return np.mean(
            (probability(model.contributions(model.bins(points[2000:])).sum(0)) >= 0.5)
            == y_true[2000:]
        )

    pair_model, refit_model = (
        fit_additive_model(train_df.repartition(n), 4, params._replace(n_pairs=1))
        for n in (1, 5)
    )
    assert list(pair_model.tables) == [(), (0,), (1,), (2,), (3,), (1, 3)]
    assert all(
        np.array_equal(table, refit_model.tables[term])
        for term, table in pair_model.tables.items()
    )
    assert (
        accuracy(pair_model) > 0.95
        and accuracy(fit_additive_model(train_df, 4, params._replace(n_pairs=0))) < 0.6
    )


def test_held_out_accuracy_and_no_label_leakage(spark, sample_dir, tmp_path):
    results = {
        row[0]: row[1:] for row in values(queries.quality_scores(spark, sample_dir))
    }
    assert len(results) == len(sample_rows(sample_dir, "documents", "doc_id"))
    for doc_id, (held_out, score, predicted, _) in results.items():
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
            and 0 <= score <= 1
            and predicted == (score >= 0.5)
        )
    label_rows = sample_rows(sample_dir, "labels", "doc_id", "quality")
    for label in (0, 1):
        assert (
            np.mean(
                [
                    results[doc_id][2] == label
                    for doc_id, quality in label_rows
                    if quality == label and results[doc_id][0]
                ]
            )
            > 0.8
        )

    spark.read.parquet(f"{sample_dir}/documents.parquet").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels(
        spark,
        [(doc_id, quality ^ results[doc_id][0]) for doc_id, quality in label_rows],
    ).write.parquet(str(tmp_path / "labels.parquet"))
    assert {
        row[0]: row[1:] for row in values(queries.quality_scores(spark, str(tmp_path)))
    } == results


def test_drops_low_quality_documents_and_preserves_columns(spark, model):
    docs_df = documents(
        spark,
        [(1, text(1001, 40)), (2, text(1002, 40, False)), (3, text(1003, 40, False))],
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and values(
        filtered_df, "doc_id", "score"
    ) == [(1, "extra")]
    weakest = dict(values(score_quality(docs_df, model), "doc_id", "weakest"))
    assert {*weakest[2].split(" & "), *weakest[3].split(" & ")} <= set(FEATURE_NAMES)


def test_lookup_tables_round_trip_and_match_reference_scores(spark, model, output_dir):
    def reference_score(text: str) -> float:
        feature_values = dict(zip(FEATURE_NAMES, reference_features(text)))
        contributions = (
            log_odds
            for bins, log_odds in entries
            if all(lower < feature_values[name] <= upper for name, lower, upper in bins)
        )
        return 1 / (1 + math.exp(-sum(contributions)))

    rng = np.random.default_rng(3)
    random_model = model._replace(
        tables={
            term: rng.normal(0, 0.3, len(table)) for term, table in model.tables.items()
        }
    )
    model_to_tables(spark, random_model).repartition(3).write.parquet(output_dir)
    tables_df = spark.read.parquet(output_dir)
    texts = ["", *(text(i, 10 + i, i % 3 > 0) for i in range(60))]
    entries = tables_df.collect()
    docs_df = documents(spark, list(enumerate(texts)))
    scores = values(score_quality(docs_df, random_model))
    assert values(score_quality(docs_df, model_from_tables(tables_df))) == scores
    np.testing.assert_allclose(
        [score for _, score, _ in scores], list(map(reference_score, texts)), rtol=1e-12
    )

    for corrupt_df in (
        tables_df.limit(0),
        tables_df.union(tables_df),
        tables_df.filter("size(bins) < 2 OR log_odds > 0"),
    ):
        with pytest.raises(ValueError, match="entries"):
            model_from_tables(corrupt_df)


def test_edge_case_rows(spark, model):
    text_with_junk_suffix = f"{text(7, 20_000)} {text(9, 200_000, False)}"
    rows = [
        (1, None),
        (2, ""),
        (3, text(7, 200_000)),
        (4, text_with_junk_suffix),
        *((doc_id, text(8, 30)) for doc_id in (5, 5, None)),
    ]
    scores = [
        score
        for _, score in values(
            score_quality(documents(spark, rows), model), "doc_id", "score"
        )
    ]
    assert 0 <= scores[0] == scores[1] <= 1 and scores[4] == scores[5] == scores[6]
    assert [score >= 0.5 for score in scores[2:5]] == [True, False, True]
    assert values(score_quality(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    "marks, score", [([], 0.5), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, score):
    docs_df = documents(spark, [(1, "a"), (2, "b")])
    fitted = fit_quality(docs_df, labels(spark, marks))
    for model in (fitted, model_from_tables(model_to_tables(spark, fitted))):
        assert values(score_quality(docs_df, model)) == [
            (1, score, None),
            (2, score, None),
        ]


def test_separates_classes_with_two_training_examples(spark):
    docs_df = documents(spark, [(1, "### ###"), (2, "A plain sentence.")])
    fitted = fit_quality(docs_df, labels(spark, [(1, 0), (2, 1)]))
    (_, bad_score), (_, good_score) = values(
        score_quality(docs_df, fitted), "doc_id", "score"
    )
    assert bad_score < 0.5 < good_score
