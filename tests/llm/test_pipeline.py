"""Test the corpus pipeline end to end on a synthetic corpus with one injected case per stage."""

import random
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline
from plantkpi.sources.scratch import stored
from tests.building import create_df, list_scratch_tables, values
from tests.llm.corpus import generate_words, capture_results, with_clashing_columns


def write_tables(spark, data_dir, documents, labels, benchmark) -> str:
    tables = {
        "documents": ("doc_id long, text string, source string", documents),
        "labels": ("doc_id long, toxic int", labels),
        "benchmark": ("item_id long, text string", benchmark),
    }
    for name, (schema, rows) in tables.items():
        with_clashing_columns(create_df(spark, schema, rows)).coalesce(2).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(7)
    vocabulary = generate_words("vocabulary", 150)
    item = " ".join(generate_words("item", 20))
    texts = [
        " ".join(rng.choices(vocabulary, k=80) + ["grobnik", "snarfel"] * (i % 5 == 0))
        for i in range(300)
    ]
    texts += [texts[1], f"{texts[2]} more", f"{texts[3][:200]} {item}", None, ""]
    texts.append(" ".join(rng.choices(vocabulary, k=9000)))
    rows = [
        (doc_id, text, ["a", "b", None][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(250)]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*rows, rows[4], (None, texts[6], "a")],
        labels,
        [(1, item), (2, None)],
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    id_counts_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        result_df = stored(stage(spark, docs_df, data_dir))
        assert name == "token_shards" or result_df.dtypes == docs_df.dtypes
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in values(result_df, "doc_id"))
        )
        docs_df = result_df

    non_toxic, deduplicated, decontaminated, mixed, tokenized = id_counts_by_stage
    assert set(range(306)) - set(non_toxic) == set(range(0, 300, 5))
    assert non_toxic - deduplicated == Counter([300, 301, 4, None])
    assert deduplicated - decontaminated == Counter([302])
    assert set(mixed) < set(decontaminated) and set(mixed.values()) == {1, 2}
    assert tokenized == mixed
    starts, lengths = zip(*values(docs_df, "start", "n_tokens"))
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))


def test_every_prefix_of_token_shards_has_target_source_proportions(
    spark, tmp_path, like_a_cluster, monkeypatch
):
    rng = random.Random(8)
    vocabulary = generate_words("vocabulary", 150)
    stage_dfs = capture_results(monkeypatch, corpus_pipeline, "stored")
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary, k=1024)), "abc"[doc_id // 60])
        for doc_id in range(180)
    ]
    tables_before = list_scratch_tables(spark)
    shards_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows, [], []))
    assert len(list_scratch_tables(spark) - tables_before) == len(
        ["token shards", "their digests"]
    )
    ordered_ids = [doc_id for _, doc_id in values(shards_df, "start", "doc_id")]
    source_counts = Counter(doc_id // 60 for doc_id in ordered_ids)
    assert source_counts == {0: 120, 1: 50, 2: 100}
    for source, total in source_counts.items():
        running_counts = accumulate(doc_id // 60 == source for doc_id in ordered_ids)
        assert all(
            abs(n - total * i / len(ordered_ids)) < 6
            for i, n in enumerate(running_counts, 1)
        )
    assert sum(prev_id == next_id for prev_id, next_id in pairwise(ordered_ids)) < 3
    assert [Path(urlparse(df.inputFiles()[0]).path).exists() for df in stage_dfs] == [
        False
    ] * 4 + [True]


def test_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and values(result_df) == []
    )
