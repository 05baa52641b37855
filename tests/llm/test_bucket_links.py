"""Test edge detection in a single oversized bucket of templated documents."""

from fractions import Fraction
from itertools import combinations

from plantkpi.llm import bucket_links
from plantkpi.llm.shingles import Shingler
from tests.building import create_df, values
from tests.llm.corpus import components_of, capture_results


def test_prefilter_prunes_most_tiles_and_keeps_edges_at_both_bounds(spark, monkeypatch):
    monkeypatch.setattr(bucket_links, "BLOCK_BYTES", 30_000)
    tile_dfs = capture_results(monkeypatch, bucket_links, "_tiles")
    # With 80 shared words, pairs with (0, 20) or (10, 10) unique words have a Jaccard similarity of exactly 0.8.
    doc_specs = [
        ("a", 0),
        ("a", 20),
        ("a", 21),
        ("b", 10),
        ("b", 10),
        *[("b", 11)] * 150,
        *[("b", 40)] * 150,
    ]
    sets = [
        {f"{template}{i}" for i in range(80)}
        | {f"{doc_id}-{i}" for i in range(n_unique)}
        for doc_id, (template, n_unique) in enumerate(doc_specs)
    ]
    texts_df = create_df(
        spark, "id long, text string", list(enumerate(map(" ".join, sets)))
    )
    size_exprs = (
        "bigint(length(text)) AS n_bytes",
        "bigint(size(split(text, ' '))) AS n_shingles",
    )
    members_df = texts_df.selectExpr("-1L AS pivot", "id", "id AS part", *size_exprs)

    actual = values(
        bucket_links.find_bucket_edges(
            members_df, texts_df, Shingler(1), Fraction(4, 5)
        )
    )
    ids = range(len(sets))
    expected = [
        (a, b)
        for a, b in combinations(ids, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    assert expected == [(0, 1), (3, 4)]
    assert components_of(ids, actual) == components_of(ids, expected)
    assert values(tile_dfs[0], "id").count((100,)) == 1
    assert tile_dfs[0].filter("id = 2 OR id >= 155").isEmpty()
