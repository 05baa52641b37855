"""Test the skew-safe joins, aggregations and connected components that the operators build on."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from plantkpi.llm import frames
from plantkpi.llm.components import connected_components
from plantkpi.operators.lookups import join_salted
from plantkpi.operators.numbering import with_sum_before
from tests.building import configured, create_df, values
from tests.llm.corpus import components_of


def test_deduplicate_by_id_keeps_first_row_in_sort_order(spark):
    df = create_df(
        spark,
        "key long, text string",
        [(1, "b"), (1, "a"), (2, None), (2, None), (None, "x"), (3, "c")],
    )
    assert values(frames.deduplicate_by_id(df, "key")) == [
        (1, "a"),
        (2, None),
        (3, "c"),
    ]


def test_deduplicate_by_id_preserves_columns_of_any_name_type_and_order(spark):
    df = spark.range(4).selectExpr(
        "map(1, id) AS `a.map`", "id AS first", "id div 2 AS key", "-id AS count"
    )
    assert values(frames.deduplicate_by_id(df, "key")) == [
        ([(1, 0)], 0, 0, 0),
        ([(1, 2)], 2, 1, -2),
    ]


def test_broadcasts_only_small_dataframes(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 5)
    small_df = spark.range(5)
    large_df = spark.range(6)
    assert frames.broadcast_if_small(small_df) is not small_df
    assert frames.broadcast_if_small(large_df) is large_df


@pytest.mark.parametrize(
    "limits",
    [{}, {"MAX_BROADCAST_ROWS": 0}, {"MAX_BROADCAST_ROWS": 0, "FILTER_WORDS": 1}],
    ids=["broadcast", "filtered", "crowded filter"],
)
def test_join_by_id_matches_plain_join_for_every_strategy(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(frames, name, limit)
    left_df = create_df(
        spark,
        "word string, key int",
        [(f"text {key}", key) for key in [*range(-50, 150), 7, None]],
    )
    left_df = left_df.withColumn("bits", F.lit("extra"))
    right_df = create_df(
        spark,
        "key long, note long",
        [*((key, -key) for key in range(-70, 200, 7)), (7, 1), (None, 2)],
    )
    for how, added_columns in (
        ("inner", ["note"]),
        ("left", ["note"]),
        ("left_anti", []),
    ):
        joined_df = frames.join_by_id(left_df, right_df, "key", how)
        assert joined_df.columns == left_df.columns + added_columns
        assert values(joined_df) == values(
            left_df.join(right_df, "key", how), *joined_df.columns
        )


def test_join_by_id_does_not_shuffle_unmatched_rows(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    left_df = spark.range(0, 4000, 1, 4).selectExpr("id", "id div 1000 AS origin")
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, spark_conf):
        unmatched_df = frames.join_by_id(
            left_df, spark.range(0, 4000, 10), "id", "left_anti"
        )
        assert (
            values(
                unmatched_df.groupBy(F.spark_partition_id(), "origin").count(), "count"
            )
            == [(900,)] * 4
        )


def test_skewed_key_is_spread_across_partitions(spark, like_a_cluster):
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    with configured(spark, {"spark.sql.shuffle.partitions": "24"}):
        aggregated_df = frames.with_group_aggregates(
            df, ["key"], ["id"], n=F.count("*")
        )
        joined_df = join_salted(
            df, spark.range(-1, 9000).toDF("key"), "key", ["id"], "inner"
        )
        for result_df in (aggregated_df, joined_df):
            partition_sizes = [
                size
                for (size,) in values(
                    result_df.groupBy(F.spark_partition_id()).count(), "count"
                )
            ]
            assert sum(partition_sizes) == 9000 and max(partition_sizes) < 1000
        assert values(aggregated_df.select("n").distinct()) == [(1,), (3000,)]


def test_prefix_sum_continues_across_buckets(spark, like_a_cluster):
    df = spark.range(50).selectExpr("id", "id % 2 AS key", "id * id AS value")
    prefix_sum_df = with_sum_before(
        df, ["key"], F.expr("id div 7"), ["id"], "value", "before"
    )
    expected = accumulate((i * i for i in range(1, 49, 2)), initial=0)
    assert values(prefix_sum_df.filter("key = 1"), "before") == [
        (total,) for total in expected
    ]


def test_connected_components_with_long_chain_star_and_random_edges(
    spark, like_a_cluster
):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(-100, 200), 300)),
        *((999, i) for i in range(300, 500)),
        (7, 7),
        (600, 600),
    ]
    edges += [
        (rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(120)
    ] * 2
    expected = components_of(range(-100, 1000), edges)
    components_df = connected_components(
        create_df(spark, "a long, b long", edges).repartition(5)
    )
    assert values(components_df) == [
        (node, root) for node, root in expected.items() if node != root
    ]
