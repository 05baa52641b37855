"""Tests that query plans scale: column pruning, no Cartesian products, and no partition skew from hot keys."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.operators import bom, cycle_times, intervals
from plantkpi.operators.keys import deduplicate_earliest
from plantkpi.operators.lookups import can_broadcast, join_lookup
from plantkpi.registry import get_report_functions
from tests.building import configured, values
from tests.comparing import assert_same_rows

REPORTS = get_report_functions()
LARGE_CLUSTER_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def physical_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in values(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", REPORTS)
def test_report_avoids_cross_joins_python_udfs_and_free_text_columns(
    spark, messy_dir, name
):
    plan = physical_plan(REPORTS[name](spark, messy_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"\b(booked_by|workorder_desc|info)#", plan)


@pytest.mark.parametrize(
    "name",
    ["failure_loss_diagnostic", "pareto_daily_mixed", "bookings_by_machine_state"],
)
def test_reused_feed_is_scanned_once(spark, messy_dir, name):
    report_df = REPORTS[name](spark, messy_dir)
    report_df.collect()
    scanned_cols = re.findall(
        r"FileScan parquet \[[^]]*(date_of_booking|date_from)", physical_plan(report_df)
    )
    assert sorted(scanned_cols) == ["date_from", "date_of_booking"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_non_broadcast_lookup_join_avoids_hot_key_skew(spark, how):
    facts_df = spark.range(9000).selectExpr(
        "CASE id % 10 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 1 END AS station_id", "id"
    )
    lookup_df = spark.range(500).selectExpr("id AS station_id", "id * 2 AS site_id")
    assert can_broadcast(lookup_df)
    with configured(spark, LARGE_CLUSTER_CONFIG):
        joined_df = join_lookup(facts_df, lookup_df, "station_id", how)
        assert "Broadcast" not in physical_plan(joined_df)
        assert largest_partition_share(joined_df) < 0.3
        assert_same_rows(joined_df, facts_df.join(lookup_df, "station_id", how))


def test_state_history_avoids_skew_for_single_station(spark):
    raw_states_df = spark.range(30_000).selectExpr(
        "id",
        "1L AS station_id",
        "17L AS condition_id",
        "string(timestamp_seconds(1700000000 + 60 * id)) AS date_from",
        "if(id % 20 = 0, 'NULL', date_from) AS date_to",
        "timestamp_seconds(0) AS created_at",
    )
    with configured(spark, LARGE_CLUSTER_CONFIG):
        assert (
            largest_partition_share(
                intervals.state_history(raw_states_df, spark.range(9), spark.range(20))
            )
            < 0.25
        )


def test_duplicates_are_dropped_before_shuffle(spark):
    plan = physical_plan(
        deduplicate_earliest(
            spark.range(100).selectExpr("id % 2 AS id", "id AS created_at")
        )
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_bom_path_extension_avoids_skew_for_component_shared_by_all_products(spark):
    paths_df = spark.range(9000).selectExpr(
        "string(id) AS part_number",
        "if(id = 0, 'leaf', '0') AS component_number",
        *(
            f"1D AS {name}"
            for name in ("ordered", "min_depth", "quantity", "tip_quantity")
        ),
    )
    with configured(spark, LARGE_CLUSTER_CONFIG):
        assert largest_partition_share(bom._extend_paths(paths_df, paths_df, 1)) < 0.4


def test_cycle_time_ranking_avoids_skew_for_single_station(spark, monkeypatch):
    ranked_dfs = []
    with_sum_before = cycle_times.with_sum_before
    monkeypatch.setattr(
        cycle_times,
        "with_sum_before",
        lambda *args: ranked_dfs.append(with_sum_before(*args)) or ranked_dfs[0],
    )
    bookings_df = spark.range(1, 20_001).selectExpr(
        "1L AS station_id", "string(id) AS real_cycle_time"
    )
    with configured(spark, LARGE_CLUSTER_CONFIG):
        assert values(cycle_times.cycle_time_fences(bookings_df)) == [
            (1, 20_000, 5000, 10_000, 15_000, 0)
        ]
        assert largest_partition_share(ranked_dfs[0]) < 0.3
