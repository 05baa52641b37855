"""Tests for atomic warehouse commits, keyed writes and scratch table cleanup."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from plantkpi.plans.steps import run_concurrently
from plantkpi.sources.scratch import (
    materialize,
    release_scratch_tables,
    scratch_scope,
    get_checkpoint_dir,
    stored,
)
from plantkpi.sources.sinks import (
    KEYS_PER_SHARD,
    backup_table,
    delete_keys,
    insert_if_absent,
    prune_by_id_ranges,
    upsert,
)
from plantkpi.sources.warehouse import Warehouse
from tests.building import create_df, list_scratch_tables, corrupt_files, values

FIRST, SECOND, THIRD = (date(2025, 1, day) for day in (6, 7, 8))


@pytest.fixture
def warehouse(spark, output_dir) -> Warehouse:
    return Warehouse(spark, output_dir)


@pytest.fixture
def rows(spark):
    return lambda *rows: create_df(spark, "id INT, amount INT", rows)


@pytest.fixture
def dated(spark):
    return lambda *rows: create_df(spark, "production_day DATE, id INT", rows)


def test_writes_are_not_visible_until_published(spark, warehouse, rows):
    warehouse.replace("a", rows((1, 10)))
    warehouse.replace("b", rows())
    assert Warehouse(spark, warehouse.root).table_names() == []
    warehouse.publish()
    assert Warehouse(spark, warehouse.root).table_names() == ["a", "b"]


def test_failed_run_leaves_all_tables_unchanged(spark, warehouse, rows):
    with warehouse:
        warehouse.replace("a", rows((1, 10)))
    with pytest.raises(SparkRuntimeException), Warehouse(
        spark, warehouse.root
    ) as failing_writer:
        failing_writer.replace("a", rows((2, 20)))
        failing_writer.replace(
            "b", spark.range(5).filter("assert_true(id < 4) IS NULL")
        )

    reader = Warehouse(spark, warehouse.root)
    assert reader.table_names() == ["a"]
    assert values(reader.read("a")) == [(1, 10)]
    assert len(reader.unused_folders("a")) == 1


def test_only_first_concurrent_writer_can_publish(spark, warehouse, rows):
    concurrent_writer = Warehouse(spark, warehouse.root)
    concurrent_writer.replace("a", rows((2, 20)))
    with warehouse:
        warehouse.replace("a", rows((1, 10)))
    with pytest.raises(FileExistsError):
        concurrent_writer.publish()
    assert values(Warehouse(spark, warehouse.root).read("a")) == [(1, 10)]


def test_replace_can_read_from_target_table_and_retains_old_files(warehouse, rows):
    warehouse.replace("a", rows((1, 10)))
    original_files = set(Path(warehouse.root).rglob("*.parquet"))
    warehouse.replace("a", warehouse.read("a").selectExpr("id", "amount + 1 AS amount"))
    assert values(warehouse.read("a")) == [(1, 11)]
    assert original_files < set(Path(warehouse.root).rglob("*.parquet"))


def test_append_rejects_schema_mismatch(warehouse, rows):
    warehouse.append("a", rows((1, 10)))
    with pytest.raises(ValueError, match="a holds"):
        warehouse.append("a", rows((2, 20)).drop("amount"))


def test_replace_update_and_clear_affect_only_target_day_partitions(warehouse, dated):
    warehouse.append("a", dated((FIRST, 1), (SECOND, 2), (THIRD, 3)), by_day=True)
    warehouse.append("a", dated((SECOND, 4)), by_day=True)
    first_day_files = warehouse.read("a", [FIRST]).inputFiles()

    warehouse.replace_days("a", dated((SECOND, 5)), [SECOND, THIRD])
    warehouse.update_days("a", [SECOND], lambda df: df.withColumn("id", -df.id))
    assert values(warehouse.read("a")) == [(FIRST, 1), (SECOND, -5)]
    assert warehouse.read("a", [FIRST]).inputFiles() == first_day_files
    assert warehouse.read("a", [THIRD]).columns == ["production_day", "id"]


def test_day_filter_prunes_partitions(warehouse, dated):
    warehouse.replace("a", dated((FIRST, 1), (SECOND, 2)), by_day=True)
    # Corrupt the second day's partition so the read fails unless it is pruned.
    for file in Path(warehouse.root).rglob(f"production_day={SECOND}/*.parquet"):
        file.write_text("not parquet")
    assert values(warehouse.read("a").filter(F.col("production_day") < SECOND)) == [
        (FIRST, 1)
    ]


def test_insert_if_absent_preserves_existing_rows(warehouse, rows):
    insert_if_absent(warehouse, "a", rows((1, 10)), ["id"])
    for _ in range(2):
        insert_if_absent(warehouse, "a", rows((1, 11), (2, 20)), ["id"])
    assert values(warehouse.read("a")) == [(1, 10), (2, 20)]


def test_prune_by_id_ranges_keeps_only_ids_within_batch_ranges(spark, rows):
    existing_df = spark.range(-10, 100_000)
    batch_df = rows((-3, 0), (99_990, 0), (99_992, 0))
    assert values(prune_by_id_ranges(existing_df, batch_df, "id")) == [
        (-3,),
        (99_990,),
        (99_991,),
        (99_992,),
    ]
    assert values(prune_by_id_ranges(existing_df, rows(), "id")) == []


@pytest.mark.parametrize("by_day", [False, True])
def test_compaction_merges_files_and_preserves_rows(spark, warehouse, dated, by_day):
    for id in range(11):
        with warehouse:
            warehouse.append("a", dated((FIRST, id)), by_day)
    latest = Warehouse(spark, warehouse.root)
    latest.compact("a")
    assert values(latest.read("a")) == [(FIRST, id) for id in range(11)]
    assert len(latest.read("a").inputFiles()) == 1


def test_upsert_writes_nulls_and_preserves_other_rows_and_columns(spark, warehouse):
    seed_df = create_df(
        spark,
        "id INT, amount INT, first INT, note STRING",
        [(1, 5, None, "kept"), (2, 6, 6, "kept")],
    )
    upsert(warehouse, "a", seed_df, ["id"])
    batch_df = create_df(
        spark, "id INT, amount INT, first INT", [(1, None, 9), (3, 7, 7)]
    )
    upsert(warehouse, "a", batch_df, ["id"], insert_only=["first"])
    assert values(warehouse.read("a")) == [
        (1, None, None, "kept"),
        (2, 6, 6, "kept"),
        (3, 7, 7, None),
    ]


def test_upsert_reads_only_matching_shards_and_rewrites_only_changed_shards(
    warehouse, rows
):
    shard_1_id = KEYS_PER_SHARD
    shard_2_id = 2 * KEYS_PER_SHARD
    warehouse.replace("a", rows((1, 10), (shard_1_id, 20)))
    upsert(warehouse, "a", rows((shard_2_id, 30)), ["id"])
    shard_1_files = warehouse.read("a", ["shard=1"]).inputFiles()
    corrupt_files(Path(warehouse.root).rglob("shard=2/*.parquet"))

    upsert(warehouse, "a", rows((-1, 5), (1, 11), (shard_1_id, 20)), ["id"])
    assert values(warehouse.read("a", ["shard=0", "shard=1"])) == [
        (-1, 5),
        (1, 11),
        (shard_1_id, 20),
    ]
    assert warehouse.read("a", ["shard=1"]).inputFiles() == shard_1_files


@pytest.mark.parametrize(
    ("batch", "problem"),
    [([(2, 1), (2, 1)], "repeated key"), ([(None, 1)], "missing id")],
)
def test_upsert_rejects_duplicate_or_null_keys(warehouse, rows, batch, problem):
    upsert(warehouse, "a", rows((1, 10)), ["id"])
    with pytest.raises(SparkRuntimeException, match=f"a: {problem}"):
        upsert(warehouse, "a", rows(*batch), ["id"])
    assert values(warehouse.read("a")) == [(1, 10)]


def test_backup_is_published_immediately_and_never_overwritten(spark, warehouse, rows):
    backup_names = [
        backup_table(warehouse, "a", rows((1, amount))) for amount in (10, 11)
    ]
    reader = Warehouse(spark, warehouse.root)
    assert [values(reader.read(name)) for name in backup_names] == [
        [(1, 10)],
        [(1, 11)],
    ]


def test_checkpoints_and_default_warehouse_use_shared_checkpoint_dir(spark, rows):
    assert values(materialize(rows((1, 10)))) == [(1, 10)]
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()
    assert Warehouse(spark).root.startswith(get_checkpoint_dir(spark))


def test_release_scratch_tables_ignores_derived_dataframes_and_warehouse_tables(
    warehouse, rows
):
    warehouse.replace("a", rows((1, 10)))
    tables = [
        stored(rows((1, 10))),
        stored(rows((1, 10))).select("id"),
        warehouse.read("a"),
    ]
    release_scratch_tables(*tables, tables[0])
    assert [
        Path(urlparse(table.inputFiles()[0]).path).exists() for table in tables
    ] == [False, True, True]


def test_scratch_scope_cleans_up_across_threads_and_passes_kept_tables_to_parent(
    spark, rows
):
    unscoped_df = stored(rows((1, 10)))
    initial_tables = list_scratch_tables(spark)
    with pytest.raises(
        ValueError, match="within the scope"
    ), scratch_scope() as outer_keep:
        with scratch_scope() as keep:
            first_df, second_df = run_concurrently(
                spark, [lambda: stored(unscoped_df)] * 2
            )
            retained_df = keep(stored(first_df.union(second_df)))
        assert (
            values(retained_df) == [(1, 10)] * 2
            and len(list_scratch_tables(spark) - initial_tables) == 1
        )
        outer_keep(unscoped_df)
    assert list_scratch_tables(spark) == initial_tables


def test_delete_keys_reads_only_matching_shards(warehouse, rows):
    shard_1_id = KEYS_PER_SHARD
    warehouse.replace("a", rows((1, 10), (2, 20), (3, 30), (shard_1_id, 40)))
    delete_keys(warehouse, "a", rows((3, 0)), ["id"])
    shard_1_files = warehouse.read("a", ["shard=1"]).inputFiles()
    corrupt_files(Path(urlparse(file).path) for file in shard_1_files)
    delete_keys(warehouse, "a", rows((2, 0), (2, 0), (9, 0)), ["id"])
    assert values(warehouse.read("a", ["shard=0"])) == [(1, 10)]
    assert warehouse.read("a", ["shard=1"]).inputFiles() == shard_1_files


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
