"""Key-based DataFrame operations: deduplication, aggregation, constraint checks and upserts."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATION_KEY = ["station_id"]
STATION_DAY_KEY = ["production_day", "station_id"]


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``.

    Spark also applies the window group limit before the shuffle, so each map task emits only one row
    per key, even for heavily skewed keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def deduplicate_earliest(
    df: DataFrame, key: Sequence[str] = ("id",), may_repeat: bool = True
) -> DataFrame:
    """Keep the earliest ingested row for each key. Return ``df`` unchanged if ``may_repeat`` is false."""
    return first_per_key(df, key, ["created_at"]) if may_repeat else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def sum_by(rows: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Group by ``key`` and sum ``columns``, preserving their names."""
    return rows.groupBy(*key).agg(
        *(F.expr(f"sum({column}) AS {column}") for column in columns)
    )


def symmetric_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows found in exactly one of two deduplicated DataFrames. ``is_new`` flags rows from ``after``."""
    combined = after.withColumn("is_new", F.lit(True)).unionByName(
        before.withColumn("is_new", F.lit(False))
    )
    is_new = F.expr("if(count(*) = 1, max(is_new), NULL) AS is_new")
    return combined.groupBy(after.columns).agg(is_new).filter("is_new IS NOT NULL")


def enforce_constraints(
    rows: DataFrame,
    table: str,
    key: Sequence[str],
    required: Sequence[str] = (),
    may_repeat: bool = True,
) -> DataFrame:
    """Return ``rows`` with assertions that fail on a duplicate key or a null in a key or required column.

    The checks run lazily as part of the query plan, so they need no extra scan. If the keys are already known
    to be unique, pass ``may_repeat=False`` to skip the uniqueness check and its shuffle.
    """
    # Like the window, the generator blocks predicate pushdown, so the check never runs on filtered-out rows.
    key_count = (
        F.count("*").over(Window.partitionBy(*key))
        if may_repeat
        else F.expr("stack(1, 1)")
    )
    null_checks = " ".join(
        f"WHEN {column} IS NULL THEN 'missing {column}'" for column in (*key, *required)
    )
    violation = F.expr(
        f"CASE {null_checks} WHEN _rows_with_key > 1 THEN 'repeated key' END"
    )
    message = F.concat(
        F.lit(f"{table}: "), violation, F.lit(" at "), F.to_json(F.struct(*key))
    )
    is_valid = F.isnull(F.assert_true(F.isnull(violation), message))
    return (
        rows.withColumn("_rows_with_key", key_count)
        .filter(is_valid)
        .drop("_rows_with_key")
    )


def apply_upsert(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Return the result of upserting ``batch`` into ``target``. Keys in ``batch`` must be unique.

    For matched keys, batch values (including nulls) overwrite target values, except in ``insert_only``
    columns and columns missing from the batch. Unmatched target rows are kept.
    """
    old = target.select(*key, F.struct("*").alias("_old"))
    new = batch.select(*key, F.struct("*").alias("_new"))

    def build_merge_expr(column: str) -> str:
        if column not in batch.columns:
            return f"_old.{column}"
        if column not in target.columns:
            return f"_new.{column}"
        preferred, fallback = (
            ("_old", "_new") if column in insert_only else ("_new", "_old")
        )
        return f"if({preferred} IS NULL, {fallback}.{column}, {preferred}.{column})"

    columns = dict.fromkeys([*target.columns, *batch.columns])
    return old.join(new, list(key), "full").selectExpr(
        *(f"{build_merge_expr(name)} AS {name}" for name in columns)
    )
