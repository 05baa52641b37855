"""Keyed ways to change a stored table: insert if absent, upsert, delete and back up."""

import itertools
import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.operators import keys
from plantkpi.sources.scratch import materialize
from plantkpi.sources.warehouse import DAY_COLUMN, SHARD_COLUMN, Partition, Warehouse

log = logging.getLogger(__name__)

MAX_ID_RANGES = 32
# This decides where an upserted row is looked for, so it cannot change for an existing output folder.
KEYS_PER_SHARD = 1 << 20


def collect_distinct_days(rows: DataFrame) -> list[date]:
    """The days that ``rows`` fall on: what a change to a table stored by day has to rewrite."""
    return sorted(day for (day,) in rows.select(DAY_COLUMN).distinct().collect())


def prune_by_id_ranges(
    stored: DataFrame, delivery: DataFrame, id_column: str
) -> DataFrame:
    """``stored``, narrowed to a few dozen id ranges that together hold every id of ``delivery``.

    Ids grow with time, so Parquet statistics then skip nearly all of a long history.
    """
    bounds = [F.min(id_column).alias("low"), F.max(id_column).alias("high")]
    low, high = delivery.agg(*bounds).first()
    if low is None:
        return stored.limit(0)
    width = (high - low) // MAX_ID_RANGES + 1
    ranges = delivery.groupBy(F.expr(f"{id_column} div {width}")).agg(*bounds).collect()
    return stored.filter(
        " OR ".join(
            f"{id_column} >= {span.low} AND {id_column} <= {span.high}"
            for span in ranges
        )
    )


def insert_if_absent(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    key: Sequence[str],
    by_day: bool = False,
    delivery: DataFrame | None = None,
) -> None:
    """Add the rows whose key is not stored yet; a stored row always wins.

    ``rows`` holds each key once. Only the stored key columns are read, and given the landed ``delivery``
    that the rows come from, only near its ids.
    """
    if name in warehouse:
        stored = (
            warehouse.read(name)
            if delivery is None
            else prune_by_id_ranges(warehouse.read(name), delivery, key[0])
        )
        rows = rows.join(stored, list(key), "left_anti").select(rows.columns)
    warehouse.append(name, rows, by_day)


def get_affected_partitions(rows: DataFrame, key: Sequence[str]) -> list[Partition]:
    """Where an upserted table keeps the keys of ``rows``: their days, or else the ranges of their leading id."""
    if DAY_COLUMN in key:
        return collect_distinct_days(rows)
    return [
        f"{SHARD_COLUMN}={shard}"
        for (shard,) in _with_partition_column(rows, key)
        .select(SHARD_COLUMN)
        .distinct()
        .collect()
    ]


def upsert(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    key: Sequence[str],
    insert_only: Sequence[str] = (),
    stamp: str | None = None,
    within: Collection[Partition] | None = None,
) -> None:
    """Insert new keys and update stored ones, except in the ``insert_only`` columns. Nothing is deleted.

    The key holds the day or starts with an id, and the table is partitioned by that. Only the batch's
    partitions are opened, and only those in which a row is new or differs are written. A caller who knows
    ``within`` which stored partitions to look spares a pass. A row that differs in nothing but the column
    ``stamp`` is left as it is stored.

    A batch that holds a key twice is refused and leaves the table as it was. A table that is laid out another
    way, or lacks a column of the batch, is rewritten once.
    """
    batch, by_day = keys.enforce_constraints(rows, name, key), DAY_COLUMN in key
    if not (
        _is_partitioned(warehouse, name, key)
        and set(batch.columns) <= set(warehouse.read(name, []).columns)
    ):
        merged = (
            keys.apply_upsert(warehouse.read(name), batch, key, insert_only)
            if name in warehouse
            else batch
        )
        warehouse.replace(name, _with_partition_column(merged, key), by_day)
        return

    if within is None:
        batch = materialize(batch)
        within = get_affected_partitions(batch, key)
    content = F.struct(
        [column for column in batch.columns if column not in (stamp, *insert_only)]
    ).alias("content")
    changes = batch.select("*", content).join(
        warehouse.read(name, within).select(content), "content", "left_anti"
    )
    changes = materialize(changes.drop("content"))
    if changed := get_affected_partitions(changes, key):
        merged = keys.apply_upsert(
            warehouse.read(name, changed), changes, key, insert_only
        )
        warehouse.replace_partitions(
            name, _with_partition_column(merged, key), changed, by_day
        )


def delete_keys(
    warehouse: Warehouse, name: str, doomed: DataFrame, key: Sequence[str]
) -> None:
    """Delete the keys of ``doomed`` from an upserted table, opening and rewriting only their partitions.

    Keys that are not stored are ignored. A table that is laid out another way is rewritten once.
    """

    def remaining(rows: DataFrame) -> DataFrame:
        return _with_partition_column(
            rows.join(doomed, list(key), "left_anti").select(rows.columns), key
        )

    if not _is_partitioned(warehouse, name, key):
        warehouse.replace(name, remaining(warehouse.read(name)), DAY_COLUMN in key)
    elif touched := get_affected_partitions(doomed, key):
        warehouse.replace_partitions(
            name, remaining(warehouse.read(name, touched)), touched, DAY_COLUMN in key
        )


def sync_days(
    warehouse: Warehouse, name: str, rows: DataFrame, as_they_lie: bool = False
) -> None:
    """Make ``rows`` the whole of a table stored by day, writing only the days whose checksum has changed."""
    if not warehouse.is_by_day(name) or warehouse.read(name, []).dtypes != rows.dtypes:
        warehouse.replace(name, rows, by_day=True, as_they_lie=as_they_lie)
        return
    # The hash skips nulls, so it is also told where they are.
    checksum = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast(
        "decimal(20, 0)"
    )
    both = rows.select(DAY_COLUMN, checksum.alias("checksum")).union(
        warehouse.read(name).select(DAY_COLUMN, -checksum)
    )
    if days := collect_distinct_days(
        keys.sum_by(both, [DAY_COLUMN], ["checksum"]).filter("checksum <> 0")
    ):
        warehouse.replace_days(name, rows.filter(F.col(DAY_COLUMN).isin(days)), days)


def backup_table(warehouse: Warehouse, name: str, rows: DataFrame) -> str:
    """Publish a copy of ``rows`` as ``<name>_backup_<n>``, with the first free n, and return that name.

    The copy is counted against the original before anyone relies on it.
    """
    candidates = (f"{name}_backup_{number}" for number in itertools.count(1))
    backup = next(candidate for candidate in candidates if candidate not in warehouse)
    warehouse.replace(backup, rows)
    copied = warehouse.read(backup).count()
    expected = rows.count()
    if copied != expected:
        raise RuntimeError(f"{backup} holds {copied} rows instead of {expected}")
    warehouse.publish()
    log.info("Backed up %d rows of %s as %s", copied, name, backup)
    return backup


def _is_partitioned(warehouse: Warehouse, name: str, key: Sequence[str]) -> bool:
    return (
        warehouse.is_by_day(name) if DAY_COLUMN in key else warehouse.is_sharded(name)
    )


def _with_partition_column(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        rows
        if DAY_COLUMN in key
        else rows.withColumn(
            SHARD_COLUMN, F.expr(f"string({key[0]} div {KEYS_PER_SHARD})")
        )
    )
