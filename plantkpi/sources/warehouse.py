"""Named Parquet tables in an output directory, with atomic multi-table commits.

Overwriting Parquet in place corrupts a table if the job fails mid-write. Instead, every write goes
to a new directory, and a small JSON release manifest lists the directories that make up each table::

    <root>/bookings/write=3-9f1c.../production_day=2025-01-07/part-....parquet
    <root>/_releases/0000000003.json

Readers use the latest release, so a run's writes are invisible until it publishes. Files are never
overwritten or deleted; ``unused_folders`` lists the directories that a retention job can remove.
"""

import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantkpi.sources.folder import Folder
from plantkpi.sources.open_files import MAX_OPEN_FILES, open_files
from plantkpi.sources.scratch import new_scratch_path

DAY_COLUMN = "production_day"
# Optional partition column, nested under the day partition. It is not part of the table schema.
SHARD_COLUMN = "shard"
# A partition is compacted once appends have fragmented it across more than this many directories.
MAX_FOLDERS = 8
# Up to this input size, any output partition is small enough for a single task.
SMALL_INPUT_BYTES = 1 << 25
# If files would average at least this many rows, shuffling to make them larger is not worth the cost.
MIN_ROWS_PER_FILE = 10_000
# These tables hold mostly IDs and timestamps, which compress far better with zstd than with Spark's default codec.
COMPRESSION = "zstd"

# A whole day, or the path of one partition, such as "production_day=2025-01-07/shard=3".
Partition = date | str


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def _repartition_for_write(rows: DataFrame, by_day: bool) -> DataFrame:
    """Rebalance by the partition columns, so small days get one file and large days are split across tasks.

    Small inputs are hash-partitioned instead: rebalancing would coalesce them into one task that writes files serially.
    """
    if not (partition_cols := _partition_columns(rows, by_day)):
        return rows
    if _is_small(rows):
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *partition_cols
        )
    return rows.hint("rebalance", *partition_cols)


def _is_small(rows: DataFrame) -> bool:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size()))
        <= SMALL_INPUT_BYTES
    )


def can_write_without_shuffle(rows: DataFrame) -> bool:
    """Return whether ``rows`` can be written by day without a shuffle (``as_they_lie``) into reasonably sized files."""
    if _is_small(rows):
        return False
    file_stats = (
        rows.select(F.spark_partition_id().alias("task"), DAY_COLUMN)
        .groupBy("task", DAY_COLUMN)
        .count()
    )
    task_stats = file_stats.groupBy("task").agg(
        F.count("*").alias("n_files"), F.sum("count").alias("n_rows")
    )
    within_limits = f"max(n_files) < {MAX_OPEN_FILES} AND sum(n_rows) >= {MIN_ROWS_PER_FILE} * sum(n_files)"
    return bool(task_stats.selectExpr(within_limits).first()[0])


def _partition_columns(rows: DataFrame, by_day: bool) -> list[str]:
    return [DAY_COLUMN] * by_day + [SHARD_COLUMN] * (SHARD_COLUMN in rows.columns)


@dataclass(frozen=True)
class _Table:
    schema: dict
    folders: list[str]

    def folders_of(self, partitions: Collection[Partition]) -> list[str]:
        requested = {
            f"{DAY_COLUMN}={part}" if isinstance(part, date) else part
            for part in partitions
        }
        paths = ((folder, folder.partition("/")[2]) for folder in self.folders)
        return [
            folder
            for folder, path in paths
            if path in requested or path.partition("/")[0] in requested
        ]

    def is_filed_by(self, partition_col: str) -> bool:
        return any(f"/{partition_col}=" in folder for folder in self.folders)


class Warehouse:
    """Manage the tables under ``root``, or under a new scratch directory if no root is given.

    Writes are visible to this instance immediately, and to other readers after ``publish``, which a ``with``
    block calls on successful exit. Different tables can be written from different threads. Concurrent runs
    are not supported: publishing raises FileExistsError if another run has published in the meantime.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark)).rstrip("/")
        self._releases = Folder(spark, f"{self.root}/_releases")
        latest_file = self._releases.last_name("*.json")
        manifest = (
            json.loads(self._releases.read_text(latest_file)) if latest_file else {}
        )
        self._number: int = manifest.get("number", 0)
        self._tables = {
            name: _Table(**table) for name, table in manifest.get("tables", {}).items()
        }
        # The last batch or run ID applied by each job, committed atomically with the tables it changed.
        self.progress: dict[str, int] = manifest.get("progress", {})

    def __enter__(self) -> "Warehouse":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.publish()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def table_names(self) -> list[str]:
        """Return all table names, sorted."""
        return sorted(self._tables)

    def is_by_day(self, name: str) -> bool:
        """Return whether the table is non-empty and partitioned by day."""
        return name in self and self._tables[name].is_filed_by(DAY_COLUMN)

    def is_sharded(self, name: str) -> bool:
        """Return whether the table is non-empty and partitioned by shard."""
        return name in self and self._tables[name].is_filed_by(SHARD_COLUMN)

    def day_releases(self, name: str) -> dict[date, int]:
        """Map each day of a day-partitioned table to the number of the release that last wrote to it."""
        folders = self._tables[name].folders if self.is_by_day(name) else []
        writes = (
            re.match(rf"write=(\d+)-\w+/{DAY_COLUMN}=([^/]+)", folder).groups()
            for folder in folders
        )
        return dict(
            sorted((date.fromisoformat(day), int(release)) for release, day in writes)
        )

    def read(
        self, name: str, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the current version of a table, optionally limited to ``partitions``.

        Downstream filters on ``production_day`` also benefit from partition pruning.
        """
        table = self._tables[name]
        return self._scan(
            name, table.folders if partitions is None else table.folders_of(partitions)
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        by_day: bool = False,
        as_they_lie: bool = False,
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        Set ``as_they_lie`` to skip the shuffle and sort: each task then writes one file per day it holds.
        """
        self._tables[name] = self._write(
            name,
            rows if as_they_lie else _repartition_for_write(rows, by_day),
            by_day,
            as_they_lie,
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        by_day: bool = False,
        as_they_lie: bool = False,
    ) -> None:
        """Append ``rows`` to a table, creating it if needed. Only overly fragmented partitions are rewritten."""
        self._extend(
            name,
            rows if as_they_lie else _repartition_for_write(rows, by_day),
            by_day,
            (),
            as_they_lie,
        )
        self.compact(name, MAX_FOLDERS)

    def replace_days(self, name: str, rows: DataFrame, days: Collection[date]) -> None:
        """Drop ``days`` from a day-partitioned table and append ``rows``. Other days are not rewritten."""
        self.replace_partitions(name, rows, days, by_day=True)

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partitions: Collection[Partition],
        by_day: bool,
    ) -> None:
        """Drop the given day or shard partitions and append ``rows``. Other partitions are not rewritten."""
        self._extend(name, _repartition_for_write(rows, by_day), by_day, partitions)

    def update_days(
        self,
        name: str,
        days: Collection[date],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``days`` without a shuffle, using a row-wise ``transform`` that must preserve each row's day."""
        self._extend(
            name,
            transform(self.read(name, days)),
            by_day=True,
            dropped=days,
            as_they_lie=True,
        )

    def compact(self, name: str, max_folders: int = 1) -> None:
        """Compact partitions spanning more than ``max_folders``. Unpartitioned tables are sorted by their first column."""
        table = self._tables[name]
        by_day = self.is_by_day(name)
        folder_counts = Counter(folder.partition("/")[2] for folder in table.folders)
        if fragmented := [
            path for path, count in folder_counts.items() if count > max_folders
        ]:
            rows = self._scan(
                name,
                table.folders_of(fragmented),
                with_shard=table.is_filed_by(SHARD_COLUMN),
            )
            rows = (
                _repartition_for_write(rows, by_day)
                if _partition_columns(rows, by_day)
                else rows.orderBy(rows.columns[0])
            )
            self._extend(name, rows, by_day, fragmented)

    def publish(self) -> None:
        """Atomically commit all pending writes as a new release."""
        manifest = {
            "number": self._number + 1,
            "tables": {name: asdict(table) for name, table in self._tables.items()},
            "progress": self.progress,
        }
        self._releases.create_text(
            f"{manifest['number']:010}.json", json.dumps(manifest)
        )
        self._number += 1

    def unused_folders(self, name: str) -> list[str]:
        """Return the paths of a table's write directories that were superseded or never published.

        They are safe to delete once no job is running and no reader still uses an older release.
        """
        referenced = {folder.partition("/")[0] for folder in self._tables[name].folders}
        write_dirs = Folder(self.spark, f"{self.root}/{name}").names("write=*")
        return [
            f"{self.root}/{name}/{write_dir}"
            for write_dir in write_dirs
            if write_dir not in referenced
        ]

    def _extend(
        self,
        name: str,
        rows: DataFrame,
        by_day: bool,
        dropped: Collection[Partition],
        as_they_lie: bool = False,
    ) -> None:
        retained_folders = []
        if name in self:
            existing = self._tables[name]
            expected = StructType.fromJson(existing.schema).simpleString()
            actual = rows.drop(SHARD_COLUMN).schema.simpleString()
            if actual != expected:
                raise ValueError(f"{name} holds {expected}, not {actual}")
            dropped_folders = set(existing.folders_of(dropped))
            retained_folders = [
                folder for folder in existing.folders if folder not in dropped_folders
            ]
        written = self._write(name, rows, by_day, as_they_lie)
        self._tables[name] = _Table(written.schema, retained_folders + written.folders)

    def _write(
        self, name: str, rows: DataFrame, by_day: bool, as_they_lie: bool
    ) -> _Table:
        write_dir = f"write={self._number + 1}-{uuid.uuid4().hex}"
        path = f"{self.root}/{name}/{write_dir}"
        partition_cols = _partition_columns(rows, by_day)
        # Sort explicitly so that the write is unaffected by another thread's ``open_files`` setting.
        output_df = (
            rows.sortWithinPartitions(partition_cols)
            if partition_cols and not as_they_lie
            else rows
        )
        with open_files(rows.sparkSession) if as_they_lie else nullcontext():
            output_df.write.partitionBy(partition_cols).parquet(
                path, compression=COMPRESSION
            )
        if not partition_cols:
            return _Table(rows.schema.jsonValue(), [write_dir])
        partitions = Folder(self.spark, path).names(
            "/".join(f"{column}=*" for column in partition_cols)
        )
        return _Table(
            rows.drop(SHARD_COLUMN).schema.jsonValue(),
            [f"{write_dir}/{partition}" for partition in partitions],
        )

    def _scan(
        self, name: str, folders: list[str], with_shard: bool = False
    ) -> DataFrame:
        schema = StructType.fromJson(self._tables[name].schema)
        base_path = f"{self.root}/{name}"
        if with_shard:
            schema.add(SHARD_COLUMN, "string")
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            schema.names
        )
