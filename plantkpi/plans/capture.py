"""Change capture: track the landed files a table has not ingested and the day partitions a summary has not processed.

This state is committed in the same release as the tables, so each file and each change is processed exactly once,
wherever a run is interrupted. If a change cannot be applied incrementally, the table is rebuilt with the same result.

A file removed from the landing directory is treated as retracted and its rows are deleted, unless it was archivable.
"""

import logging
import math
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.operators.keys import symmetric_difference, sum_by, union_all
from plantkpi.sources.landing import LandingZone
from plantkpi.sources.sinks import insert_if_absent
from plantkpi.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RELEASED_TABLE = "released_files"

_FILE_KEY = ["path", "size", "modified_at"]


class ArchivedFilesError(RuntimeError):
    """Raised when a step needs every file of a feed and would lose the rows of archived files."""


class IngestBatch(NamedTuple):
    """Raw rows to ingest into a table: a full load if ``is_whole``, otherwise only the rows of new files."""

    rows: DataFrame
    is_whole: bool


class SummaryChange(NamedTuple):
    """A summary's rows for the affected ``days``, before and after a refresh. ``before`` is None after a rebuild."""

    days: set[date]
    before: DataFrame | None
    after: DataFrame


def replace_and_diff(
    warehouse: Warehouse, name: str, df: DataFrame
) -> DataFrame | None:
    """Replace a table of distinct rows and return the old and new rows' ``symmetric_difference``, or None if it is new."""
    before = warehouse.read(name) if name in warehouse else None
    warehouse.replace(name, df)
    return (
        None if before is None else symmetric_difference(before, warehouse.read(name))
    )


def get_next_batch(
    warehouse: Warehouse, table: str, landing: LandingZone, feed: str
) -> IngestBatch | None:
    """Return a feed's next batch for the day-partitioned ``table``, or None if up to date. The caller must write it.

    The ledger ``<table>_files`` records each ingested file with its size and modification time. Ingested files
    are not read again unless one is modified or deleted. That triggers a full reload, which fails if any file has
    been archived. Archivable files stay in the ledger even after they are moved.
    """
    ledger = _ledger_table_name(table)
    listing = landing.files(feed)
    if RELEASED_TABLE in warehouse:
        listing = listing.union(_read_archivable_files(warehouse, feed)).distinct()
    changes = replace_and_diff(warehouse, ledger, listing)
    if changes is not None and warehouse.is_by_day(table):
        files = changes.select("path", "is_new").collect()
        if all(file.is_new for file in files):
            log.info("%s takes in %d new files", table, len(files))
            return (
                IngestBatch(
                    landing.read_files(feed, [file.path for file in files]), False
                )
                if files
                else None
            )
        log.warning(
            "Files that %s had taken in have changed or gone, so all of %s is read again",
            table,
            feed,
        )
    require_complete_feed(warehouse, landing, feed, f"Rebuilding {table}")
    return IngestBatch(
        landing.read_files(
            feed, [file.path for file in warehouse.read(ledger).collect()]
        ),
        True,
    )


def mark_files_archivable(
    warehouse: Warehouse, feed: str, tables: Sequence[str], cutoff: datetime
) -> None:
    """Record in ``released_files`` a feed's files that were modified before ``cutoff`` and ingested by all ``tables``.

    Their rows are then retained when they leave the landing directory; the caller is responsible for moving them.
    Archivable files are immutable, so the same path with a different size or modification time is a new file.
    While any table is empty, it is rebuilt on every run and no files are marked.
    """
    if all(map(warehouse.is_by_day, tables)):
        ingest_counts = (
            union_all(warehouse.read(_ledger_table_name(table)) for table in tables)
            .groupBy(_FILE_KEY)
            .count()
        )
        archivable = ingest_counts.filter(
            (F.col("count") == len(tables)) & (F.col("modified_at") < cutoff)
        )
        insert_if_absent(
            warehouse,
            RELEASED_TABLE,
            archivable.select(F.lit(feed).alias("feed"), *_FILE_KEY),
            _FILE_KEY,
        )


def require_complete_feed(
    warehouse: Warehouse, landing: LandingZone, feed: str, step: str
) -> None:
    """Raise ArchivedFilesError for ``step`` if any archivable file of the feed is missing from the landing directory."""
    if RELEASED_TABLE not in warehouse:
        return
    archived = _read_archivable_files(warehouse, feed).subtract(landing.files(feed))
    count, example_path = archived.agg(F.count("*"), F.min("path")).first()
    if count:
        raise ArchivedFilesError(
            f"{step} needs all of {feed}, but {count} files are archived, such as {example_path}"
        )


def refresh_summary(
    warehouse: Warehouse,
    name: str,
    source: str,
    summarise: Callable[[DataFrame], DataFrame],
    rebuild: bool = False,
) -> SummaryChange:
    """Incrementally refresh the table ``name`` by applying ``summarise`` to the table ``source``.

    Only day partitions that any job has written since they were last summarised are read, so ``summarise`` must
    process each day independently.
    """
    source_releases = warehouse.day_releases(source)
    summary_releases = warehouse.day_releases(name)
    if rebuild or not (source_releases and summary_releases):
        warehouse.replace(name, summarise(warehouse.read(source)), by_day=True)
        return SummaryChange(
            {*summary_releases, *warehouse.day_releases(name)},
            None,
            warehouse.read(name),
        )
    stale_days = {
        day
        for day in {*source_releases, *summary_releases}
        if source_releases.get(day, math.inf) > summary_releases.get(day, 0)
    }
    before = warehouse.read(name, stale_days)
    if stale_days:
        warehouse.replace_days(
            name, summarise(warehouse.read(source, stale_days)), stale_days
        )
    return SummaryChange(stale_days, before, warehouse.read(name, stale_days))


def roll_forward(
    warehouse: Warehouse,
    name: str,
    revision: SummaryChange,
    key: Sequence[str],
    amounts: Sequence[str],
) -> None:
    """Incrementally update ``name``, the totals of a summary's exact ``amounts`` by ``key``, from the changed days only.

    The first amount must be a count; keys whose count drops to zero are removed.
    """
    contributions = revision.after.select(*key, *amounts)
    if revision.before is not None:
        if not revision.days:
            return
        retractions = revision.before.select(
            *key, *(-F.col(amount) for amount in amounts)
        )
        contributions = contributions.union(retractions).union(warehouse.read(name))
    warehouse.replace(
        name, sum_by(contributions, key, amounts).filter(f"{amounts[0]} > 0")
    )


def _ledger_table_name(table: str) -> str:
    return f"{table}_files"


def _read_archivable_files(warehouse: Warehouse, feed: str) -> DataFrame:
    return (
        warehouse.read(RELEASED_TABLE).filter(F.col("feed") == feed).select(_FILE_KEY)
    )
