"""Maintain the booking and state fact tables, and preserve failure type merges and deletes across loads."""

from collections.abc import Callable, Collection, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.functions.clock import utc_day
from plantkpi.operators import intervals
from plantkpi.operators.bookings import counted_bookings
from plantkpi.operators.repair import remap_failure_ids
from plantkpi.operators.repeats import (
    apply_with_duplicate_split,
    split_duplicate_candidates,
)
from plantkpi.operators.states import staged_states
from plantkpi.plans.capture import get_next_batch, mark_files_archivable
from plantkpi.plans.steps import enforce_table_constraints, run_concurrently
from plantkpi.plant import Plant
from plantkpi.sources.scratch import materialize, scratch_scope, stored
from plantkpi.sources.sinks import collect_distinct_days, sync_days
from plantkpi.sources.tombstones import TombstoneTable
from plantkpi.sources.warehouse import (
    COMPRESSION,
    DAY_COLUMN,
    Warehouse,
    can_write_without_shuffle,
)

BOOKING_TABLES = ("load_bookings", "bookings")
# Output of the strictly validated load, which keeps ``failed_id`` as a string.
VALIDATED_BOOKINGS_TABLE = "load_bookings_checked"
MERGES_TABLE = "failure_type_merges"
STATE_REPORTS_TABLE = "state_reports"
# Target tables that ingest each feed's files.
FEED_TABLES = {
    "bookings": ["bookings"],
    "machine_condition_data": ["machine_condition_data", STATE_REPORTS_TABLE],
}
FAILURE_TYPE_TOMBSTONES = TombstoneTable(
    "failure_type_tombstones",
    "failure_type_id",
    ("failure_types", "load_failure_types"),
)
# Block size of a staging table's index, which stores the min and max id per id block and day.
IDS_PER_BLOCK = 1 << 12


def stage_bookings(plant: Plant, warehouse: Warehouse) -> None:
    """Incrementally sync the staged bookings with the landed bookings, reading only new files."""

    def deduplicate(raw_df: DataFrame, may_have_duplicates: bool) -> DataFrame:
        return apply_recorded_merges(
            counted_bookings(raw_df, may_have_duplicates), warehouse
        )

    _stage_feed(plant, warehouse, "bookings", deduplicate)


def stage_states(plant: Plant, warehouse: Warehouse) -> None:
    """Bring the staged states in line with the landed ones, from the files that are new."""

    def deduplicate(raw_df: DataFrame, may_have_duplicates: bool) -> DataFrame:
        return staged_states(raw_df, ["created_at"], may_have_duplicates).withColumn(
            DAY_COLUMN, utc_day("date_from")
        )

    _stage_feed(plant, warehouse, "machine_condition_data", deduplicate)


def stage_state_reports(plant: Plant, warehouse: Warehouse) -> None:
    """Stage all state change reports, partitioned by day. Open and duplicate reports are kept for MTBF and MTTR."""
    if batch := get_next_batch(
        warehouse, STATE_REPORTS_TABLE, plant.landing, "machine_condition_data"
    ):
        reports_df = intervals.parse_state_reports(batch.rows).withColumn(
            DAY_COLUMN, utc_day("event_time")
        )
        if batch.is_whole:
            sync_days(
                warehouse,
                STATE_REPORTS_TABLE,
                reports_df,
                as_they_lie=can_write_without_shuffle(reports_df),
            )
        else:
            warehouse.append(
                STATE_REPORTS_TABLE,
                reports_df,
                by_day=True,
                as_they_lie=can_write_without_shuffle(reports_df),
            )


def mark_feed_files_archivable(warehouse: Warehouse, cutoff: datetime) -> None:
    """Mark both feeds' staged files as archivable if they were last modified before ``cutoff``."""
    for feed, tables in FEED_TABLES.items():
        mark_files_archivable(warehouse, feed, tables, cutoff)


def resolve_booking_table(plant: Plant, warehouse: Warehouse) -> str:
    """Return the bookings table name, preferring the mart over staging. Load the mart table if neither exists."""
    if not any(name in warehouse for name in BOOKING_TABLES):
        warehouse.replace(BOOKING_TABLES[0], plant.bookings, by_day=True)
        warehouse.publish()
    return next(name for name in BOOKING_TABLES if name in warehouse)


def read_booking_failure_ids(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the day and numeric ``failed_id`` columns of each existing bookings table, keyed by table name."""
    table_names = (
        name
        for name in (*BOOKING_TABLES, VALIDATED_BOOKINGS_TABLE)
        if name in warehouse
    )
    return {
        name: warehouse.read(name).selectExpr(
            DAY_COLUMN, "bigint(failed_id) AS failed_id"
        )
        for name in table_names
    }


def merge_failure_types(warehouse: Warehouse, merged: Mapping[int, int]) -> None:
    """Remap failure ids in all stored bookings and record the merges for later loads.

    Only the affected day partitions are rewritten. If a target type was itself merged earlier, the new merge
    resolves to that earlier merge's target, unless it reverses the earlier merge.
    """
    recorded_merges = _read_recorded_merges(warehouse)
    merged = {
        old_id: (
            new_id
            if recorded_merges.get(new_id) in (None, old_id)
            else recorded_merges[new_id]
        )
        for old_id, new_id in merged.items()
    }
    for name, failure_ids_df in read_booking_failure_ids(warehouse).items():
        if days := collect_distinct_days(
            failure_ids_df.filter(F.col("failed_id").isin(*merged))
        ):
            warehouse.update_days(name, days, partial(_remap_bookings, merged=merged))
    retargeted_merges = {
        old_id: merged.get(new_id, new_id) for old_id, new_id in recorded_merges.items()
    }
    if values_sql := ", ".join(
        f"({old_id:d}L, {new_id:d}L)"
        for old_id, new_id in {**merged, **retargeted_merges}.items()
    ):
        warehouse.replace(
            MERGES_TABLE,
            warehouse.spark.sql(
                f"VALUES {values_sql} AS merges(failed_id, merged_into_id)"
            ),
        )


def restore_failure_types(warehouse: Warehouse, ids: Collection[int]) -> None:
    """Remove the tombstones and recorded merges of the given types so that the next staging run restores them.

    Bookings that were already remapped are not reverted.
    """
    FAILURE_TYPE_TOMBSTONES.lift(warehouse, ids)
    if MERGES_TABLE in warehouse:
        warehouse.replace(
            MERGES_TABLE,
            warehouse.read(MERGES_TABLE).filter(~F.col("failed_id").isin(*ids)),
        )


def apply_recorded_merges(bookings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply the recorded failure type merges to landed bookings so they are consistent with stored bookings."""
    recorded_merges = _read_recorded_merges(warehouse)
    return _remap_bookings(bookings, recorded_merges) if recorded_merges else bookings


def _remap_bookings(bookings: DataFrame, merged: Mapping[int, int]) -> DataFrame:
    remapped_df = remap_failure_ids(
        bookings.withColumn("failed_id", F.col("failed_id").cast("long")), merged
    )
    return remapped_df.withColumn(
        "failed_id", F.col("failed_id").cast(bookings.schema["failed_id"].dataType)
    )


def _read_recorded_merges(warehouse: Warehouse) -> dict[int, int]:
    return (
        dict(warehouse.read(MERGES_TABLE).collect())
        if MERGES_TABLE in warehouse
        else {}
    )


def _stage_feed(
    plant: Plant,
    warehouse: Warehouse,
    name: str,
    earliest: Callable[[DataFrame, bool], DataFrame],
) -> None:
    """Sync a staging table with its feed, using ``earliest`` to select the first valid version of each id."""
    if not (batch := get_next_batch(warehouse, name, plant.landing, name)):
        return

    def deduplicate_and_validate(
        raw_df: DataFrame, may_have_duplicates: bool
    ) -> DataFrame:
        valid_df = enforce_table_constraints(
            earliest(raw_df, may_have_duplicates), name, may_have_duplicates
        )
        # Ranking versions shuffles each day's rows across all partitions, so rebalance by day.
        return (
            valid_df.hint("rebalance", DAY_COLUMN) if may_have_duplicates else valid_df
        )

    staged_df = apply_with_duplicate_split(batch.rows, deduplicate_and_validate)
    index_table = f"{name}_ids"
    if batch.is_whole:
        sync_days(
            warehouse, name, staged_df, as_they_lie=can_write_without_shuffle(staged_df)
        )
        warehouse.replace(index_table, _compute_id_ranges(warehouse.read(name)))
        return
    with scratch_scope():
        _merge_into_staging(
            warehouse, name, index_table, stored(staged_df, COMPRESSION)
        )


def _merge_into_staging(
    warehouse: Warehouse, name: str, index_table: str, rows: DataFrame
) -> None:
    """Merge ``rows`` (unique by id) into a staging table, keeping the earlier version when an id already exists."""
    # Another version of an id can be in any day partition, so use the index to prune partitions.
    in_id_range = F.expr(
        f"block = id div {IDS_PER_BLOCK} AND id BETWEEN first_id AND last_id"
    )
    # Force a sort-merge join: based on their compressed size, Spark would otherwise broadcast millions of ids.
    if days := collect_distinct_days(
        warehouse.read(index_table).join(
            rows.select("id").hint("merge"), in_id_range, "left_semi"
        )
    ):
        existing_df = warehouse.read(name, days)
        unique_df, candidates_df = split_duplicate_candidates(rows, others=existing_df)
        existing_versions_df = split_duplicate_candidates(existing_df, others=rows)[
            1
        ].selectExpr("id AS held_id", "created_at AS held_since", DAY_COLUMN)
        candidates_df = materialize(
            candidates_df.join(
                existing_versions_df,
                F.expr("id = held_id AND held_since <= created_at"),
                "left_anti",
            )
        )
        if days := collect_distinct_days(
            existing_versions_df.join(
                candidates_df, F.expr("id = held_id"), "left_semi"
            )
        ):
            unaffected_df, existing_candidates_df = split_duplicate_candidates(
                warehouse.read(name, days), others=candidates_df
            )
            warehouse.replace_days(
                name,
                unaffected_df.unionByName(
                    existing_candidates_df.join(candidates_df, "id", "left_anti")
                ),
                days,
            )
        rows = unique_df.unionByName(candidates_df)
    append_rows = partial(
        warehouse.append,
        name,
        rows,
        by_day=True,
        as_they_lie=can_write_without_shuffle(rows),
    )
    run_concurrently(
        warehouse.spark,
        [append_rows, partial(warehouse.append, index_table, _compute_id_ranges(rows))],
    )


def _compute_id_ranges(rows: DataFrame) -> DataFrame:
    blocks = rows.groupBy(F.expr(f"id div {IDS_PER_BLOCK} AS block"), DAY_COLUMN)
    return blocks.agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
