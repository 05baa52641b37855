"""Job that maintains the full version history of work orders (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession

from plantkpi.operators.order_history import (
    extract_order_snapshots,
    build_order_versions,
)
from plantkpi.plant import Plant
from plantkpi.sources.scratch import materialize
from plantkpi.sources.sinks import get_affected_partitions, upsert
from plantkpi.sources.warehouse import Warehouse

HISTORY_TABLE = "work_order_history"
SNAPSHOTS_TABLE = "work_order_sightings"

_SNAPSHOT_KEY = ["workorder_id", "created_at"]


def work_order_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the landed work orders into the version history table and return it."""
    return merge_order_history(
        Plant(spark, input_dir).landed("work_orders"), output_dir
    )


def merge_order_history(raw_df: DataFrame, output_dir: str | None) -> DataFrame:
    """Merge new, duplicate or late-arriving work order rows into the history table and return it.

    Unchanged snapshots are also stored, because a late-arriving row between two of them turns the second into a
    new version. Only orders with a new snapshot are recomputed. A snapshot never reduces an order's version
    count, so a single upsert both closes the old versions and inserts the new ones in one release.
    """
    with Warehouse(raw_df.sparkSession, output_dir) as warehouse:
        new_snapshots = materialize(extract_order_snapshots(raw_df))
        if SNAPSHOTS_TABLE in warehouse:
            existing_snapshots = warehouse.read(
                SNAPSHOTS_TABLE, get_affected_partitions(new_snapshots, _SNAPSHOT_KEY)
            )
            new_snapshots = materialize(
                new_snapshots.join(existing_snapshots, _SNAPSHOT_KEY, "left_anti")
            )
        partitions = get_affected_partitions(new_snapshots, _SNAPSHOT_KEY)
        upsert(
            warehouse, SNAPSHOTS_TABLE, new_snapshots, _SNAPSHOT_KEY, within=partitions
        )
        versions_df = build_order_versions(
            warehouse.read(SNAPSHOTS_TABLE, partitions).join(
                new_snapshots, "workorder_id", "left_semi"
            )
        )
        upsert(
            warehouse,
            HISTORY_TABLE,
            versions_df,
            ["workorder_id", "version_no"],
            within=partitions,
        )
    return warehouse.read(HISTORY_TABLE)
