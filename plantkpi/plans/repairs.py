"""Data repair jobs for warehouse tables.

A repair updates the table in the output directory and never modifies the landing zone. If the table does
not exist yet, the job starts from the raw data, so repairs can be tested in an empty directory. Deleted
failure types are tombstoned so that later loads do not reinsert them.
"""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkpi.operators import audit, quality, repair
from plantkpi.operators.keys import union_all
from plantkpi.plans.facts import (
    FAILURE_TYPE_TOMBSTONES,
    read_booking_failure_ids,
    resolve_booking_table,
    merge_failure_types,
)
from plantkpi.plans.mart import RELIABILITY_TABLE, reliability_rows
from plantkpi.plans.steps import read_catalog, run_concurrently, read_or_compute
from plantkpi.plant import Plant
from plantkpi.reports.dashboard import pareto_daily_states
from plantkpi.settings import RUN_TIME
from plantkpi.sources.sinks import backup_table, sync_days
from plantkpi.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PARETO_TABLE = "pareto_losses_kpi"


def clean_state_sentinels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw states, replacing the sentinel string "NULL" in the interval bounds with null."""
    raw_states = Plant(spark, input_dir).landed("machine_condition_data")
    with Warehouse(spark, output_dir) as warehouse:
        warehouse.replace(
            "landed_states",
            repair.nullify_sentinels(raw_states, ["date_from", "date_to"]),
        )
    return warehouse.read("landed_states")


def normalize_machine_conditions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Normalize the machine condition catalog to the standard descriptions and three standard groups."""
    with Warehouse(spark, output_dir) as warehouse:
        conditions = read_catalog(
            warehouse, Plant(spark, input_dir), "machine_conditions"
        )
        warehouse.replace(
            "machine_conditions", repair.normalize_conditions(conditions, run_time)
        )
    return warehouse.read("machine_conditions")


def repair_orphan_failure_types(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up the failure types, delete unused orphan clones, and reassign real types to valid groups.

    A clone is in use if any raw or stored booking references it. Returns the outcome for each
    type. Unresolved orphans are written to ``remaining_orphans``.
    """
    plant = Plant(spark, input_dir)
    with Warehouse(spark, output_dir) as warehouse:
        types, groups = (
            read_catalog(warehouse, plant, name)
            for name in ("failure_types", "failure_groups")
        )
        summary = repair.orphan_summary(repair.orphan_failure_types(types, groups))
        log.info("Orphan failure types by verdict: %s", dict(summary.collect()))
        backup_table(warehouse, "failure_types", types)

        stored_bookings = read_booking_failure_ids(warehouse).values()
        referenced_ids = union_all(
            df.select("failed_id")
            for df in (plant.landed("bookings"), *stored_bookings)
        )
        warehouse.replace(
            "orphan_repair", repair.plan_orphan_repair(types, groups, referenced_ids)
        )
        plan = warehouse.read("orphan_repair")
        warehouse.replace("failure_types", repair.apply_orphan_repair(types, plan))
        FAILURE_TYPE_TOMBSTONES.delete(
            warehouse,
            _build_tombstones(
                plan.filter("outcome = 'deleted'"), "unused_orphan", "NULL"
            ),
        )
        warehouse.replace(
            "remaining_orphans",
            repair.orphan_failure_types(warehouse.read("failure_types"), groups),
        )
    log.info(
        "%d failure types are still orphans",
        warehouse.read("remaining_orphans").count(),
    )
    return plan


def canonicalize_failure_types(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    description: str = "Insufficient Solder",
) -> DataFrame:
    """Back up the failure types and set each clone's code and description to those of its canonical type.

    Clones with no canonical type are written to ``failure_types_to_review``. Types that match
    ``description`` after the update are written to ``failure_types_alike``.
    """
    with Warehouse(spark, output_dir) as warehouse:
        canonicalize = partial(repair.canonical_failure_types, run_time=run_time)
        types = _canonicalize_catalog(
            warehouse,
            Plant(spark, input_dir),
            "failure_types",
            canonicalize,
            repair.is_generated_type(),
        )
        warehouse.replace(
            "failure_types_alike",
            audit.filter_failure_types_by_description(types, description),
        )
    return types.drop("site_id")


def canonicalize_failure_groups(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Back up the failure groups and replace their generated names and descriptions with canonical values.

    Groups that still appear to be generated are written to ``failure_groups_to_review``.
    """
    with Warehouse(spark, output_dir) as warehouse:
        canonicalize = partial(repair.canonical_failure_groups, run_time=run_time)
        return _canonicalize_catalog(
            warehouse,
            Plant(spark, input_dir),
            "failure_groups",
            canonicalize,
            repair.is_generated_group(),
        )


def remap_booking_failures(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    merged: Mapping[int, int] = repair.MERGED_FAILURE_TYPES,
) -> DataFrame:
    """Remap stored bookings from merged failure types to their targets, rewriting only the affected day partitions.

    The mapping is persisted, so later loads and refreshes also apply it.
    """
    with Warehouse(spark, output_dir) as warehouse:
        booking_table = resolve_booking_table(Plant(spark, input_dir), warehouse)
        merge_failure_types(warehouse, merged)
    return warehouse.read(booking_table).select(
        "id", "station_id", "date_of_booking", "state", "failed_id"
    )


def merge_failure_clones(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up the failure types, remap each clone's bookings to its original, and delete the clone.

    Bookings and types are committed atomically, so no booking ever references a deleted type. Returns the
    outcome for each type. Clones with no original are retained and listed in ``clones_without_original``.
    """
    plant = Plant(spark, input_dir)
    with Warehouse(spark, output_dir) as warehouse:
        types = read_catalog(warehouse, plant, "failure_types")
        backup_table(warehouse, "failure_types", types)
        booking_table = resolve_booking_table(plant, warehouse)
        bookings_before = warehouse.read(booking_table)

        warehouse.replace("clone_merge", repair.plan_clone_merge(types))
        plan = warehouse.read("clone_merge")
        merged = plan.filter("outcome = 'merged'")
        merge_failure_types(
            warehouse,
            dict(merged.select("failure_type_id", "merged_into_id").collect()),
        )
        warehouse.replace("failure_types", types)
        FAILURE_TYPE_TOMBSTONES.delete(
            warehouse, _build_tombstones(merged, "merged_clone", "merged_into_id")
        )
        warehouse.replace(
            "clones_without_original", plan.filter("outcome = 'no_original'")
        )
    log.info(
        "%d clones have no original", warehouse.read("clones_without_original").count()
    )

    for name, bookings_df in (
        ("bookings_before", bookings_before),
        ("bookings_after", warehouse.read(booking_table)),
    ):
        usage = bookings_df.groupBy(F.col("failed_id").alias("failure_type_id")).agg(
            F.count("*").alias(name)
        )
        plan = plan.join(usage, "failure_type_id", "left").fillna(0, [name])
    return plan


def purge_failure_types(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Permanently delete generated failure types that are safe to remove, and return all tombstoned types.

    Clones are merged into their originals first, then unused orphans are deleted. ``landed_bookings`` counts the
    raw rows that still reference a deleted type, which shows where the source system needs the same cleanup.
    """
    root = Warehouse(spark, output_dir).root
    merge_failure_clones(spark, input_dir, root)
    repair_orphan_failure_types(spark, input_dir, root)
    usage = (
        Plant(spark, input_dir)
        .landed("bookings")
        .groupBy(F.col("failed_id").alias("failure_type_id"))
    )
    usage = usage.agg(F.count("*").alias("landed_bookings"))
    tombstones = Warehouse(spark, root).read(FAILURE_TYPE_TOMBSTONES.name)
    return tombstones.join(usage, "failure_type_id", "left").fillna(
        0, ["landed_bookings"]
    )


def backfill_station_names(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the station names in the stored Pareto table from the station master.

    Only day partitions with a stale name are rewritten. The table's stations are listed in ``pareto_stations``.
    """
    plant = Plant(spark, input_dir)
    with Warehouse(spark, output_dir) as warehouse:
        pareto = read_or_compute(
            warehouse, PARETO_TABLE, partial(pareto_daily_states, spark, input_dir)
        )
        steps = [
            partial(
                sync_days,
                warehouse,
                PARETO_TABLE,
                repair.backfill_station_names(pareto, plant.stations),
            ),
            partial(
                warehouse.replace, "pareto_stations", audit.reported_stations(pareto)
            ),
        ]
        run_concurrently(spark, steps)
    return warehouse.read(PARETO_TABLE).select(
        "station_id",
        "production_day",
        "loss_type",
        "loss_hours",
        "pareto_rank",
        "station_name",
    )


def restamp_kpi_rows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Assign timestamps ten minutes apart to the defect and reliability rows, so recent time filters match them."""
    plant = Plant(spark, input_dir)

    def compute_defect_rates() -> DataFrame:
        return quality.defect_rate_kpi(
            quality.quality_kpi_daily(plant.bookings_by_day, plant.stations)
        )

    def update_timestamps(
        name: str, key_columns: list[str], compute: Callable[[], DataFrame]
    ) -> DataFrame:
        updated_df = repair.assign_sequential_timestamps(
            read_or_compute(warehouse, name, compute), key_columns, run_time
        )
        warehouse.replace(name, updated_df, by_day=warehouse.is_by_day(name))
        return warehouse.read(name).selectExpr(
            f"'{name}' AS table_name", *key_columns, "row_no", "stamped_at"
        )

    with Warehouse(spark, output_dir) as warehouse:
        defects, reliability = run_concurrently(
            spark,
            [
                partial(
                    update_timestamps,
                    "defect_rate_kpi",
                    ["station_id", "production_day"],
                    compute_defect_rates,
                ),
                partial(
                    update_timestamps,
                    RELIABILITY_TABLE,
                    ["station_id"],
                    partial(reliability_rows, plant),
                ),
            ],
        )
    return defects.unionByName(reliability, allowMissingColumns=True)


def _build_tombstones(
    types: DataFrame, reason: str, merged_into_expr: str
) -> DataFrame:
    audit_exprs = (
        f"'{reason}' AS reason",
        f"bigint({merged_into_expr}) AS merged_into_id",
    )
    return types.selectExpr("failure_type_id", "failure_type_code", *audit_exprs)


def _canonicalize_catalog(
    warehouse: Warehouse,
    plant: Plant,
    name: str,
    canonicalize: Callable[[DataFrame], DataFrame],
    is_generated: Column,
) -> DataFrame:
    """Back up and canonicalize a catalog, and return it with ``needs_review`` set on rows matching ``is_generated``."""
    original_df = read_catalog(warehouse, plant, name)
    backup_table(warehouse, name, original_df)
    warehouse.replace(name, canonicalize(original_df))
    flagged_df = warehouse.read(name).withColumn("needs_review", is_generated)
    warehouse.replace(
        f"{name}_to_review", flagged_df.filter("needs_review").drop("needs_review")
    )
    return flagged_df
