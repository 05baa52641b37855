"""Staging job that loads all raw data into flat, typed tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkpi.functions.text import parse_id
from plantkpi.operators import audit, master_data
from plantkpi.operators.constraints import TableConstraints, count_violations
from plantkpi.plans.facts import FAILURE_TYPE_TOMBSTONES, stage_bookings, stage_states
from plantkpi.plans.steps import enforce_table_constraints, run_concurrently
from plantkpi.plant import Plant
from plantkpi.sources.schemas import REQUIRED_COLUMNS
from plantkpi.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FOREIGN_KEYS = {
    "bookings": {
        "workorder_id": "work_orders",
        "station_id": "stations",
        "failed_id": "failure_types",
    },
    "machine_condition_data": {
        "station_id": "stations",
        "condition_id": "machine_conditions",
    },
    "work_orders": {"site_id": "sites"},
    "stations": {"site_id": "sites"},
    "failure_types": {"site_id": "sites", "failure_group_id": "failure_groups"},
}
# Primary keys of the catalog tables that repair jobs modify.
CATALOG_KEYS = {
    "machine_conditions": "id",
    "failure_types": "failure_type_id",
    "failure_groups": "id",
}


def staging_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the seventeen staging tables and return the row count of each.

    A duplicate key or a missing required value fails the job. Rows that violate a foreign key are kept,
    counted in the ``dangling_references`` table and logged. The two feeds are loaded incrementally from new files.
    Failure types tombstoned by a repair in this output directory are excluded.
    """
    with Warehouse(spark, output_dir) as warehouse:
        return audit.table_row_counts(
            write_staging_tables(Plant(spark, input_dir), warehouse)
        )


def write_staging_tables(
    plant: Plant, warehouse: Warehouse, keep_catalogs: bool = False
) -> dict[str, DataFrame]:
    """Write the staging tables and return them by name. With ``keep_catalogs``, existing catalog rows are preserved."""

    def write_table(name: str, df: DataFrame) -> None:
        if keep_catalogs and name in CATALOG_KEYS and name in warehouse:
            existing_df = warehouse.read(name).select(
                [F.col(field.name).try_cast(field.dataType) for field in df.schema]
            )
            df = existing_df.unionByName(
                df.join(existing_df, CATALOG_KEYS[name], "left_anti")
            )
        warehouse.replace(name, df)

    tables = build_master_tables(plant)
    tables["failure_types"] = FAILURE_TYPE_TOMBSTONES.survivors(
        warehouse, tables["failure_types"]
    )
    steps = [
        partial(stage, plant, warehouse) for stage in (stage_bookings, stage_states)
    ]
    run_concurrently(
        plant.spark,
        steps + [partial(write_table, name, df) for name, df in tables.items()],
    )
    staged_tables = {
        name: warehouse.read(name)
        for name in ("bookings", "machine_condition_data", *tables)
    }

    constraints = {
        name: TableConstraints(parents=parents)
        for name, parents in FOREIGN_KEYS.items()
    }
    warehouse.replace(
        "dangling_references", count_violations(staged_tables, constraints)
    )
    for row in warehouse.read("dangling_references").filter("violations > 0").collect():
        log.info(
            "%s.%s has no parent in %d rows",
            row.table_name,
            row.column_name,
            row.violations,
        )
    return staged_tables


def build_master_tables(plant: Plant) -> dict[str, DataFrame]:
    """Build all staging tables except the two feeds, largest first, exploding nested lists into child tables."""
    parts, workplans, conditions = map(
        plant.landed, ("part_master", "workplans", "machine_conditions")
    )
    tables = {
        "work_orders": plant.orders,
        "worksteps": master_data.explode_list_column(
            workplans, "worksteps", "workplan_id"
        ),
        "workplans": workplans.drop("worksteps"),
        "bom_items": master_data.explode_list_column(
            parts, "bom_items", "part_master_id"
        ),
        "part_master": parts.drop("bom_items"),
        "stations": plant.stations.drop("on_lines"),
        "line_stations": plant.line_stations,
        "production_lines": plant.lines,
        "machine_groups": master_data.machine_groups(plant.stations),
        "cells": master_data.cells(plant.stations),
        "sites": plant.landed("sites"),
        "machine_conditions": conditions,
        "machine_condition_groups": master_data.condition_groups(conditions),
        "failure_types": plant.landed("failure_types").withColumn(
            "site_id", parse_id("site_id")
        ),
        "failure_groups": plant.landed("failure_groups"),
    }
    return {
        name: enforce_table_constraints(df, name) if name in REQUIRED_COLUMNS else df
        for name, df in tables.items()
    }
