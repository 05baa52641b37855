"""Load jobs for individual landed tables. Each ``load_`` job maintains the mart table of the same name."""

import logging
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkpi.operators import bookings, master_data, orders, states
from plantkpi.operators.repeats import apply_with_duplicate_split
from plantkpi.plans.capture import require_complete_feed
from plantkpi.plans.facts import (
    VALIDATED_BOOKINGS_TABLE,
    FAILURE_TYPE_TOMBSTONES,
    apply_recorded_merges,
)
from plantkpi.plans.steps import (
    enforce_table_constraints,
    publish_table,
    build_replace_steps,
    run_concurrently,
)
from plantkpi.plant import Plant
from plantkpi.settings import RUN_TIME
from plantkpi.sources.sinks import insert_if_absent
from plantkpi.sources.warehouse import DAY_COLUMN, Warehouse

log = logging.getLogger(__name__)


def load_plant_dimensions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the plant master data and return each station's location and production lines."""
    with Warehouse(spark, output_dir) as warehouse:
        store_plant_dimensions(Plant(spark, input_dir), warehouse, run_time)
    return warehouse.read("load_plant_dimensions")


def load_part_dimensions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the part type, part group, part group type and ERP group tables, and return their union."""
    plant = Plant(spark, input_dir)
    dimensions_df = master_data.part_dimensions(
        plant.landed("part_master"), plant.landed("workplans")
    )

    def select_dimension(name: str, *extra_columns: str) -> DataFrame:
        return dimensions_df.filter(F.col("table_name") == name).select(
            "id", "name", *extra_columns, "usage_count"
        )

    group_type_ids = select_dimension("part_group_types").selectExpr(
        "name AS group_type", "id AS group_type_id"
    )
    tables = {
        "part_types": select_dimension("part_types"),
        "part_groups": select_dimension("part_groups", "group_type").join(
            group_type_ids, "group_type", "left"
        ),
        "part_group_types": select_dimension("part_group_types"),
        "erp_groups": select_dimension("erp_groups", "description"),
    }
    with Warehouse(spark, output_dir) as warehouse:
        run_concurrently(spark, build_replace_steps(warehouse, tables))
    stored_dfs = (
        warehouse.read(name).withColumn("table_name", F.lit(name)) for name in tables
    )
    return reduce(lambda acc, df: acc.unionByName(df, True), stored_dfs).select(
        dimensions_df.columns
    )


def load_work_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new work orders, with their timestamp and site columns cast to the target types."""
    return _insert_new_rows(
        Plant(spark, input_dir).orders, output_dir, "load_work_orders", "id"
    )


def load_active_workorders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new assignments that reference an existing work order and station."""
    raw_dfs = map(
        Plant(spark, input_dir).landed, ("active_workorders", "work_orders", "stations")
    )
    return _insert_new_rows(
        orders.valid_assignments(*raw_dfs), output_dir, "load_active_workorders", "id"
    )


def load_failure_types(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new failure types that reference an existing group and site, skipping tombstoned types."""
    with Warehouse(spark, output_dir) as warehouse:
        store_new_failure_types(Plant(spark, input_dir), warehouse)
    return warehouse.read("load_failure_types")


def load_bookings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new bookings into the day-partitioned history. Existing bookings are never updated."""
    with Warehouse(spark, output_dir) as warehouse:
        store_new_bookings(Plant(spark, input_dir).landed("bookings"), warehouse)
    return warehouse.read("load_bookings").drop(DAY_COLUMN)


def load_bookings_checked(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the validated bookings, which require a date, a known station and order, and a numeric cycle time."""
    plant = Plant(spark, input_dir)
    validate = partial(
        bookings.checked_bookings,
        stations=plant.stations,
        work_orders=plant.landed("work_orders"),
    )
    valid_df = apply_with_duplicate_split(plant.landed("bookings"), validate)
    with Warehouse(spark, output_dir) as warehouse:
        warehouse.replace(
            VALIDATED_BOOKINGS_TABLE,
            apply_recorded_merges(valid_df, warehouse),
            by_day=True,
        )
    stored_df = warehouse.read(VALIDATED_BOOKINGS_TABLE)
    log.info("Loaded %d checked bookings", stored_df.count())
    return stored_df.drop(DAY_COLUMN)


def load_state_intervals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the day-partitioned state history with validated, deduplicated intervals, closing any open ones."""
    history_df = Plant(spark, input_dir).state_history
    return publish_table(
        history_df, output_dir, "load_state_intervals", by_day=True
    ).drop(DAY_COLUMN)


def stage_machine_states(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the staged machine states and write rows with missing required values to ``rejected_states``."""
    plant = Plant(spark, input_dir)
    tables = {
        "machine_condition_data": plant.states,
        "rejected_states": states.rejected_states(
            plant.landed("machine_condition_data")
        ),
    }
    with Warehouse(spark, output_dir) as warehouse:
        require_complete_feed(
            warehouse,
            plant.landing,
            "machine_condition_data",
            "Replacing the staged states",
        )
        run_concurrently(spark, build_replace_steps(warehouse, tables))
    return warehouse.read("machine_condition_data")


def store_new_bookings(landed: DataFrame, warehouse: Warehouse) -> None:
    """Insert the new bookings from one landed batch into the booking history."""
    bookings_df = apply_recorded_merges(
        apply_with_duplicate_split(landed, bookings.counted_bookings), warehouse
    )
    insert_if_absent(
        warehouse, "load_bookings", bookings_df, ["id"], by_day=True, delivery=landed
    )


def store_plant_dimensions(
    plant: Plant, warehouse: Warehouse, run_time: datetime
) -> None:
    """Write the validated master data tables, then derive the table of station locations and production lines."""
    audit_columns = {"loaded_at": F.lit(run_time)}
    tables = {
        "sites": enforce_table_constraints(plant.landed("sites"), "sites"),
        "stations": enforce_table_constraints(
            plant.stations.drop("on_lines"), "stations"
        ),
        "production_lines": plant.lines,
        "line_stations": plant.line_stations,
        "machine_conditions": enforce_table_constraints(
            plant.landed("machine_conditions"), "machine_conditions"
        ),
    }
    failure_groups = enforce_table_constraints(
        plant.landed("failure_groups"), "failure_groups"
    )
    steps = build_replace_steps(
        warehouse, {name: df.withColumns(audit_columns) for name, df in tables.items()}
    )
    run_concurrently(
        plant.spark,
        [
            *steps,
            partial(
                insert_if_absent, warehouse, "failure_groups", failure_groups, ["id"]
            ),
        ],
    )

    stored_dfs = map(
        warehouse.read, ("stations", "sites", "line_stations", "production_lines")
    )
    locations_df = master_data.get_station_locations(*stored_dfs).select(
        "station_id",
        "station_name",
        "is_active",
        "machine_group_id",
        "cell_id",
        "site_id",
        "site_number",
        "company_code_id",
        "line_id",
        "line_name",
        "loaded_at",
    )
    warehouse.replace("load_plant_dimensions", locations_df)


def store_new_failure_types(plant: Plant, warehouse: Warehouse) -> None:
    """Insert new failure types that pass validation and are not tombstoned."""
    failure_types = master_data.valid_failure_types(
        *map(plant.landed, ("failure_types", "failure_groups", "sites"))
    )
    insert_if_absent(
        warehouse,
        "load_failure_types",
        FAILURE_TYPE_TOMBSTONES.survivors(warehouse, failure_types),
        ["failure_type_id"],
    )


def _insert_new_rows(
    df: DataFrame, output_dir: str | None, table_name: str, key: str
) -> DataFrame:
    with Warehouse(df.sparkSession, output_dir) as warehouse:
        insert_if_absent(warehouse, table_name, df, [key])
    return warehouse.read(table_name)
