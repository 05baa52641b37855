"""Data quality reports covering completeness, consistency and plausibility."""

from pyspark.sql import DataFrame, SparkSession

from plantkpi.functions.text import parse_timestamp
from plantkpi.operators import audit, intervals, repair, states
from plantkpi.operators.constraints import TableConstraints, count_violations
from plantkpi.operators.keys import deduplicate_earliest, union_all
from plantkpi.plant import Plant

LANDED_CONSTRAINTS = {
    "bookings": TableConstraints(
        unique=["id"],
        not_null=["workorder_id", "station_id", "date_of_booking", "state"],
        parents={
            "workorder_id": "work_orders",
            "station_id": "stations",
            "failed_id": "failure_types",
        },
    ),
    "machine_condition_data": TableConstraints(
        unique=["id"],
        not_null=["station_id", "condition_id", "date_from", "date_to"],
        parents={"station_id": "stations", "condition_id": "machine_conditions"},
    ),
    "work_orders": TableConstraints(unique=["id"]),
    "active_workorders": TableConstraints(
        unique=["id"],
        not_null=["workorder_id", "station_id"],
        parents={"workorder_id": "work_orders", "station_id": "stations"},
    ),
    "failure_types": TableConstraints(parents={"failure_group_id": "failure_groups"}),
}
COUNTED_TABLES = (
    "bookings",
    "machine_condition_data",
    "quality_data",
    "work_orders",
    "active_workorders",
    "stations",
    "sites",
    "failure_types",
)


def constraint_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count unique, not-null and foreign key violations in the raw tables."""
    plant = Plant(spark, input_dir)
    parent_tables = {
        parent
        for constraints in LANDED_CONSTRAINTS.values()
        for parent in constraints.parents.values()
    }
    tables = {
        name: plant.landed(name) for name in {*LANDED_CONSTRAINTS, *parent_tables}
    }
    parsed_timestamps = {
        column: parse_timestamp(column) for column in ("date_from", "date_to")
    }
    tables["machine_condition_data"] = tables["machine_condition_data"].withColumns(
        parsed_timestamps
    )
    return count_violations(tables, LANDED_CONSTRAINTS)


def source_control_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows in the raw tables and cleaned feeds, and the stations with bookings but no states."""
    plant = Plant(spark, input_dir)
    row_counts = audit.table_row_counts(
        {name: plant.landed(name) for name in COUNTED_TABLES}
    )
    coverage = audit.source_coverage(plant.bookings, plant.states).unpivot(
        [], None, "check_name", "check_value"
    )
    return row_counts.toDF("check_name", "check_value").unionByName(coverage)


def landing_delays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the ingestion delay of each day's bookings and states, which shows how long its KPIs kept changing."""
    plant = Plant(spark, input_dir)
    deduplicated_states = deduplicate_earliest(
        states.filter_complete_states(plant.landed("machine_condition_data"))
    )
    feeds = {
        "bookings": (plant.bookings, "date_of_booking"),
        "machine_condition_data": (deduplicated_states, "date_from"),
    }
    return union_all(
        audit.ingestion_delays(*feed).selectExpr(f"'{name}' AS feed", "*")
        for name, feed in feeds.items()
    )


def oee_control_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the completeness and distribution of daily OEE in one row, for review before publishing."""
    return audit.oee_control_checks(Plant(spark, input_dir).daily_oee)


def station_day_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report state durations per station and day, for debugging unexpected availability values."""
    return audit.station_day_audit(Plant(spark, input_dir).state_history)


def state_timeline_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report overlaps and gaps in the state log, in seconds per station and day."""
    return intervals.timeline_coverage(Plant(spark, input_dir).state_history)


def failure_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count bookings per failure type, to assess the impact of a merge or deletion."""
    plant = Plant(spark, input_dir)
    return audit.failure_booking_counts(plant.bookings, plant.landed("failure_types"))


def failure_clone_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check whether each generated failure type has an original and is therefore safe to remove."""
    return repair.check_clone_originals(Plant(spark, input_dir).landed("failure_types"))


def orphan_failure_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """List failure types with no matching group, and whether a repair would delete or keep them."""
    plant = Plant(spark, input_dir)
    return repair.orphan_failure_types(
        plant.landed("failure_types"), plant.landed("failure_groups")
    )


def failure_type_lookup(
    spark: SparkSession, input_dir: str, description: str = "Insufficient Solder"
) -> DataFrame:
    """List the failure types matching ``description`` with their booking counts, to identify merge candidates."""
    types = audit.filter_failure_types_by_description(
        Plant(spark, input_dir).landed("failure_types"), description
    )
    usage = failure_usage(spark, input_dir).selectExpr(
        "failed_id AS failure_type_id", "usage_count"
    )
    return types.join(usage, "failure_type_id", "left").fillna(0, ["usage_count"])
