"""Repairs for master data and stored tables. Each repair is idempotent and returns the corrected table."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantkpi.functions.rules import (
    map_by_prefix,
    first_match,
    map_to_group,
    map_values,
)
from plantkpi.operators.numbering import with_row_number

# Standard machine condition descriptions, keyed by condition code.
CONDITION_DESCRIPTIONS = {
    "106": "Idle",
    "1000": "Running",
    "1001": "Waiting",
    "1002": "Cooling phase during molding",
    "1003": "Micro Stop",
    "1012": "Repair",
    "2000": "Breakdown",
    "2002": "Calibration",
    "3001": "Material Check",
    "5001": "Cleaning",
    "6001": "Setup",
    "7001": "Meeting",
}
# Codes, names and descriptions of the three standard condition groups, keyed by group id.
CONDITION_GROUP_CODES = {
    4: ("1012", "2000", "2100"),
    5: ("2002", "3000", "3001", "3002", "3003", "3004", "3005", "3100", "5001", "6001"),
    6: ("1000", "1001", "1002", "1003", "1200"),
}
CONDITION_GROUP_NAMES = {
    4: "Unplanned Downtime",
    5: "Planned Downtime",
    6: "Operational",
}
CONDITION_GROUP_DESCRIPTIONS = {
    4: "The station should be working but cannot",
    5: "The station is stopped on purpose",
    6: "The station is in production, short interruptions included",
}

# Prefixes that identify codes and descriptions generated by an import.
GENERATED_CODE_PREFIX = "GEN-"
GENERATED_TYPE_CODE_PREFIX = "GEN-FT-"
GENERATED_DESCRIPTION = "Generated"

# Standard failure types and groups that generated clones map to, with their descriptions.
STANDARD_FAILURE_TYPES = {
    "FT-SB": "Solder Bridge",
    "FT-IS": "Insufficient Solder",
    "FT-MC": "Missing Component",
    "FT-WC": "Wrong Component",
    "FT-SC": "Short Circuit",
    "FT-OC": "Open Circuit",
}
STANDARD_FAILURE_GROUPS = {
    "Solder Defects": "solder defects",
    "Component Defects": "component defects",
    "PCB Defects": "PCB defects",
    "Process Defects": "process defects",
    "Electrical Failures": "electrical failures",
    "Cosmetic Defects": "cosmetic defects",
}

# SQL predicates that assign non-generated failure types to a group, keyed by group id.
GROUP_ASSIGNMENTS = {
    25: "failure_type_code = '2001' AND failure_type_desc = 'Short Shot (Incomplete fill)'",
    26: "failure_type_code IN ('FT-EL01', 'FT-EL02', 'FT-EL03')",
    27: "failure_type_code IN ('FT-CS01', 'FT-CS02')",
}
# Maps the id of each merged failure type to the id it was merged into.
MERGED_FAILURE_TYPES = {31: 52}

# Repair report labels: whether to delete or keep an orphan, and whether a clone has an original.
DELETE, KEEP = "A_SUPPRIMER", "A_SAUVER"
ORIGINAL_PRESENT = "OK_original_present"
ORIGINAL_MISSING = "ORPHELIN_a_verifier"


def nullify_sentinels(
    df: DataFrame, columns: Sequence[str], sentinels: Collection[str] = ("NULL",)
) -> DataFrame:
    """Replace values in ``columns`` that exactly match a sentinel string with null."""
    return df.withColumns(
        {name: F.when(~F.col(name).isin(*sentinels), F.col(name)) for name in columns}
    )


def normalize_conditions(
    conditions: DataFrame,
    run_time: datetime,
    descriptions: Mapping[str, str] = CONDITION_DESCRIPTIONS,
    group_codes: Mapping[int, Collection[str]] = CONDITION_GROUP_CODES,
) -> DataFrame:
    """Standardize the description and group of known condition codes, and set ``updated_at`` on every row."""
    regrouped = conditions.withColumns(
        {
            "condition_description": map_values(
                "condition_name", descriptions, F.col("condition_description")
            ),
            "group_id": map_to_group("condition_name", group_codes, F.col("group_id")),
            "updated_at": F.lit(run_time),
        }
    )
    return regrouped.withColumns(
        {
            "group_name": map_values(
                "group_id", CONDITION_GROUP_NAMES, F.col("group_name")
            ),
            "group_description": map_values(
                "group_id", CONDITION_GROUP_DESCRIPTIONS, F.col("group_description")
            ),
        }
    )


def orphan_failure_types(types: DataFrame, groups: DataFrame) -> DataFrame:
    """Return failure types with a null or missing group. ``verdict`` is DELETE for generated types, else KEEP."""
    orphans = types.join(
        groups.selectExpr("id AS failure_group_id"), "failure_group_id", "left_anti"
    )
    verdict = F.when(_is_clone(), DELETE).otherwise(KEEP).alias("verdict")
    return orphans.select(
        "failure_type_id",
        "failure_type_code",
        "failure_type_desc",
        "failure_group_id",
        verdict,
    )


def orphan_summary(orphans: DataFrame) -> DataFrame:
    """Count the orphans per verdict."""
    return orphans.groupBy("verdict").agg(F.count("*").alias("nb"))


def plan_orphan_repair(
    types: DataFrame,
    groups: DataFrame,
    bookings: DataFrame,
    assignments: Mapping[int, str] = GROUP_ASSIGNMENTS,
) -> DataFrame:
    """Return the planned repair outcome for each failure type: deleted, blocked, reassigned or kept.

    A generated orphan is blocked from deletion while any booking references it.
    """
    verdicts = orphan_failure_types(types, groups).select("failure_type_id", "verdict")
    referenced_types = bookings.selectExpr(
        "failed_id AS failure_type_id", "true AS booked"
    ).distinct()
    known_groups = groups.selectExpr("id AS new_group_id", "true AS group_known")
    new_group = first_match(
        ((F.expr(rule), group) for group, rule in assignments.items()),
        F.col("failure_group_id"),
    )
    outcome = F.expr(
        f"""CASE WHEN verdict = '{DELETE}' THEN if(booked, 'blocked', 'deleted')
                 WHEN new_group_id <=> failure_group_id THEN 'kept'
                 ELSE 'reassigned' END"""
    )
    return (
        types.withColumn("new_group_id", new_group)
        .join(verdicts, "failure_type_id", "left")
        .join(referenced_types, "failure_type_id", "left")
        .join(known_groups, "new_group_id", "left")
        .withColumn("outcome", outcome)
        .selectExpr(
            "failure_type_id",
            "failure_type_code",
            "failure_group_id AS old_group_id",
            "new_group_id",
            "verdict",
            "outcome",
            "outcome != 'deleted' AND group_known IS NULL AS still_orphan",
        )
    )


def apply_orphan_repair(types: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a plan from ``plan_orphan_repair``: drop deleted types and update the group ids of the rest."""
    retained = plan.filter("outcome != 'deleted'").selectExpr(
        "failure_type_id", "new_group_id AS failure_group_id"
    )
    return (
        types.drop("failure_group_id")
        .join(retained, "failure_type_id")
        .select(types.columns)
    )


def check_clone_originals(types: DataFrame) -> DataFrame:
    """Check whether each generated type has an original matching the name in "Generated <name> <number>".

    ``nb`` is the number of clones with the same check result.
    """
    base_name = F.regexp_replace(
        "failure_type_desc", rf"(?s)\A{GENERATED_DESCRIPTION} (.*) [0-9]+\z", "$1"
    )
    originals = (
        types.filter(~_is_clone())
        .selectExpr("failure_type_desc AS base_name", "true AS found")
        .distinct()
    )
    check_result = (
        F.when(F.col("found"), ORIGINAL_PRESENT)
        .otherwise(ORIGINAL_MISSING)
        .alias("controle")
    )
    return (
        types.filter(_is_clone())
        .withColumn("base_name", base_name)
        .join(originals, "base_name", "left")
        .select(
            "failure_type_id",
            "failure_type_code",
            "failure_type_desc",
            "base_name",
            check_result,
        )
        .withColumn("nb", F.count("*").over(Window.partitionBy("controle")))
    )


def plan_clone_merge(types: DataFrame) -> DataFrame:
    """Return each type's ``outcome``: merged (into the matching original with the lowest id), no_original or kept."""
    originals = types.filter(~_is_clone()).groupBy(
        F.col("failure_type_desc").alias("base_name")
    )
    targets = check_clone_originals(types).join(
        originals.agg(F.min("failure_type_id").alias("merged_into_id")), "base_name"
    )
    outcome = (
        F.when(F.isnotnull("merged_into_id"), "merged")
        .when(_is_clone(), "no_original")
        .otherwise("kept")
    )
    return types.join(
        targets.select("failure_type_id", "merged_into_id"), "failure_type_id", "left"
    ).select(
        "failure_type_id",
        "failure_type_code",
        outcome.alias("outcome"),
        "merged_into_id",
    )


def canonical_failure_types(
    types: DataFrame,
    run_time: datetime,
    standards: Mapping[str, str] = STANDARD_FAILURE_TYPES,
) -> DataFrame:
    """Normalize the code and description of clones of standard types. Ids are preserved, so codes may be duplicated."""
    codes = {f"{GENERATED_CODE_PREFIX}{code}-": code for code in standards}
    descriptions = {prefix: standards[code] for prefix, code in codes.items()}
    updates = {
        "failure_type_code": map_by_prefix(
            "failure_type_code", codes, F.col("failure_type_code")
        ),
        "failure_type_desc": map_by_prefix(
            "failure_type_code", descriptions, F.col("failure_type_desc")
        ),
    }
    return types.withColumns(
        {**updates, "updated_at": _updated_at_when(is_generated_type(), run_time)}
    )


def canonical_failure_groups(
    groups: DataFrame,
    run_time: datetime,
    standards: Mapping[str, str] = STANDARD_FAILURE_GROUPS,
) -> DataFrame:
    """Replace generated group names and descriptions with their standard values, each column independently."""
    name = F.col("failure_group_name")
    description = F.col("failure_group_desc")
    names = {f"{GENERATED_CODE_PREFIX}{standard}-": standard for standard in standards}
    descriptions = {
        f"{GENERATED_DESCRIPTION} {text}": text[0].upper() + text[1:]
        for text in standards.values()
    }
    updates = {
        "failure_group_name": map_by_prefix("failure_group_name", names, name),
        "failure_group_desc": map_by_prefix(
            "failure_group_desc", descriptions, description
        ),
    }
    return groups.withColumns(
        {**updates, "updated_at": _updated_at_when(is_generated_group(), run_time)}
    )


def is_generated_type() -> Column:
    """Return a predicate that matches failure types with a generated code."""
    return F.col("failure_type_code").startswith(GENERATED_TYPE_CODE_PREFIX)


def is_generated_group() -> Column:
    """Return a predicate that matches failure groups with a generated name or description."""
    name = F.col("failure_group_name")
    description = F.col("failure_group_desc")
    return name.startswith(GENERATED_CODE_PREFIX) | description.startswith(
        GENERATED_DESCRIPTION
    )


def remap_failure_ids(
    bookings: DataFrame, merged: Mapping[int, int] = MERGED_FAILURE_TYPES
) -> DataFrame:
    """Remap each booking's ``failed_id`` from a merged failure type to the type it was merged into."""
    return bookings.withColumn(
        "failed_id", map_values("failed_id", merged, F.col("failed_id"))
    )


def backfill_station_names(kpi: DataFrame, stations: DataFrame) -> DataFrame:
    """Set ``station_name`` to the station's current name, leaving unmatched rows unchanged."""
    joined = kpi.join(
        stations.selectExpr("id AS station_id", "name AS _current_name"),
        "station_id",
        "left",
    )
    return joined.withColumn(
        "station_name", F.coalesce("_current_name", "station_name")
    ).select(kpi.columns)


def assign_sequential_timestamps(
    df: DataFrame,
    order_by: Sequence[str],
    run_time: datetime,
    step: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Add a 1-based ``row_no`` in the given order, and ``stamped_at`` as ``run_time - row_no * step``."""
    offset_us = F.col("row_no") * (step // timedelta(microseconds=1))
    stamped_at = F.timestamp_micros(F.unix_micros(F.lit(run_time)) - offset_us)
    return with_row_number(df, order_by, "row_no").withColumn("stamped_at", stamped_at)


def _is_clone() -> Column:
    return F.col("failure_type_code").startswith(GENERATED_CODE_PREFIX)


def _updated_at_when(condition: Column, run_time: datetime) -> Column:
    return F.when(condition, F.lit(run_time)).otherwise(F.col("updated_at"))
