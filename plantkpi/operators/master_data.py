"""Flatten the plant's master data into hierarchy, line, catalog, routing and component tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.functions.text import parse_id
from plantkpi.operators.lookups import join_lookup
from plantkpi.operators.numbering import with_row_number


def line_stations(stations: DataFrame) -> DataFrame:
    """Return one row per station and line it serves."""
    line_ids = "array_distinct(array_compact(on_lines.line_id))"
    return stations.selectExpr(f"explode({line_ids}) AS line_id", "id AS station_id")


def production_lines(stations: DataFrame) -> DataFrame:
    """Return one row per line, using the lexicographically smallest name if stations list conflicting names."""
    lines = stations.selectExpr("inline(on_lines)").filter("line_id IS NOT NULL")
    return lines.groupBy("line_id").agg(F.min("line_name").alias("line_name"))


def cells(stations: DataFrame) -> DataFrame:
    """Return one row per cell, with the minimum ``site_id`` of its stations."""
    return _derive_parent_dimension(stations, "cell_id", "site_id")


def machine_groups(stations: DataFrame) -> DataFrame:
    """Return one row per machine group, with the minimum ``cell_id`` of its stations."""
    return _derive_parent_dimension(stations, "machine_group_id", "cell_id")


def condition_groups(conditions: DataFrame) -> DataFrame:
    """Return one row per machine condition group, with its name and description."""
    return _derive_parent_dimension(
        conditions, "group_id", "group_name", "group_description"
    )


def nominal_rates(stations: DataFrame) -> DataFrame:
    """Return each station's nominal output rate, in parts per hour."""
    return stations.selectExpr("id AS station_id", "nominal_rate_pph")


def explode_list_column(
    parents: DataFrame, list_column: str, parent_id: str
) -> DataFrame:
    """Explode an array column into one row per non-null element, with its parent id and ``position``."""
    exploded = parents.selectExpr(
        f"id AS {parent_id}", f"posexplode({list_column}) AS (position, entry)"
    )
    return exploded.filter("entry IS NOT NULL").select(parent_id, "position", "entry.*")


def get_station_locations(
    stations: DataFrame, sites: DataFrame, line_stations: DataFrame, lines: DataFrame
) -> DataFrame:
    """Join stations to their site and lines. Returns one row per station and line, with a null line if it has none."""
    locations = (
        stations.withColumnsRenamed({"id": "station_id", "name": "station_name"})
        .join(
            sites.selectExpr("id AS site_id", "site_number", "company_code_id"),
            "site_id",
            "left",
        )
        .join(line_stations.select("station_id", "line_id"), "station_id", "left")
    )
    return join_lookup(
        locations,
        lines.select("line_id", "line_name"),
        "line_id",
        "left",
        spread_by="station_id",
    )


def valid_failure_types(
    raw_failure_types: DataFrame, groups: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return the failure types that have a known group and either a known site or a null raw ``site_id``.

    Unparseable text such as ``''`` or ``'NULL'`` counts as an unknown site, so the row is dropped.
    """
    known_sites = sites.selectExpr("id AS site_id", "true AS site_known")
    return (
        raw_failure_types.join(
            groups.selectExpr("id AS failure_group_id"), "failure_group_id", "left_semi"
        )
        .withColumns(
            {"has_no_site": F.isnull("site_id"), "site_id": parse_id("site_id")}
        )
        .join(known_sites, "site_id", "left")
        .filter("has_no_site OR site_known")
        .select(
            "failure_type_id",
            "failure_type_code",
            "failure_type_desc",
            "site_id",
            "failure_group_id",
        )
    )


def part_dimensions(parts: DataFrame, workplans: DataFrame) -> DataFrame:
    """Return every part type, part group, part group type and ERP group in use, with ids ordered by table and name.

    A part group takes the minimum ``group_type`` of its parts, and an ERP group the minimum ``description`` of its steps.
    """
    stack_expr = """stack(3, 'part_types', part_type, NULL, 'part_groups', part_group, part_group_type,
                         'part_group_types', part_group_type, NULL) AS (table_name, name, group_type)"""
    steps = workplans.selectExpr("inline(worksteps)")
    erp_groups = steps.selectExpr(
        "'erp_groups' AS table_name",
        "erp_grp_no AS name",
        "erp_grp_desc AS description",
    )
    usages = (
        parts.selectExpr(stack_expr)
        .unionByName(erp_groups, allowMissingColumns=True)
        .filter("name IS NOT NULL")
    )
    agg_exprs = {
        "group_type": F.min("group_type"),
        "description": F.min("description"),
        "usage_count": F.count("*"),
    }
    dimensions = usages.groupBy("table_name", "name").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return with_row_number(dimensions, ["table_name", "name"], "id").select(
        "table_name", "name", "id", *agg_exprs
    )


def _derive_parent_dimension(
    children: DataFrame, parent_id: str, *attributes: str
) -> DataFrame:
    grouped = children.filter(f"{parent_id} IS NOT NULL").groupBy(
        F.col(parent_id).alias("id")
    )
    return grouped.agg(*(F.min(attribute).alias(attribute) for attribute in attributes))
