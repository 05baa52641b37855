"""Critical path lead time for each ordered product: the minimum time to build one unit with no stock on hand.

Paths are never enumerated, since their number grows exponentially with BOM depth. Each part's lead time and
critical component are resolved once, bottom-up. A recursive CTE then follows the critical components down
from each product, producing one row per product and level.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.functions.clock import SECONDS_PER_HOUR
from plantkpi.functions.rules import map_values
from plantkpi.operators.bom import LEVELS_PER_ITERATION
from plantkpi.operators.lookups import can_broadcast, join_salted
from plantkpi.operators.routing import TIME_UNIT_SECONDS, get_latest_workplans
from plantkpi.sources.scratch import release_scratch_tables, stored

LEAD_TIME_COLUMNS = ("setup_time", "te_machine", "transport_time", "wait_time")

_SECONDS_TYPE = "DECIMAL(32, 2)"
# LIMIT ALL disables Spark's default row limit for recursive CTEs.
_CRITICAL_PATH_SQL = """
    WITH RECURSIVE chains(part_number, lead_seconds, critical_path, defaulted_parts, next)
    MAX RECURSION LEVEL {levels} AS (
        SELECT part_number, lead_seconds, part_number, int(is_defaulted), critical_component
        FROM {products}
        UNION ALL
        SELECT chains.part_number, chains.lead_seconds, critical_path || '>' || next,
               defaulted_parts + int(is_defaulted), critical_component
        FROM chains
        JOIN {leads} AS leads ON leads.part_number = next
    )
    SELECT * FROM chains LIMIT ALL
"""


def critical_lead_times(
    parts: DataFrame, orders: DataFrame, workplans: DataFrame, default_hours: int = 24
) -> DataFrame:
    """Return each ordered product's ``lead_time_hours``, ``critical_path`` and count of ``defaulted_parts`` on it.

    Parts without a current workplan use ``default_hours``. Ties between paths are broken by the lowest part
    number where they first diverge. Products that are in a cycle, or depend on one, have ``has_loop`` set and
    null results. BOM depth is unlimited.
    """
    products = stored(orders.select("part_number").distinct())
    edges = parts.selectExpr(
        "part_number",
        "explode(array_distinct(bom_items.component_number)) AS component",
    ).dropna()
    nodes = products.union(
        edges.selectExpr("explode(array(part_number, component))")
    ).distinct()
    part_times = nodes.join(
        compute_part_lead_times(workplans), "part_number", "left"
    ).selectExpr(
        "part_number",
        f"CAST(coalesce(own_seconds, {default_hours * SECONDS_PER_HOUR}) AS {_SECONDS_TYPE}) AS own_seconds",
        "own_seconds IS NULL AS is_defaulted",
    )
    lead_times, max_height = _resolve_lead_times(
        stored(part_times.join(edges, "part_number", "left"))
    )

    acyclic_products = lead_times.join(products, "part_number", "left_semi")
    paths = parts.sparkSession.sql(
        _CRITICAL_PATH_SQL,
        levels=max_height + 1,
        products=acyclic_products,
        leads=lead_times,
    )
    return products.join(
        paths.filter("next IS NULL"), "part_number", "left"
    ).selectExpr(
        "part_number",
        f"double(lead_seconds * 100) / {100 * SECONDS_PER_HOUR} AS lead_time_hours",
        "critical_path",
        "defaulted_parts",
        "critical_path IS NULL AS has_loop",
    )


def compute_part_lead_times(
    workplans: DataFrame, unit_seconds: Mapping[str, int] = TIME_UNIT_SECONDS
) -> DataFrame:
    """Sum per-unit ``own_seconds`` over each part's latest workplan. Null, negative and unitless times count as 0."""
    steps = get_latest_workplans(workplans).selectExpr(
        "part_no AS part_number", "inline_outer(worksteps)"
    )
    step_seconds = sum(
        F.greatest(name, F.lit(0)) for name in LEAD_TIME_COLUMNS
    ) * map_values("time_unit", unit_seconds, 0)
    return steps.groupBy("part_number").agg(F.sum(step_seconds).alias("own_seconds"))


def _resolve_lead_times(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the lead times of all parts that cannot reach a cycle, and the maximum number of parts on their paths.

    A part is resolved once all its components are, so only parts in or above a cycle remain unresolved.
    """
    # There is at most one lead time per row of edges, so its size bounds the broadcast side.
    use_broadcast = can_broadcast(edges)
    component_edges = edges.filter("component IS NOT NULL")

    def resolve_next_level(pending: DataFrame, lead_times: DataFrame) -> DataFrame:
        component_times = lead_times.selectExpr(
            "part_number AS component", "lead_seconds", "height"
        )
        if use_broadcast:
            joined = pending.join(F.broadcast(component_times), "component", "left")
        else:
            joined = join_salted(
                pending, component_times, "component", ["part_number"], "left"
            )
        return (
            joined.groupBy("part_number", "is_defaulted")
            .agg(
                F.expr(
                    f"CAST(max(own_seconds + lead_seconds) AS {_SECONDS_TYPE}) AS lead_seconds"
                ),
                F.expr(
                    "min_by(component, struct(-lead_seconds, component)) AS critical_component"
                ),
                F.expr("if(count(height) = count(*), max(height) + 1, NULL) AS height"),
            )
            .filter("height IS NOT NULL")
        )

    leaf_parts = edges.filter("component IS NULL").selectExpr(
        "part_number",
        "is_defaulted",
        "own_seconds AS lead_seconds",
        "component AS critical_component",
        "1 AS height",
    )
    resolved = stored(leaf_parts)
    levels_processed = 1
    max_height = 1
    while max_height == levels_processed:
        lead_times, pending = resolved, component_edges.join(
            resolved, "part_number", "left_anti"
        )
        for _ in range(LEVELS_PER_ITERATION):
            lead_times = resolved.union(resolve_next_level(pending, lead_times))
        lead_times, levels_processed = (
            stored(lead_times),
            levels_processed + LEVELS_PER_ITERATION,
        )
        release_scratch_tables(resolved)
        resolved = lead_times
        max_height = lead_times.agg(F.max("height")).first()[0] or 0
    release_scratch_tables(edges)
    return resolved, max_height
