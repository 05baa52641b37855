"""Multi-level explosion of bills of materials."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from plantkpi.operators.keys import union_all
from plantkpi.operators.lookups import join_salted
from plantkpi.sources.scratch import release_scratch_tables, stored

# Doubling covers d levels in about log2(d) joins, but where many parts reach each other its join grows
# with the cube of their number. It is used only while it makes at most this many rows per known path.
MAX_DOUBLING_FAN_OUT = 16
# How many levels of a bill one job follows: all those of a usual one.
LEVELS_PER_ITERATION = 7

_PART_COMPONENT_KEY = ["part_number", "component_number"]


def explode_boms(parts: DataFrame, orders: DataFrame) -> DataFrame:
    """Every component of every ordered product at any depth, and how much of it is needed.

    A component's quantity adds up over all the paths to it. A product that is on a loop, or leads to
    one, has no finite quantities: its rows have ``has_loop`` set and null quantities.
    """
    paths = _all_paths(_get_required_bom_edges(parts, orders)).filter(
        "ordered IS NOT NULL"
    )
    return paths.join(
        _flag_cyclic_parts(paths, "part_number", "loops"), "part_number", "left"
    ).selectExpr(
        *_PART_COMPONENT_KEY,
        "int(min_depth) AS min_depth",
        "if(loops, NULL, quantity) AS quantity_per_unit",
        "if(loops, NULL, quantity * ordered) AS required_quantity",
        "loops IS NOT NULL AS has_loop",
    )


def material_requirements(parts: DataFrame, orders: DataFrame) -> DataFrame:
    """What all orders together need of each component.

    ``required_quantity`` is the whole need, and null if a loop lies on some way to the component, which makes
    the need endless. ``known_quantity`` is the same, or there the need of the products that lead to no loop.
    A component with no components of its own ``is_purchased``.
    """
    links = _get_required_bom_edges(parts, orders)
    paths = _all_paths(links)
    ordered = paths.filter("ordered IS NOT NULL").join(
        _flag_cyclic_parts(paths, "part_number", "loops"), "part_number", "left"
    )
    needs = ordered.groupBy("component_number").agg(
        F.expr("count(*) AS products"),
        F.expr("count(loops) AS looping_products"),
        F.expr("sum(quantity * ordered) AS total"),
        F.expr("sum(if(loops, 0, quantity * ordered)) AS loop_free"),
    )
    made = links.selectExpr(
        "part_number AS component_number", "true AS is_made"
    ).distinct()
    needs = needs.join(
        _flag_cyclic_parts(paths, "component_number", "is_endless"),
        "component_number",
        "left",
    )
    return needs.join(made, "component_number", "left").selectExpr(
        "component_number",
        "products",
        "looping_products",
        "if(is_endless, NULL, total) AS required_quantity",
        "if(is_endless, loop_free, total) AS known_quantity",
        "is_made IS NULL AS is_purchased",
    )


def _get_required_bom_edges(parts: DataFrame, orders: DataFrame) -> DataFrame:
    """The links of the ordered products, with what is ``ordered``, and of the parts they lead to at any depth."""
    entries = parts.selectExpr("part_number", "inline(bom_items)").filter(
        "component_number IS NOT NULL"
    )
    demand = orders.groupBy("part_number").agg(
        F.expr("double(zeroifnull(sum(workorder_qty))) AS ordered")
    )
    links = entries.join(
        _find_reachable_parts(parts, orders.select("part_number")),
        "part_number",
        "left_semi",
    ).groupBy(*_PART_COMPONENT_KEY)
    return stored(
        links.agg(F.expr("double(zeroifnull(sum(quantity))) AS quantity")).join(
            demand, _PART_COMPONENT_KEY[0], "left"
        )
    )


def _find_reachable_parts(parts: DataFrame, products: DataFrame) -> DataFrame:
    """The made parts among the products and below them. A job starts from the last one's frontier alone."""
    lists = parts.selectExpr(
        "part_number", "array_compact(bom_items.component_number) AS components"
    )
    lists = lists.filter("size(components) > 0")
    frontier = products.distinct()
    reached = []
    while not reached or not frontier.isEmpty():
        found = frontier.selectExpr("part_number", "0 AS depth")
        for depth in range(LEVELS_PER_ITERATION):
            onward = F.posexplode(
                F.expr(
                    f"array(part_number) || if(depth = {depth}, components, array())"
                )
            )
            listed = found.join(lists, "part_number").select(
                "depth", onward.alias("place", "part_number")
            )
            found = listed.groupBy("part_number").agg(
                F.expr("min(depth + int(place > 0)) AS depth")
            )
        found = found.join(lists, "part_number", "left_semi")
        reached.append(
            stored(
                found.join(union_all(reached), "part_number", "left_anti")
                if reached
                else found
            )
        )
        frontier = reached[-1].filter(f"depth = {LEVELS_PER_ITERATION}")
    return union_all(reached)


def _flag_cyclic_parts(paths: DataFrame, end: str, flag: str) -> DataFrame:
    """The parts at one ``end`` of the paths that never run out, each with ``flag`` set."""
    return (
        paths.filter("tip_quantity IS NOT NULL")
        .selectExpr(end, f"true AS {flag}")
        .distinct()
    )


def _all_paths(links: DataFrame) -> DataFrame:
    """Add up ever longer paths, doubling their length where that is cheap and adding one link where not.

    For an ordered product, ``quantity`` covers the paths of up to ``span`` links. For every part,
    ``tip_quantity`` covers those of exactly ``span`` links, and is null where there are none. Once the
    parts that have such a path stop getting fewer, they are exactly the parts that lead to a loop; and
    once the parts at the other end do, those are exactly the parts that a loop leads to.
    """
    paths = links = links.selectExpr("*", "1L AS min_depth", "quantity AS tip_quantity")
    span, unfinished_before = 1, None
    while True:
        unfinished, deepest, fan_out = _get_traversal_stats(paths)
        if unfinished == 0 or (unfinished == unfinished_before and deepest < span):
            return paths
        tips = paths.filter("tip_quantity IS NOT NULL")
        if fan_out <= MAX_DOUBLING_FAN_OUT:
            longer = _extend_paths(paths, tips, span)
            span = 2 * span
        else:
            only_tips = tips.withColumns(
                {"quantity": F.col("tip_quantity"), "min_depth": F.lit(span)}
            )
            longer = _extend_paths(only_tips, links, 1)
            span = span + 1
        shorter = paths
        paths = stored(_merge_paths(paths, longer))
        unfinished_before = unfinished
        release_scratch_tables(shorter)


def _get_traversal_stats(paths: DataFrame) -> Row:
    """The parts at either end of a tip, the deepest component, and the rows per path a doubling would make."""
    is_tip = "int(tip_quantity IS NOT NULL)"
    ends = f"stack(2, part_number, 0, {is_tip}, 0, component_number, 1, 0, {is_tip})"
    parts = (
        paths.selectExpr(
            f"{ends} AS (part, arriving, leaving, ending)",
            "if(ordered IS NULL, 0, min_depth) AS depth",
        )
        .groupBy("part")
        .agg(
            *(F.sum(name).alias(name) for name in ("arriving", "leaving", "ending")),
            F.max("depth").alias("depth"),
        )
    )
    fan_out = "sum(double(arriving) * leaving) / sum(arriving)"
    return parts.selectExpr(
        "count_if(leaving > 0) + count_if(ending > 0)", "max(depth)", fan_out
    ).first()


def _extend_paths(
    paths: DataFrame, strides: DataFrame, stride_length: int
) -> DataFrame:
    """Every path followed by every stride that starts where it ends. A much-used component is spread out."""
    steps = strides.selectExpr(
        "part_number AS component_number",
        "component_number AS reached",
        "tip_quantity AS each",
    )
    return join_salted(
        paths, steps, "component_number", ["part_number"], "inner"
    ).selectExpr(
        "part_number",
        "ordered",
        "reached AS component_number",
        f"min_depth + {stride_length} AS min_depth",
        "quantity * each AS quantity",
        "tip_quantity * each AS tip_quantity",
    )


def _merge_paths(paths: DataFrame, longer: DataFrame) -> DataFrame:
    shorter = paths.filter("ordered IS NOT NULL").drop("tip_quantity")
    return (
        longer.unionByName(shorter, allowMissingColumns=True)
        .groupBy(*_PART_COMPONENT_KEY, "ordered")
        .agg(
            F.expr("min(min_depth) AS min_depth"),
            F.expr("sum(quantity) AS quantity"),
            F.expr("sum(tip_quantity) AS tip_quantity"),
        )
    )
