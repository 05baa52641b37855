"""Tests for work order reports and bill of materials (BOM) explosion."""

from collections import Counter
from datetime import date
from decimal import Decimal
from functools import cache
from random import Random

import pytest

from plantkpi.operators import bom
from plantkpi.reports import planning
from tests.building import at, configured, order, reading, values

BomLinks = dict[str, list[tuple[str, int]]]


def assignment(id: int, **overrides) -> dict:
    return {
        "id": id,
        "workorder_id": id,
        "station_id": id,
        "state": 1,
        "created_at": at(),
    } | overrides


def test_plant_total_counts_stations_and_computes_adherence_over_assignments(
    spark, land
):
    orders = [
        order(id, deliverydate="2025-03-01" if id < 8 else "2025-02-28 23:59:59")
        for id in range(11)
    ]
    input_dir = land(
        work_orders=orders,
        active_workorders=[assignment(id, station_id=id % 2) for id in range(11)],
    )
    adherence_df = planning.schedule_adherence(spark, input_dir, today=date(2025, 3, 1))
    assert values(adherence_df.filter("row_kind = 'plant'")) == [
        ("plant", None, 2, 8, 3, 72.73)
    ]


def test_order_without_delivery_date_is_delayed_but_not_counted_in_adherence(
    spark, land
):
    input_dir = land(
        work_orders=[order(1, deliverydate="NULL")], active_workorders=[assignment(1)]
    )
    assert values(
        planning.workorder_status(spark, input_dir), "planning_status", "delay_days"
    ) == [("DELAYED", 0)]
    assert values(planning.schedule_adherence(spark, input_dir))[-1] == (
        "station",
        1,
        1,
        0,
        0,
        0.0,
    )


def test_progress_uses_latest_reading_instead_of_sum(spark, land):
    totals_and_days = [(500, 0), (88, 1), (99, 1)]
    readings = [
        reading(id, total, 1, 1, day, workorder_id=1)
        for id, (total, day) in enumerate(totals_and_days)
    ]
    input_dir = land(
        work_orders=[order(1, workorder_qty=Decimal(1000))],
        active_workorders=[assignment(1), assignment(2, workorder_id=1)],
        quality_data=readings,
    )
    progress_df = planning.workorder_analysis(spark, input_dir)
    assert values(
        progress_df, "good_qty", "quality_rate_pct", "production_adherence_pct"
    ) == [(86, 97.73, 8.8)]


def reference_bom_explosion(links: BomLinks, product: str, ordered: int) -> list[tuple]:
    def get_min_depths(root: str) -> dict[str, int]:
        visited, frontier, depth = {}, {root}, 0
        while (
            frontier := {child for part in frontier for child, _ in links.get(part, [])}
            - visited.keys()
        ):
            depth += 1
            visited |= dict.fromkeys(frontier, depth)
        return visited

    @cache
    def get_requirements(part: str) -> Counter:
        total = Counter()
        for child, quantity in links.get(part, []):
            total.update(
                {child: quantity}
                | {
                    subpart: quantity * qty
                    for subpart, qty in get_requirements(child).items()
                }
            )
        return total

    depths = get_min_depths(product)
    if any(part in get_min_depths(part) for part in depths):
        return [
            (product, part, depth, None, None, True) for part, depth in depths.items()
        ]
    per_unit = get_requirements(product)
    return [
        (product, part, depth, per_unit[part], ordered * per_unit[part], False)
        for part, depth in depths.items()
    ]


def random_links(seed: int) -> BomLinks:
    rng = Random(seed)

    def make_bom_item(part: int) -> tuple[str, int]:
        component = (
            rng.randrange(40)
            if rng.random() < 0.08
            else rng.randint(part + 1, part + 8)
        )
        return str(component), rng.randrange(4)

    return {
        str(part): [make_bom_item(part) for _ in range(rng.randrange(4))]
        for part in range(40)
    }


BOM_CASES = {
    "random": random_links(1),
    "deep_chain": {str(part): [(str(part + 1), 1)] for part in range(70)},
    "long_ring": {str(part): [(str((part + 1) % 19), 2)] for part in range(19)},
    "doubling_paths": {str(part): [(str(part + 1), 1)] * 2 for part in range(30)},
    "dense_layers": {
        str(part): [(str(part // 30 * 30 + 30 + step), 1) for step in range(30)]
        for part in range(150)
    },
    "common_part_on_a_loop": {str(part): [("hub", 1)] for part in range(300)}
    | {"hub": [(str(part), 1) for part in range(300)]},
    "loop_beside_a_chain": {"0": [("0", 1)]}
    | {str(part): [(str(part + 1), 2)] for part in range(3, 20)},
}


@pytest.mark.parametrize(
    ("shape", "may_double"),
    [*((shape, True) for shape in BOM_CASES), ("random", False)],
)
def test_bom_explosion_matches_reference_traversal(
    spark, land, monkeypatch, shape, may_double
):
    if not may_double:
        monkeypatch.setattr(bom, "MAX_DOUBLING_FAN_OUT", -1)
    links = BOM_CASES[shape]
    products = [str(part) for part in range(0, 40, 3)]
    parts = [
        {
            "id": id,
            "part_number": part,
            "bom_items": [(component, Decimal(qty)) for component, qty in items],
        }
        for id, (part, items) in enumerate(links.items())
    ]
    orders = [
        order(id, part_number=product, workorder_qty=Decimal(5))
        for id, product in enumerate(products * 2)
    ]
    expected = sorted(
        row
        for product in products
        for row in reference_bom_explosion(links, product, ordered=10)
    )
    assert (
        values(
            planning.bom_explosion(spark, land(part_master=parts, work_orders=orders))
        )
        == expected
    )


def write_bom_tables(
    land, links: BomLinks, ordered: dict[str, int], **extra_tables
) -> str:
    parts = [
        {
            "id": id,
            "part_number": part,
            "bom_items": [(component, Decimal(qty)) for component, qty in items],
        }
        for id, (part, items) in enumerate(links.items())
    ]
    orders = [
        order(id, part_number=part, workorder_qty=Decimal(ordered[part]))
        for id, part in enumerate(ordered)
    ]
    return land(part_master=parts, work_orders=orders, **extra_tables)


def test_cyclic_product_still_contributes_requirements_from_acyclic_branches(
    spark, land
):
    links = {
        "looping": [("ring", 1), ("side0", 2)],
        "ring": [("ring", 1), ("below", 1)],
        **{f"side{level}": [(f"side{level + 1}", 1)] for level in range(9)},
        "side9": [("screw", 3)],
        "plain": [("screw", 4), ("below", 5)],
    }
    actual = values(
        planning.material_requirements(
            spark, write_bom_tables(land, links, {"looping": 10, "plain": 100})
        )
    )
    assert actual[:4] == [
        ("below", 2, 1, None, 500.0, True),
        ("ring", 1, 1, None, 0.0, False),
        ("screw", 2, 1, 460.0, 460.0, True),
        ("side0", 1, 1, 20.0, 20.0, False),
    ]


def test_parts_unreachable_from_orders_are_not_expanded(spark, land, monkeypatch):
    captured_dfs = []
    original_all_paths = bom._all_paths
    monkeypatch.setattr(
        bom,
        "_all_paths",
        lambda links: captured_dfs.append(links) or original_all_paths(links),
    )
    links = {
        "A": [("B", 1)],
        "B": [("C", 1)],
        "unordered": [("B", 1), ("idle", 1)],
        "idle": [("unordered", 1)],
    }
    planning.bom_explosion(spark, write_bom_tables(land, links, {"A": 1}))
    assert values(captured_dfs[0], "part_number") == [("A",), ("B",)]


def workplan(id: int, part: str, steps: list[dict] | None, **overrides) -> dict:
    return {
        "id": id,
        "part_no": part,
        "workplan_version": 1,
        "is_current": True,
        "worksteps": steps,
    } | overrides


@pytest.mark.parametrize(
    "shape", ["random", "dense_layers", "common_part_on_a_loop", "loop_beside_a_chain"]
)
def test_critical_path_matches_reference_search(spark, land, shape):
    links, rng = BOM_CASES[shape], Random(2)
    hours = {part: rng.choice([0, 24, 48]) for part in links if rng.random() < 0.7}

    @cache
    def find_longest_path(part: str) -> tuple[int, list[str]]:
        negated_hours, path = min(
            (find_longest_path(child) for child, _ in links.get(part, [])),
            default=(0, []),
        )
        return negated_hours - hours.get(part, 24), [part, *path]

    def build_expected_row(product: str) -> tuple:
        if any(row[-1] for row in reference_bom_explosion(links, product, 1)):
            return product, None, None, None, True
        negated_hours, path = find_longest_path(product)
        return (
            product,
            -negated_hours,
            ">".join(path),
            sum(part not in hours for part in path),
            False,
        )

    products = sorted(str(part) for part in range(0, 40, 3))
    plans = [
        workplan(id, part, [{"wait_time": hours[part], "time_unit": "h"}])
        for id, part in enumerate(hours)
    ]
    input_dir = write_bom_tables(
        land, links, dict.fromkeys(products, 1), workplans=plans
    )
    # The result must not depend on the session's recursive CTE limits.
    with configured(
        spark,
        {
            "spark.sql.cteRecursionLevelLimit": "2",
            "spark.sql.cteRecursionRowLimit": "2",
        },
    ):
        assert values(planning.critical_lead_time(spark, input_dir)) == list(
            map(build_expected_row, products)
        )


def test_part_lead_time_sums_elapsed_times_of_latest_current_workplan(spark, land):
    steps = [
        {
            "setup_time": 30,
            "te_machine": 15,
            "te_person": 999,
            "transport_time": -5,
            "time_unit": "min",
        },
        {"wait_time": 900, "time_unit": "s"},
        {"wait_time": 7, "time_unit": "H"},
        None,
    ]
    stale_steps = [{"wait_time": 99, "time_unit": "h"}]
    plans = [
        workplan(1, "A", stale_steps),
        workplan(2, "A", steps),
        workplan(3, "A", stale_steps, workplan_version=None),
    ]
    plans += [workplan(4, "B", None), workplan(5, "C", stale_steps, is_current=False)]
    input_dir = write_bom_tables(
        land,
        {"A": [("B", 0)], "B": [("C", 1)]},
        {"A": 1, "unknown": 1},
        workplans=plans,
    )
    assert values(planning.critical_lead_time(spark, input_dir)) == [
        ("A", 25.0, "A>B>C", 1, False),
        ("unknown", 24.0, "unknown", 1, False),
    ]
