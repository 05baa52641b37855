"""Tests for the SCD Type 2 work order history, using hand-computed cases and incremental loads."""

from decimal import Decimal
from random import Random

from plantkpi.definitions import load_sql_definitions
from plantkpi.operators.order_history import TRACKED_COLUMNS, orders_as_of
from plantkpi.plans.loads import load_work_orders
from plantkpi.plans.order_history import work_order_history
from tests.building import at, order, values
from tests.comparing import assert_same_rows, run_sql
from tests.messy_plant import generate_messy_tables

PERIOD_COLUMNS = (
    "workorder_id",
    "version_no",
    "valid_from",
    "valid_to",
    "delivery_shift_days",
)


def test_only_tracked_column_changes_create_new_version(spark, land):
    snapshots = [
        {"deliverydate": "2025-03-01 23:30:00-02:00", "startdate": "NULL"},
        {
            "deliverydate": "2025-03-02T01:30:00Z",
            "startdate": "soon",
            "workorder_desc": "reworded",
        },
        {"deliverydate": "2025-03-01"},
        {"deliverydate": None, "workorder_qty": Decimal(5)},
    ]
    raw_orders = [
        order(1, created_at=at(days=day), **overrides)
        for day, overrides in enumerate(snapshots)
    ]
    history_df = work_order_history(spark, land(work_orders=raw_orders * 2))
    assert values(history_df, *PERIOD_COLUMNS) == [
        (1, 1, at(), at(days=2), 0),
        (1, 2, at(days=2), at(days=3), -1),
        (1, 3, at(days=3), None, None),
    ]
    versions_as_of = [
        values(orders_as_of(history_df, at(days=day)), "version_no")
        for day in (-1, 2, 9)
    ]
    assert versions_as_of == [[], [(2,)], [(3,)]]


def test_late_arriving_row_splits_version_and_rewrites_one_shard(
    spark, land, output_dir
):
    initial_dir = land(
        work_orders=[order(1), order(1, created_at=at(11)), order(10**9)]
    )
    late_dir = land(work_orders=[order(1, created_at=at(10), status="held")])
    first_df, second_df, rerun_df = (
        work_order_history(spark, path, output_dir)
        for path in (initial_dir, late_dir, late_dir)
    )
    assert values(second_df, *PERIOD_COLUMNS[:4])[:3] == [
        (1, 1, at(9), at(10)),
        (1, 2, at(10), at(11)),
        (1, 3, at(11), None),
    ]
    assert len(set(first_df.inputFiles()) & set(second_df.inputFiles())) == 1
    assert set(rerun_df.inputFiles()) == set(second_df.inputFiles())


def test_out_of_order_incremental_loads_match_sql_definition(spark, land, output_dir):
    raw_orders = generate_messy_tables(seed=5)["work_orders"]
    Random(0).shuffle(raw_orders)
    for batch in range(3):
        history_df = work_order_history(
            spark, land(work_orders=raw_orders[batch::3] + raw_orders[:5]), output_dir
        )
    full_input_dir = land(work_orders=raw_orders)
    assert_same_rows(
        history_df,
        run_sql(load_sql_definitions()["work_order_history"], full_input_dir),
    )
    loaded = values(load_work_orders(spark, full_input_dir), "id", *TRACKED_COLUMNS)
    assert (
        values(history_df.filter("version_no = 1"), "workorder_id", *TRACKED_COLUMNS)
        == loaded
    )
