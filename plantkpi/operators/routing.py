"""Work order routings and work center load, derived from each product's work plans."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.functions.clock import SECONDS_PER_HOUR, utc_day, week_start
from plantkpi.functions.exact import ratio
from plantkpi.functions.rules import map_values
from plantkpi.operators.keys import first_per_key
from plantkpi.operators.lookups import join_lookup

TIME_UNIT_SECONDS = {"s": 1, "min": 60, "h": 3600}


def order_routings(
    orders: DataFrame, workplans: DataFrame, parts: DataFrame
) -> DataFrame:
    """Return one row per order, current work plan and work step, enriched with part attributes.

    Orders without a current plan are dropped; a plan without steps still produces one row.
    """
    order_plans = _join_workplans(orders, workplans.filter("is_current"))
    part_columns = ["part_description", "part_type", "part_group", "part_group_type"]
    part_lookup = parts.withColumnRenamed("description", "part_description").select(
        "part_number", *part_columns
    )
    enriched = join_lookup(
        order_plans, part_lookup, "part_number", "left", spread_by="workorder_id"
    )
    return enriched.selectExpr(
        *order_plans.drop("worksteps").columns, "inline_outer(worksteps)", *part_columns
    )


def get_latest_workplans(workplans: DataFrame) -> DataFrame:
    """Return one current work plan per part, choosing the highest version and then the highest id."""
    return first_per_key(
        workplans.filter("is_current"),
        ["part_no"],
        [F.desc("workplan_version"), F.desc("id")],
    )


def work_center_load(
    orders: DataFrame,
    workplans: DataFrame,
    unit_seconds: Mapping[str, int] = TIME_UNIT_SECONDS,
) -> DataFrame:
    """Aggregate the required hours per ERP group and order start week.

    If a part has several current plans, the highest version is used, then the highest id. Setup time applies
    once per step, machine and labour time once per unit. A step with an unknown time unit adds no hours and is
    counted in ``untimed_steps``.
    """
    steps = _join_workplans(orders, get_latest_workplans(workplans)).selectExpr(
        "workorder_qty", "startdate", "inline(worksteps)"
    )
    assigned_steps = steps.filter("erp_grp_no IS NOT NULL").withColumn(
        "unit_s", map_values("time_unit", unit_seconds)
    )
    time_exprs = {
        "setup": "setup_time",
        "machine": "te_machine * workorder_qty",
        "labour": "te_person * workorder_qty",
    }
    return assigned_steps.groupBy(
        "erp_grp_no", week_start(utc_day("startdate")).alias("start_week")
    ).agg(
        F.expr("count(*) AS steps"),
        F.expr("count_if(unit_s IS NULL) AS untimed_steps"),
        *(
            ratio(f"sum({expr} * unit_s)", SECONDS_PER_HOUR).alias(f"{kind}_hours")
            for kind, expr in time_exprs.items()
        ),
    )


def _join_workplans(orders: DataFrame, workplans: DataFrame) -> DataFrame:
    order_headers = orders.selectExpr(
        "id AS workorder_id",
        "workorder_no",
        "part_number",
        "workorder_qty",
        "status AS workorder_status",
        "workorder_state",
        "startdate",
        "deliverydate",
    )
    plan_columns = [
        "workplan_desc",
        "workplan_type",
        "workplan_status",
        "workplan_version",
        "is_current",
        "worksteps",
    ]
    plans = workplans.selectExpr(
        "part_no AS part_number", "id AS workplan_id", *plan_columns
    )
    joined = join_lookup(
        order_headers, plans, "part_number", "inner", spread_by="workorder_id"
    )
    return joined.select(*order_headers.columns, "workplan_id", *plan_columns)
