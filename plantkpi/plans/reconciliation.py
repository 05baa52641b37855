"""Reconcile the incrementally refreshed dashboard tables against a full recomputation from the raw data.

An incremental refresh relies on its file ledger and never deletes KPI rows. It therefore misses files modified in
place, and leaves a stale row when an earlier version moves a station's only booking to another day. This job
detects both cases.
"""

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkpi.operators import bookings, states
from plantkpi.operators.keys import STATION_DAY_KEY, union_all
from plantkpi.operators.overview import dashboard_overview
from plantkpi.operators.reconciliation import compare_by_key, count_by_status
from plantkpi.operators.repeats import apply_with_duplicate_split
from plantkpi.plans.capture import require_complete_feed
from plantkpi.plans.dashboard import (
    DIAGNOSIS_TABLE,
    UPSERT_KEYS,
    build_daily_kpis,
    build_diagnosis_tables,
    kpi_refresh,
)
from plantkpi.plans.facts import FEED_TABLES
from plantkpi.plans.steps import build_replace_steps, run_concurrently
from plantkpi.plant import Plant
from plantkpi.settings import RUN_TIME
from plantkpi.sources.scratch import scratch_scope, stored
from plantkpi.sources.sinks import delete_keys
from plantkpi.sources.warehouse import DAY_COLUMN, Warehouse

log = logging.getLogger(__name__)

SUMMARY_TABLE = "kpi_reconciliation"
DISCREPANCIES_TABLE = "kpi_discrepancies"


def kpi_reconciliation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    since: date | None = None,
    drop_left_over: bool = False,
) -> DataFrame:
    """Count matching, mismatched, missing and stale (``left_over``) rows per KPI table and day.

    Expected rows are computed from the raw files only, not from staged facts or summaries. If the dashboard does
    not exist yet, a refresh runs first. Discrepancies go to ``kpi_discrepancies`` with stored and expected values.

    With ``drop_left_over``, rows with no source data are deleted by rewriting only the affected day partitions, and
    the diagnosis is rebuilt in the same commit. The returned counts are from before the deletion. If old files have
    been archived, ``since`` must be the first complete day; earlier days are neither compared nor deleted.
    """
    initial_warehouse = Warehouse(spark, output_dir)
    if DIAGNOSIS_TABLE not in initial_warehouse:
        kpi_refresh(spark, input_dir, initial_warehouse.root, run_time)
    plant = Plant(spark, input_dir)
    if since is None:
        for feed in FEED_TABLES:
            require_complete_feed(
                initial_warehouse, plant.landing, feed, "Reconciling all days"
            )
    with Warehouse(spark, initial_warehouse.root) as warehouse, scratch_scope():
        expected = _recompute_kpi_tables(plant)
        comparison = stored(
            union_all(
                _compare_table(warehouse, name, df, since)
                for name, df in expected.items()
            )
        )
        tables = {
            SUMMARY_TABLE: count_by_status(comparison, ["table_name", DAY_COLUMN]),
            DISCREPANCIES_TABLE: comparison.filter("finding <> 'equal'"),
        }
        run_concurrently(spark, build_replace_steps(warehouse, tables))
        discrepancy_counts = dict(
            warehouse.read(DISCREPANCIES_TABLE).groupBy("finding").count().collect()
        )
        log.log(
            logging.WARNING if discrepancy_counts else logging.INFO,
            "KPI rows that are not as expected: %s",
            discrepancy_counts or "none",
        )
        if drop_left_over and "left_over" in discrepancy_counts:
            run_concurrently(
                spark,
                [partial(_delete_stale_rows, warehouse, name) for name in UPSERT_KEYS],
            )
            run_concurrently(
                spark,
                build_replace_steps(
                    warehouse, build_diagnosis_tables(plant, warehouse, run_time)
                ),
            )
    return warehouse.read(SUMMARY_TABLE)


def _recompute_kpi_tables(plant: Plant) -> dict[str, DataFrame]:
    """Recompute the seven KPI tables from the raw data, materializing their two shared aggregates once."""
    booking_totals = bookings.aggregate_bookings(
        apply_with_duplicate_split(plant.landed("bookings"), bookings.counted_bookings)
    )
    label_totals = states.label_totals(
        apply_with_duplicate_split(
            plant.landed("machine_condition_data"), states.staged_states
        )
    )
    booking_totals = booking_totals.select(
        *STATION_DAY_KEY, *bookings.MatchMode.EXACT.totals.values()
    )
    totals = run_concurrently(
        plant.spark, [partial(stored, df) for df in (booking_totals, label_totals)]
    )
    tables = build_daily_kpis(*totals, plant.stations)
    return tables | {
        "dashboard_overview": dashboard_overview(tables["oee_kpi"], plant.reliability)
    }


def _compare_table(
    warehouse: Warehouse, name: str, expected: DataFrame, since: date | None
) -> DataFrame:
    """Compare a stored table with its expected rows, returning a schema common to all KPI tables.

    ``label`` is null unless the table's key includes a label column.
    """
    in_range = F.lit(True) if since is None else F.col(DAY_COLUMN) >= since
    comparison = compare_by_key(
        warehouse.read(name).filter(in_range),
        expected.filter(in_range),
        UPSERT_KEYS[name],
    )
    label_expr = _label_column(name) or "string(NULL)"
    return comparison.selectExpr(
        f"'{name}' AS table_name",
        *STATION_DAY_KEY,
        f"{label_expr} AS label",
        "finding",
        "stored_values",
        "expected_values",
    )


def _delete_stale_rows(warehouse: Warehouse, name: str) -> None:
    stale_df = warehouse.read(DISCREPANCIES_TABLE).filter(
        f"table_name = '{name}' AND finding = 'left_over'"
    )
    delete_keys(
        warehouse,
        name,
        stale_df.withColumnRenamed("label", _label_column(name) or "label"),
        UPSERT_KEYS[name],
    )


def _label_column(name: str) -> str | None:
    return next(
        (column for column in UPSERT_KEYS[name] if column not in STATION_DAY_KEY), None
    )
