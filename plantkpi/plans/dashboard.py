"""Dashboard job: stage the booking and state feeds, upsert the KPI tables, then rebuild the station diagnosis."""

import logging
from collections.abc import Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkpi.operators import (
    audit,
    availability,
    bookings,
    diagnosis,
    downtime,
    intervals,
    losses,
    oee,
    overview,
    quality,
    states,
)
from plantkpi.operators.keys import STATION_DAY_KEY
from plantkpi.plans import repairs
from plantkpi.plans.capture import (
    SummaryChange,
    refresh_summary,
    replace_and_diff,
    roll_forward,
)
from plantkpi.plans.facts import (
    STATE_REPORTS_TABLE,
    mark_feed_files_archivable,
    stage_bookings,
    stage_state_reports,
    stage_states,
)
from plantkpi.plans.mart import RELIABILITY_TABLE
from plantkpi.plans.staging import write_staging_tables
from plantkpi.plans.steps import (
    read_catalog,
    build_replace_steps,
    run_concurrently,
    compute_control_totals,
)
from plantkpi.plant import Plant
from plantkpi.settings import RUN_TIME
from plantkpi.sources.scratch import materialize
from plantkpi.sources.sinks import upsert
from plantkpi.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DIAGNOSIS_TABLE = "failure_loss_diagnostic_kpi"
OEE_REVISIONS_TABLE = "oee_revisions"
STATION_RELIABILITY_TABLE = "station_reliability"

_COUNT_COLUMNS = list(bookings.MatchMode.EXACT.totals.values())
_DURATION_COLUMNS = ["events", "duration_us"]

UPSERT_KEYS = {
    "quality_kpi": STATION_DAY_KEY,
    "defect_rate_kpi": STATION_DAY_KEY,
    "scrap_by_day_kpi": STATION_DAY_KEY,
    "oee_kpi": STATION_DAY_KEY,
    "downtime_by_station_kpi": [*STATION_DAY_KEY, "downtime_type"],
    "pareto_losses_kpi": [*STATION_DAY_KEY, "loss_type"],
    "dashboard_overview": STATION_DAY_KEY,
}
CONTROL_COLUMNS = {
    "quality_kpi": "quality_pct",
    "defect_rate_kpi": "defect_rate_pct",
    "scrap_by_day_kpi": "scrap_rate_pct",
    "oee_kpi": "oee_pct",
    "downtime_by_station_kpi": "downtime_minutes",
    "pareto_losses_kpi": "cumulative_pct",
    "dashboard_overview": "mtbf_hours",
    DIAGNOSIS_TABLE: "action_rule",
}
RELIABILITY_CONTROL_COLUMNS = {
    "mtbf_kpi": "run_time_hours",
    "mttr_kpi": "repair_time_hours",
    "dashboard_overview": "mttr_hours",
    RELIABILITY_TABLE: "mtbf_hours",
}


def kpi_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    restage: bool = True,
    release_before: datetime | None = None,
) -> DataFrame:
    """Refresh the dashboard tables in one release and return row counts and control totals for the eight main tables.

    Both feeds are staged first; if ``restage`` is False, the existing staging tables are used as is. In both
    cases, the diagnosis reflects repairs made in the output directory. KPI rows are upserted, so days no longer
    in the landing directory remain on the dashboard. Only changed rows are stamped with ``run_time``, and only
    their day partitions are rewritten. MTBF, MTTR and the OEE control checks are also written.

    Subsequent runs are incremental: they read only newly landed files and the staged fact partitions affected by
    those files or by a repair. The diagnosis is derived from running totals per station. Daily OEE and the
    overview (one row per station and day) are read in full because MTBF is repeated on every day's row.

    Staged files older than ``release_before`` are recorded in ``released_files``. They can then be archived
    without removing their rows from the results.
    """
    plant = Plant(spark, input_dir)
    with Warehouse(spark, output_dir) as warehouse:
        steps = [partial(_refresh_daily_tables, plant, warehouse, run_time, restage)]
        days, reliability_changed = run_concurrently(
            spark, [*steps, partial(_refresh_reliability, plant, warehouse, run_time)]
        )
        days = None if reliability_changed else days
        overview_df = overview.dashboard_overview(
            warehouse.read("oee_kpi", days), warehouse.read(STATION_RELIABILITY_TABLE)
        )
        steps = [
            partial(
                _upsert_kpi,
                warehouse,
                "dashboard_overview",
                overview_df,
                run_time,
                days,
            )
        ]
        run_concurrently(
            spark,
            steps
            + build_replace_steps(
                warehouse, build_diagnosis_tables(plant, warehouse, run_time)
            ),
        )
        if release_before:
            mark_feed_files_archivable(warehouse, release_before)
    log.info(
        "OEE control checks: %s", warehouse.read("oee_control_checks").first().asDict()
    )
    return compute_control_totals(warehouse, CONTROL_COLUMNS)


def repaired_staging_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Stage the landed data, apply the five repairs, refresh the dashboard, and return the diagnosis.

    Each step is idempotent and publishes its own release. Existing or deleted catalog rows are not
    restaged, so an interrupted run never reverts an earlier repair.
    """
    with Warehouse(spark, output_dir) as warehouse:
        write_staging_tables(Plant(spark, input_dir), warehouse, keep_catalogs=True)
    job_args = (spark, input_dir, warehouse.root)
    repairs.normalize_machine_conditions(*job_args, run_time)
    repairs.repair_orphan_failure_types(*job_args)
    repairs.canonicalize_failure_types(*job_args, run_time)
    repairs.canonicalize_failure_groups(*job_args, run_time)
    repairs.remap_booking_failures(*job_args)
    kpi_refresh(*job_args, run_time, restage=False)
    return (
        Warehouse(spark, warehouse.root)
        .read(DIAGNOSIS_TABLE)
        .drop("diagnosis", "created_at")
    )


def reliability_kpi_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write the MTBF and MTTR tables, including their underlying hours and counts, and two downstream tables.

    The downstream tables are the dashboard overview and the reliability diagnosis. Returns row counts and
    control totals for all four.
    """
    plant = Plant(spark, input_dir)
    with Warehouse(spark, output_dir) as warehouse:
        reliability_df = materialize(plant.reliability)
        _write_reliability_tables(reliability_df, plant.stations, warehouse, run_time)
        overview_df = overview.dashboard_overview(plant.daily_oee, reliability_df)
        mixed_losses = losses.daily_mixed_losses(
            plant.state_history, plant.bookings_by_day
        )
        diagnosis_df = _with_created_at(
            diagnosis.reliability_diagnostic(reliability_df, mixed_losses), run_time
        )
        steps = [
            partial(_upsert_kpi, warehouse, "dashboard_overview", overview_df, run_time)
        ]
        run_concurrently(
            spark,
            steps + build_replace_steps(warehouse, {RELIABILITY_TABLE: diagnosis_df}),
        )
    return compute_control_totals(warehouse, RELIABILITY_CONTROL_COLUMNS)


def oee_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute and upsert daily OEE, preserving each day's initial value from before any late-arriving rows."""
    plant = Plant(spark, input_dir)
    return upsert_oee_revisions(
        plant.landed("bookings"),
        plant.landed("machine_condition_data"),
        plant.stations,
        output_dir,
    )


def upsert_oee_revisions(
    raw_bookings: DataFrame,
    raw_states: DataFrame,
    stations: DataFrame,
    output_dir: str | None,
) -> DataFrame:
    """Compute daily OEE from the input rows, upsert it into ``oee_revisions``, and return that table.

    ``first_run`` (the number of the run that inserted the row) and ``first_oee_pct`` are insert-only. Only the
    day partitions present in the input are read.
    """
    booking_totals = bookings.aggregate_bookings(
        bookings.counted_bookings(raw_bookings)
    )
    state_durations = states.with_day_and_duration(states.staged_states(raw_states))
    daily_oee = oee.oee_daily(
        oee.station_days(booking_totals, state_durations), stations
    ).drop("quality_missing")
    with Warehouse(stations.sparkSession, output_dir) as warehouse:
        run_number = warehouse.progress[OEE_REVISIONS_TABLE] = (
            warehouse.progress.get(OEE_REVISIONS_TABLE, 0) + 1
        )
        insert_only_columns = {
            "first_run": F.lit(run_number),
            "first_oee_pct": F.col("oee_pct"),
        }
        upsert(
            warehouse,
            OEE_REVISIONS_TABLE,
            daily_oee.withColumns(insert_only_columns),
            STATION_DAY_KEY,
            list(insert_only_columns),
        )
    return warehouse.read(OEE_REVISIONS_TABLE)


def build_daily_kpis(
    booking_totals: DataFrame, label_totals: DataFrame, stations: DataFrame
) -> dict[str, DataFrame]:
    """Build the six KPI tables that can be computed independently for each day, keyed by table name."""
    daily_quality = quality.quality_kpi_daily(booking_totals, stations)
    return {
        "oee_kpi": oee.oee_daily(
            oee.station_days(booking_totals, label_totals), stations
        ),
        "pareto_losses_kpi": losses.pareto_daily_states(label_totals, stations),
        "downtime_by_station_kpi": downtime.downtime_by_label(label_totals, stations),
        "quality_kpi": quality.quality_kpi(daily_quality),
        "defect_rate_kpi": quality.defect_rate_kpi(daily_quality),
        "scrap_by_day_kpi": quality.scrap_kpi(daily_quality),
    }


def build_diagnosis_tables(
    plant: Plant, warehouse: Warehouse, run_time: datetime
) -> dict[str, DataFrame]:
    """Build the diagnosis and OEE control check tables from the stored daily OEE and per-station totals."""
    stored_oee, *station_totals = map(
        warehouse.read, ("oee_kpi", "station_failure_totals", "station_label_totals")
    )
    failure_types, failure_groups = (
        read_catalog(warehouse, plant, name)
        for name in ("failure_types", "failure_groups")
    )
    diagnosis_df = diagnosis.diagnose_stations(
        stored_oee, *station_totals, failure_types, failure_groups
    )
    recommendations_df = diagnosis.recommend_actions(
        diagnosis.regrade_criticality(diagnosis_df)
    )
    return {
        DIAGNOSIS_TABLE: _with_created_at(recommendations_df, run_time),
        "oee_control_checks": audit.oee_control_checks(stored_oee),
    }


def _refresh_daily_tables(
    plant: Plant, warehouse: Warehouse, run_time: datetime, restage: bool
) -> set[date] | None:
    """Refresh the daily KPI tables and per-station totals. Return the affected days, or None for a full refresh."""
    stations = plant.stations if restage else read_catalog(warehouse, plant, "stations")
    steps = [
        partial(refresh_fn, plant, warehouse, restage)
        for refresh_fn in (_refresh_booking_totals, _refresh_label_totals)
    ]
    booking_change, label_change, stations_renamed = run_concurrently(
        plant.spark, [*steps, partial(_has_renamed_stations, warehouse, stations)]
    )
    days = None if stations_renamed else booking_change.days | label_change.days
    log.info("Days to refresh: %s", "all" if days is None else len(days))
    steps = [
        partial(_upsert_daily_kpis, warehouse, days, stations, run_time),
        partial(
            roll_forward,
            warehouse,
            "station_failure_totals",
            booking_change,
            ["station_id", "failed_id"],
            _COUNT_COLUMNS,
        ),
        partial(
            roll_forward,
            warehouse,
            "station_label_totals",
            label_change,
            ["station_id", "condition_type"],
            _DURATION_COLUMNS,
        ),
    ]
    run_concurrently(plant.spark, steps)
    return days


def _refresh_booking_totals(
    plant: Plant, warehouse: Warehouse, restage: bool
) -> SummaryChange:
    def aggregate_daily(staged_df: DataFrame) -> DataFrame:
        grain = [*STATION_DAY_KEY, "failed_id"]
        return bookings.aggregate_bookings(staged_df, grain).select(
            *grain, *_COUNT_COLUMNS
        )

    if restage:
        stage_bookings(plant, warehouse)
    return refresh_summary(
        warehouse, "daily_booking_totals", "bookings", aggregate_daily
    )


def _refresh_label_totals(
    plant: Plant, warehouse: Warehouse, restage: bool
) -> SummaryChange:
    if restage:
        stage_states(plant, warehouse)
    return refresh_summary(
        warehouse, "daily_label_totals", "machine_condition_data", states.label_totals
    )


def _refresh_reliability(
    plant: Plant, warehouse: Warehouse, run_time: datetime
) -> bool:
    """Refresh each station's MTBF and MTTR from the landed states and return whether any value changed."""
    steps = [
        partial(
            _has_changed,
            warehouse,
            "known_conditions",
            plant.landed("machine_conditions").select("id"),
        ),
        partial(stage_state_reports, plant, warehouse),
    ]
    conditions_changed, _ = run_concurrently(plant.spark, steps)
    codes = [availability.RUN_CODE, availability.FAILURE_CODE]
    aggregate_daily = partial(
        intervals.history_by_day,
        conditions=warehouse.read("known_conditions"),
        codes=codes,
    )
    refresh_summary(
        warehouse,
        "daily_history_totals",
        STATE_REPORTS_TABLE,
        aggregate_daily,
        rebuild=conditions_changed,
    )
    reliability_df = availability.mtbf_mttr(
        intervals.merge_daily_history(warehouse.read("daily_history_totals")),
        *codes,
        "intervals",
    )
    reliability_changed = _has_changed(
        warehouse,
        STATION_RELIABILITY_TABLE,
        reliability_df.join(plant.stations, F.expr("station_id = id"), "left_semi"),
    )
    _write_reliability_tables(
        warehouse.read(STATION_RELIABILITY_TABLE), plant.stations, warehouse, run_time
    )
    return reliability_changed


def _has_changed(warehouse: Warehouse, name: str, rows: DataFrame) -> bool:
    changes = replace_and_diff(warehouse, name, rows)
    return changes is None or not changes.isEmpty()


def _has_renamed_stations(warehouse: Warehouse, stations: DataFrame) -> bool:
    """Return whether a dashboard station may have been renamed since the last refresh, which affects all its days."""
    changes = replace_and_diff(
        warehouse, "station_names", stations.selectExpr("id AS station_id", "name")
    )
    return (
        changes is None
        or not changes.join(
            warehouse.read(DIAGNOSIS_TABLE), "station_id", "left_semi"
        ).isEmpty()
    )


def _write_reliability_tables(
    reliability_df: DataFrame,
    stations: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
) -> None:
    tables = {
        "mtbf_kpi": availability.mtbf_kpi(reliability_df, stations),
        "mttr_kpi": availability.mttr_kpi(reliability_df),
    }
    for name, df in tables.items():
        warehouse.replace(name, _with_created_at(df, run_time))


def _upsert_daily_kpis(
    warehouse: Warehouse,
    days: Collection[date] | None,
    stations: DataFrame,
    run_time: datetime,
) -> None:
    """Upsert the tables from ``build_daily_kpis`` for the given days, or for all days if ``days`` is None."""
    if days is not None and not days:
        return
    booking_totals, label_totals = (
        warehouse.read(f"daily_{kind}_totals", days) for kind in ("booking", "label")
    )
    tables = build_daily_kpis(booking_totals, label_totals, stations)
    steps = [
        partial(_upsert_kpi, warehouse, name, df, run_time, days)
        for name, df in tables.items()
    ]
    run_concurrently(warehouse.spark, steps)


def _upsert_kpi(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    run_time: datetime,
    days: Collection[date] | None = None,
) -> None:
    partitions = warehouse.day_releases(name) if days is None else days
    upsert(
        warehouse,
        name,
        _with_created_at(rows, run_time),
        UPSERT_KEYS[name],
        stamp="created_at",
        within=partitions,
    )


def _with_created_at(rows: DataFrame, run_time: datetime) -> DataFrame:
    return rows.withColumn("created_at", F.lit(run_time))
