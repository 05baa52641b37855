"""Tests that an incremental dashboard refresh skips unchanged data and matches a full refresh."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pytest

from plantkpi.operators import diagnosis
from plantkpi.plans import dashboard, facts, loads, repairs
from plantkpi.sources.warehouse import Warehouse
from tests.building import (
    at,
    booking,
    condition_rows,
    corrupt_files,
    state,
    station,
    values,
    write_file,
    write_landing,
)
from tests.comparing import assert_same_rows
from tests.messy_plant import generate_messy_tables

FEEDS = ("bookings", "machine_condition_data")
OVERWRITTEN_TABLES = [
    *FEEDS,
    dashboard.DIAGNOSIS_TABLE,
    "mtbf_kpi",
    "mttr_kpi",
    "station_failure_totals",
    "station_label_totals",
]


def assert_matches_full_refresh(
    spark, landing_dir: str, output_dir: str, tables: Iterable[str]
) -> None:
    full_refresh_dir = Warehouse(spark).root
    dashboard.kpi_refresh(spark, landing_dir, full_refresh_dir)
    for name in tables:
        assert_same_rows(
            *(
                Warehouse(spark, root).read(name)
                for root in (output_dir, full_refresh_dir)
            )
        )


def make_three_day_tables(**overrides) -> dict:
    return {
        "bookings": [booking(day, date_of_booking=at(8, day)) for day in range(3)],
        "machine_condition_data": [state(day, at(8, day), 3600) for day in range(3)],
        "stations": [station(1)],
        "machine_conditions": condition_rows(),
    } | overrides


def test_interrupted_incremental_refresh_of_messy_data_matches_full_refresh(
    spark, land, output_dir, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    tables = generate_messy_tables(seed=4)
    feeds = {
        feed: sorted(tables[feed], key=lambda row: row["created_at"]) for feed in FEEDS
    }
    landing_dir = land(
        **tables | {feed: rows[: len(rows) // 2] for feed, rows in feeds.items()}
    )
    dashboard.kpi_refresh(spark, landing_dir, output_dir)
    for feed, rows in feeds.items():
        write_file(landing_dir, feed, rows[len(rows) // 2 :])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(diagnosis, "diagnose_stations", raise_interrupted)
        dashboard.kpi_refresh(spark, landing_dir, output_dir)

    for feed, rows in feeds.items():
        write_file(landing_dir, feed, Random(0).sample(rows, 20))
    dashboard.kpi_refresh(spark, landing_dir, output_dir)
    assert_matches_full_refresh(
        spark,
        landing_dir,
        output_dir,
        [*OVERWRITTEN_TABLES, *dashboard.UPSERT_KEYS, "oee_control_checks"],
    )


def test_refresh_skips_processed_files_and_unaffected_partitions(
    spark, tmp_path, output_dir
):
    (tmp_path / "landing 100%").mkdir()
    open_state = state(9, at(20, 1), None)
    landing_dir = write_landing(tmp_path / "landing 100%", make_three_day_tables())
    write_file(landing_dir, "machine_condition_data", [open_state])
    dashboard.kpi_refresh(spark, landing_dir, output_dir)

    corrupt_files(
        file
        for feed in FEEDS
        for file in Path(landing_dir, f"{feed}.parquet").iterdir()
    )
    full_scan_tables = ("oee_kpi", "dashboard_overview", "daily_history_totals")
    earlier_day_files = (
        file
        for day in (0, 1)
        for file in Path(output_dir).glob(f"*/*/*={at(days=day).date()}/*.parquet")
    )
    corrupt_files(
        file for file in earlier_day_files if file.parts[-4] not in full_scan_tables
    )
    new_file = write_file(
        landing_dir, "bookings", [booking(9, "scrap", date_of_booking=at(9, 2))]
    )
    new_file.rename(new_file.with_name("part [1]{a,b}.parquet"))
    write_file(
        landing_dir,
        "machine_condition_data",
        [state(10, at(2, 2), 1800, "Breakdown", condition_id=10)],
    )
    dashboard.kpi_refresh(spark, landing_dir, output_dir)

    warehouse = Warehouse(spark, output_dir)
    assert values(warehouse.read("oee_kpi"), "quality_pct") == [
        (50.0,),
        (100.0,),
        (100.0,),
    ]
    assert (
        values(warehouse.read("dashboard_overview"), "mtbf_hours", "mttr_hours")
        == [(3 + 6.0, 0.5)] * 3
    )
    assert values(
        warehouse.read(dashboard.DIAGNOSIS_TABLE), "top_loss_type", "top_loss_hours"
    ) == [("Breakdown", 0.5)]


def test_refresh_keeps_earliest_version_across_day_partitions(spark, land, output_dir):
    landing_dir = land(
        **make_three_day_tables(
            machine_condition_data=[
                state(1, at(8), 60, "Setup"),
                state(2, at(8, 1), 60),
            ]
        )
    )
    dashboard.kpi_refresh(spark, landing_dir, output_dir)
    for id, created_at in ((1, at(1)), (2, at(days=9))):
        write_file(
            landing_dir,
            "bookings",
            [booking(id, "fail", date_of_booking=at(8, 5), created_at=created_at)],
        )
        write_file(
            landing_dir,
            "machine_condition_data",
            [state(id, at(8, 5), 30, "Waiting", created_at=created_at)],
        )
    dashboard.kpi_refresh(spark, landing_dir, output_dir)
    staged_df = Warehouse(spark, output_dir).read("bookings")
    assert values(staged_df, "id", "state") == [(0, "pass"), (1, "fail"), (2, "pass")]
    assert_matches_full_refresh(
        spark, landing_dir, output_dir, [*OVERWRITTEN_TABLES, "oee_kpi"]
    )


def test_new_master_data_and_retracted_file_propagate_to_all_days(
    spark, land, output_dir
):
    states = [
        state(1, at(8), None),
        state(2, at(9), 60, condition_id=99),
        state(3, at(8, 2), 60, condition_id=10),
    ]
    landing_dir = land(
        **make_three_day_tables(stations=[], machine_condition_data=states)
    )
    retracted_file = write_file(landing_dir, "bookings", [booking(7, "fail")])
    dashboard.kpi_refresh(spark, landing_dir, output_dir)

    retracted_file.write_bytes(b"")
    write_file(landing_dir, "stations", [station(1)])
    write_file(landing_dir, "machine_conditions", [condition_rows()[0] | {"id": 99}])
    dashboard.kpi_refresh(spark, landing_dir, output_dir)
    overview_df = Warehouse(spark, output_dir).read("dashboard_overview")
    assert (
        values(overview_df, "station_name", "quality_pct", "mtbf_hours")
        == [("Press 1", 100.0, 1.0)] * 3
    )


def test_refresh_picks_up_staged_fact_changes_from_other_jobs(spark, land, output_dir):
    landing_dir = land(
        **make_three_day_tables(bookings=[booking(1, "fail", failed_id=31)])
    )
    dashboard.kpi_refresh(spark, landing_dir, output_dir)
    write_file(landing_dir, "machine_condition_data", [state(9, at(8, 4), 60, "Setup")])
    repairs.remap_booking_failures(spark, landing_dir, output_dir)
    loads.stage_machine_states(spark, landing_dir, output_dir)

    for restage in (False, True):
        dashboard.kpi_refresh(spark, landing_dir, output_dir, restage=restage)
        warehouse = Warehouse(spark, output_dir)
        assert values(
            warehouse.read("station_failure_totals"), "failed_id", "total_bookings"
        ) == [(52, 1)]
        assert values(
            warehouse.read("station_label_totals"), "condition_type", "events"
        ) == [("Running", 3), ("Setup", 1)]
        assert warehouse.read(facts.STATE_REPORTS_TABLE).count() == 4


def test_single_day_batch_reads_and_writes_only_its_oee_revisions_partition(
    spark, land, output_dir
):
    def list_revision_files() -> set[str]:
        return set(
            Warehouse(spark, output_dir)
            .read(dashboard.OEE_REVISIONS_TABLE)
            .inputFiles()
        )

    dashboard.oee_refresh(spark, land(**make_three_day_tables()), output_dir)
    files_before = list_revision_files()
    corrupt_files(
        file
        for day in (0, 2)
        for file in Path(output_dir).glob(f"*/*/*={at(days=day).date()}/*.parquet")
    )
    late_batch_dir = land(bookings=[booking(1, "fail", date_of_booking=at(8, 1))])
    revised_df = dashboard.oee_refresh(spark, late_batch_dir, output_dir).filter(
        f"production_day = '{at(days=1).date()}'"
    )
    assert values(revised_df, "oee_pct", "first_run", "first_oee_pct") == [
        (0.0, 1, 0.83)
    ]
    assert (
        len(list_revision_files()) == 3
        and len(list_revision_files() - files_before) == 1
    )

    files_before = list_revision_files()
    dashboard.oee_refresh(spark, late_batch_dir, output_dir)
    assert list_revision_files() == files_before
