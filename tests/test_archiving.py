"""Tests for archiving released landing files: their rows are retained, and rebuilds fail while they are missing."""

import os
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from plantkpi.plans import dashboard, facts, loads
from plantkpi.plans.capture import RELEASED_TABLE, ArchivedFilesError
from plantkpi.plans.reconciliation import kpi_reconciliation
from plantkpi.plant import Plant
from plantkpi.sources.warehouse import Warehouse
from tests.building import at, booking, state, values, write_file
from tests.test_refresh import make_three_day_tables

LONG_AGO, CUTOFF = at(days=3), at(days=4)


def backdate(file: Path, modified_at: datetime = LONG_AGO) -> Path:
    os.utime(file, (modified_at.timestamp(),) * 2)
    return file


@pytest.fixture
def folder(land) -> str:
    """Landing folder of backdated files covering three days, each with one booking and one hour of run time."""
    folder = land(**make_three_day_tables())
    for file in Path(folder).glob("*/*"):
        backdate(file)
    return folder


def get_released_files(spark, output_dir: str) -> list[Path]:
    return [
        Path(urlparse(path).path)
        for (path,) in values(Warehouse(spark, output_dir).read(RELEASED_TABLE), "path")
    ]


def archive_released_files(
    spark, output_dir: str, archive_dir: Path
) -> dict[Path, Path]:
    return {
        file: file.rename(archive_dir / f"{file.parent.stem}-{file.name}")
        for file in get_released_files(spark, output_dir)
    }


def stage_and_release(spark, landing_dir: str, output_dir: str, *stages) -> Warehouse:
    with Warehouse(spark, output_dir) as warehouse:
        for stage in stages:
            stage(Plant(spark, landing_dir), warehouse)
        facts.mark_feed_files_archivable(warehouse, CUTOFF)
    return warehouse


def test_archived_rows_are_retained_when_new_files_reuse_file_names(
    spark, folder, output_dir, tmp_path
):
    dashboard.kpi_refresh(spark, folder, output_dir, release_before=CUTOFF)
    archived = archive_released_files(spark, output_dir, tmp_path)
    later_version = booking(0, "fail", created_at=at(days=9))
    assert list(archived) == [
        write_file(
            folder,
            "bookings",
            [later_version, booking(9, "scrap", date_of_booking=at(9, 2))],
        ),
        write_file(
            folder,
            "machine_condition_data",
            [state(9, at(9, 2), 1800, "Breakdown", condition_id=10)],
        ),
    ]
    dashboard.kpi_refresh(spark, folder, output_dir)
    overview_df = Warehouse(spark, output_dir).read("dashboard_overview")
    assert values(overview_df, "quality_pct", "mtbf_hours", "mttr_hours") == [
        (pct, 3.0, 0.5) for pct in (50, 100, 100)
    ]

    with pytest.raises(ArchivedFilesError, match="Reconciling all days"):
        kpi_reconciliation(spark, folder, output_dir, drop_left_over=True)
    with pytest.raises(ArchivedFilesError, match="Replacing the staged states"):
        loads.stage_machine_states(spark, folder, output_dir)


def test_retracting_a_file_fails_until_archived_files_are_restored(
    spark, folder, output_dir, tmp_path
):
    recent_file = write_file(folder, "bookings", [booking(7)])
    stage_and_release(spark, folder, output_dir, facts.stage_bookings)
    ((original_path, archived_path),) = archive_released_files(
        spark, output_dir, tmp_path
    ).items()
    recent_file.write_bytes(b"")
    with pytest.raises(ArchivedFilesError, match=original_path.name):
        stage_and_release(spark, folder, output_dir, facts.stage_bookings)
    assert values(Warehouse(spark, output_dir).read("bookings"), "id") == [
        (0,),
        (1,),
        (2,),
        (7,),
    ]

    archived_path.rename(original_path)
    warehouse = stage_and_release(spark, folder, output_dir, facts.stage_bookings)
    assert values(warehouse.read("bookings"), "id") == [(0,), (1,), (2,)]
    assert get_released_files(spark, output_dir) == [original_path]


def test_file_is_released_only_after_all_feed_tables_ingest_it(
    spark, folder, output_dir
):
    assert RELEASED_TABLE not in stage_and_release(
        spark, folder, output_dir, facts.stage_states
    )
    second_file = backdate(
        write_file(folder, "machine_condition_data", [state(9, at(9), 60)])
    )
    first_file = second_file.with_name("part-0000.parquet")
    stage_and_release(spark, folder, output_dir, facts.stage_state_reports)
    assert get_released_files(spark, output_dir) == [first_file]
    stage_and_release(spark, folder, output_dir, facts.stage_states)
    assert get_released_files(spark, output_dir) == [first_file, second_file]
