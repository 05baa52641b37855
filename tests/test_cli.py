"""Tests for the CLI and SQL views."""

import pytest

from plantkpi.cli import main
from plantkpi.registry import register_views
from plantkpi.sources.warehouse import Warehouse
from tests.building import at, booking, condition_rows, values


def test_report_is_printed_and_saved_under_its_name(spark, land, output_dir, capsys):
    main(
        [
            "scrap_by_day",
            "--input",
            land(bookings=[booking(1, "SCRAP")]),
            "--output",
            output_dir,
        ]
    )
    assert "scrap_rate_pct" in capsys.readouterr().out
    assert values(
        Warehouse(spark, output_dir).read("scrap_by_day"), "scrap_rate_pct"
    ) == [(100.0,)]


def test_job_parses_run_time_as_utc(spark, land, output_dir):
    path_args = [
        "--input",
        land(machine_conditions=condition_rows()),
        "--output",
        output_dir,
    ]
    main(["normalize_machine_conditions", *path_args, "--run-time", "2025-01-06T05:00"])
    assert set(
        values(Warehouse(spark, output_dir).read("machine_conditions"), "updated_at")
    ) == {(at(5),)}


def test_merged_option_parses_failure_id_pairs(spark, land, output_dir):
    landing_dir = land(bookings=[booking(id, failed_id=id) for id in (1, 2, 31)])
    main(
        [
            "remap_booking_failures",
            "--input",
            landing_dir,
            "--output",
            output_dir,
            "--merged",
            "1=8,2=9",
        ]
    )
    assert values(Warehouse(spark, output_dir).read("load_bookings"), "failed_id") == [
        (8,),
        (9,),
        (31,),
    ]


def test_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        main(["kpi_refresh", "--input", "landing"])
    assert "--output" in capsys.readouterr().err


def test_reports_can_be_queried_in_sql(spark, land):
    register_views(
        spark,
        land(bookings=[booking(1), booking(2, "fail")]),
        ["oee_daily", "yield_by_day"],
    )
    joined_df = spark.sql(
        "SELECT oee_pct, volume_flag FROM oee_daily JOIN yield_by_day USING (production_day, station_id)"
    )
    assert values(joined_df) == [(50.0, "LOW_VOLUME")]
