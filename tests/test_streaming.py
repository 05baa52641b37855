"""Tests that streaming jobs converge to the batch result regardless of batch size, arrival order or restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

from plantkpi.definitions import load_sql_definitions
from plantkpi.registry import get_job_functions
from plantkpi.sources.warehouse import Warehouse
from plantkpi.streaming import oee_refresh, scrap_alerts, state_intervals
from plantkpi.streaming.runner import TriggerConfig
from tests.building import (
    at,
    booking,
    condition_rows,
    reading,
    state,
    station,
    values,
    write_file,
)
from tests.comparing import assert_same_rows, run_sql

STREAMS = {
    name: job for name, job in get_job_functions().items() if name.startswith("stream_")
}
FEEDS = ("bookings", "machine_condition_data", "quality_data")


def split_into_batches(rows: list[dict]) -> list[list[dict]]:
    """Shuffle the rows and split them into unevenly sized batches, including an empty one."""
    shuffled = Random(0).sample(rows, len(rows))
    third = len(rows) // 3
    return [
        shuffled[:third],
        shuffled[third : 2 * third],
        shuffled[2 * third : -6],
        [],
        shuffled[-6:],
    ]


def test_station_day_is_deleted_when_its_only_booking_is_superseded(
    spark, land, output_dir
):
    landing_dir = land(bookings=[booking(1, created_at=at(12))])
    assert values(
        oee_refresh.stream_oee_refresh(spark, landing_dir, output_dir),
        "station_id",
        "oee_pct",
    ) == [(1, 100.0)]
    write_file(
        landing_dir,
        "bookings",
        [
            booking(
                1, "fail", station_id=2, date_of_booking=at(days=-9), created_at=at(9)
            )
        ],
    )
    assert values(
        oee_refresh.stream_oee_refresh(spark, landing_dir, output_dir),
        "station_id",
        "oee_pct",
    ) == [(2, 0.0)]


def test_late_state_shortens_preceding_open_interval_without_rewriting_other_partitions(
    spark, land, output_dir
):
    def run_stream() -> list[tuple]:
        history_df = state_intervals.stream_close_state_intervals(
            spark, landing_dir, output_dir
        )
        return values(history_df, "source_event_id", "end_time")

    def list_last_day_files() -> list[str]:
        return (
            Warehouse(spark, output_dir)
            .read(state_intervals.HISTORY_TABLE, [at(days=20).date()])
            .inputFiles()
        )

    landing_dir = land(
        machine_condition_data=[state(1, at(), None)],
        stations=[station(1)],
        machine_conditions=condition_rows(),
    )
    assert run_stream() == [(1, at())]
    write_file(landing_dir, "machine_condition_data", [state(2, at(days=20), None)])
    assert run_stream() == [(1, at(days=20)), (2, at(days=20))]

    files_before = list_last_day_files()
    write_file(landing_dir, "machine_condition_data", [state(3, at(days=7), None)])
    assert run_stream() == [(1, at(days=7)), (2, at(days=20)), (3, at(days=20))]
    assert list_last_day_files() == files_before


def test_late_reading_updates_subsequent_predictions(spark, land, output_dir):
    def run_and_get_predictions() -> list[float]:
        alerts_df = scrap_alerts.stream_scrap_alerts(spark, landing_dir, output_dir)
        return [
            rate
            for _, rate in values(
                alerts_df, "production_day", "predicted_scrap_rate_j1"
            )
        ]

    landing_dir = land(
        quality_data=[reading(day, 100, 3, day=day) for day in (5, 10, 15)]
    )
    assert run_and_get_predictions() == [3.0, 3.0, 3.0]
    write_file(landing_dir, "quality_data", [reading(1, 100, 9, day=1)])
    assert run_and_get_predictions() == [9.0, 6.0, 5.0, 3.0]


def test_new_file_with_old_modification_time_is_ingested(spark, land, output_dir):
    landing_dir = land(quality_data=[reading(1, 100)])
    scrap_alerts.stream_scrap_alerts(spark, landing_dir, output_dir)
    os.utime(write_file(landing_dir, "quality_data", [reading(2, 50)]), (0, 0))
    assert values(
        scrap_alerts.stream_scrap_alerts(spark, landing_dir, output_dir),
        "total_production",
    ) == [(150,)]


def test_stream_raises_when_resuming_without_checkpoint(spark, land, output_dir):
    with Warehouse(spark, output_dir) as warehouse:
        warehouse.progress[scrap_alerts.ALERTS_TABLE] = 7
    with pytest.raises(FileNotFoundError, match="Restore it"):
        scrap_alerts.stream_scrap_alerts(spark, land(), output_dir)


def test_polling_stream_ingests_new_files_until_stopped(spark, land, output_dir):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while (
            Warehouse(spark, output_dir).progress.get(scrap_alerts.ALERTS_TABLE)
            != batch_id
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    landing_dir = land(quality_data=[reading(1, 100)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            scrap_alerts.stream_scrap_alerts,
            spark,
            landing_dir,
            output_dir,
            TriggerConfig(poll_seconds=1),
        )
        try:
            wait_for_batch(0)
            write_file(landing_dir, "quality_data", [reading(2, 50)])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert values(future.result(), "total_production") == [(150,)]


def test_out_of_order_state_batches_match_reference_sql(spark, land, output_dir):
    rng = Random(3)

    def make_random_state(id: int) -> dict:
        start = at(rng.choice([0, 23.5]), days=rng.randrange(12))
        seconds = rng.choice([None, None, 60])
        return state(
            id,
            start,
            seconds,
            station_id=rng.choice([1, 2]),
            condition_id=rng.choice([10, 17]),
        )

    rows = [make_random_state(id) for id in range(18)]
    rows = rng.sample(rows + rows[:3], 21)
    landing_dir = land(
        stations=[station(1), station(2)], machine_conditions=condition_rows()
    )
    for offset in range(0, len(rows), 3):
        write_file(landing_dir, "machine_condition_data", rows[offset : offset + 3])
        history_df = state_intervals.stream_close_state_intervals(
            spark, landing_dir, output_dir
        )
        assert_same_rows(
            history_df,
            run_sql(load_sql_definitions()["load_state_intervals"], landing_dir),
        )
