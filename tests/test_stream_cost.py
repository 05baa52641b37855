"""Tests that the I/O cost of a small micro-batch does not grow with the stored days, stations or prior batches."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plantkpi.sources.warehouse import MAX_FOLDERS, Warehouse
from plantkpi.streaming.live_table import IDS_PER_SHARD, STATIONS_PER_SHARD, LiveTable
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
from tests.test_streaming import STREAMS


def generate_feeds(
    stations: list[int], days: range, first_id: int
) -> dict[str, list[dict]]:
    """Generate one row per feed, station and day, with IDs spaced a shard apart to simulate a high-volume plant."""
    station_days = list(enumerate((id, day) for id in stations for day in days))
    ids = [first_id + i * IDS_PER_SHARD for i, _ in station_days]
    setup_states = [
        state(ids[i], at(8 + first_id, day), 60, "Setup", station_id=id)
        for i, (id, day) in station_days
    ]
    return {
        "bookings": [
            booking(ids[i], station_id=id, date_of_booking=at(8, day))
            for i, (id, day) in station_days
        ],
        "machine_condition_data": setup_states,
        "quality_data": [
            reading(ids[i], 100, first_id, day=day, station_id=id)
            for i, (id, day) in station_days
        ],
    }


@pytest.mark.parametrize("name", STREAMS)
def test_files_read_and_rows_written_are_independent_of_table_size(
    spark, land, tmp_path, monkeypatch, name
):
    def measure_batch_io(n_stations: int, n_days: int) -> tuple[int, int]:
        ids = [1 + i * STATIONS_PER_SHARD for i in range(n_stations)]
        output_path = tmp_path / str(n_days)
        stations = [station(id, on_lines=[{"line_id": id}]) for id in ids]
        landing_dir = land(
            stations=stations,
            machine_conditions=condition_rows(),
            **generate_feeds(ids, range(0, -n_days, -1), 0)
        )
        STREAMS[name](spark, landing_dir, str(output_path))
        for feed, rows in generate_feeds([1], range(1), 1).items():
            write_file(landing_dir, feed, rows)

        existing_files = set(Path(output_path).rglob("*.parquet"))
        files_read = set()
        original_read = Warehouse.read

        def spy_read(warehouse: Warehouse, *args):
            df = original_read(warehouse, *args)
            is_inside_batch = list(warehouse.progress.values()) == [0]
            files_read.update(df.inputFiles() * is_inside_batch)
            return df

        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, "read", spy_read)
            STREAMS[name](spark, landing_dir, str(output_path))
        files_written = set(Path(output_path).rglob("*.parquet")) - existing_files
        return len(files_read), sum(
            pq.read_metadata(file).num_rows for file in files_written
        )

    baseline = measure_batch_io(n_stations=1, n_days=3)
    assert measure_batch_io(n_stations=4, n_days=9) == baseline and all(baseline)


def test_repeated_appends_compact_only_the_affected_shard(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    table = LiveTable("numbers", "id div 100", by_day=False)
    table.append(warehouse, spark.range(500, 501))
    other_shard_files = warehouse.read("numbers").inputFiles()
    for id in range(MAX_FOLDERS + 2):
        table.append(warehouse, spark.range(id, id + 1))
    compacted_df = table.near(warehouse, spark.range(1))
    assert (
        values(compacted_df) == [(id,) for id in range(MAX_FOLDERS + 2)]
        and len(compacted_df.inputFiles()) == 2
    )
    assert (
        table.near(warehouse, spark.range(500, 501)).inputFiles() == other_shard_files
    )
