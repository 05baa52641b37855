"""Tests for stop episodes: hand-computed cases, a naive sweep-line reference, and streaming with late data."""

from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from plantkpi.reports.dashboard import stop_episodes
from plantkpi.settings import SLOT_SECONDS_CONF
from plantkpi.sources.warehouse import Warehouse
from plantkpi.streaming.runner import TriggerConfig
from plantkpi.streaming.stop_episodes import EPISODES, STOPS, stream_stop_episodes
from tests.building import at, configured, corrupt_files, state, values, write_file
from tests.comparing import assert_same_rows


def stop(
    id: int, start: float, seconds: float, label: str | None = "Setup", **overrides
) -> dict:
    return state(
        id, at(seconds=start), seconds, label, **{"created_at": at()} | overrides
    )


def test_episode_boundary_conditions(spark, land):
    rows = [
        stop(2, 0, 100, "Waiting", created_at=at(seconds=3700)),
        stop(1, 0, 10, "running", created_at=at(seconds=3610.000001)),
        stop(3, 50, 100.5),
        stop(4, 450.5, 10),
        stop(5, 760.500001, 10),
        *(stop(id, 600, 10, label) for id, label in ((6, "Running"), (7, None))),
        *(stop(id, 600, seconds) for id, seconds in ((8, 0), (9, -5))),
    ]
    assert values(stop_episodes(spark, land(machine_condition_data=rows))) == [
        (1, at(), at(seconds=460.5), 4, 1, 160.5, "running"),
        (1, at(seconds=760.500001), at(seconds=770.500001), 1, 0, 10.0, "Setup"),
    ]


def test_overlapping_stops_across_time_slots_match_naive_sweep(spark, land):
    rng = Random(1)
    stops = sorted(
        (rng.randrange(90_000), id, rng.choice([1, 30, 30, 200, 1500]))
        for id in range(200)
    )
    episodes = []
    for start, _, seconds in stops:
        if not episodes or start > max(episodes[-1][0]) + 1 + 300:
            episodes.append((set(), []))
        episodes[-1][0].update(range(start, start + seconds))
        episodes[-1][1].append(start)
    expected = [
        (
            at(seconds=min(covered)),
            at(seconds=max(covered) + 1),
            len(starts),
            len(covered),
        )
        for covered, starts in episodes
    ]

    landing_dir = land(
        machine_condition_data=[
            stop(id, start, seconds) for start, id, seconds in stops
        ]
    )
    with configured(spark, {SLOT_SECONDS_CONF: "120"}):
        actual = values(
            stop_episodes(spark, landing_dir),
            "episode_start",
            "episode_end",
            "stop_count",
            "stopped_seconds",
        )
    assert actual == expected


def test_late_rows_merge_and_split_episodes(spark, land, output_dir):
    def ingest_and_get_episodes(*rows: dict) -> list[tuple]:
        write_file(landing_dir, "machine_condition_data", rows)
        return values(
            stream_stop_episodes(spark, landing_dir, output_dir),
            "episode_start",
            "episode_end",
        )

    day = timedelta(days=1).total_seconds()
    landing_dir = land()
    long = (at(), at(days=3))
    short = (at(days=3, seconds=500), at(days=3, seconds=560))
    assert ingest_and_get_episodes(stop(1, 0, 3 * day), stop(2, 3 * day + 500, 60)) == [
        long,
        short,
    ]
    assert ingest_and_get_episodes(
        stop(3, 3 * day + 200, 10, created_at=at(days=30))
    ) == [(long[0], short[1])]
    assert ingest_and_get_episodes(
        stop(3, 0, 10, "Running", station_id=2, created_at=at(days=20))
    ) == [long, short]


def test_micro_batch_prunes_earlier_days_and_other_station_shards(
    spark, land, output_dir
):
    landing_dir = land(
        machine_condition_data=[
            stop(1, -900_000, 60),
            stop(2, 1000, 60, station_id=5000),
            stop(3, 1000, 60),
        ]
    )
    stream_stop_episodes(spark, landing_dir, output_dir)
    corrupt_files(Path(output_dir).glob("live_*/*/*=2024-12-26/*/*.parquet"))
    corrupt_files(Path(output_dir).glob("live_*/*/*/shard=4/*.parquet"))
    write_file(landing_dir, "machine_condition_data", [stop(4, 1100, 60)])
    stream_stop_episodes(spark, landing_dir, output_dir)
    updated_df = Warehouse(spark, output_dir).read(
        EPISODES.name, [f"production_day={at().date()}/shard=0"]
    )
    assert values(updated_df, "stop_count", "stopped_seconds") == [(2, 120.0)]


def test_stream_with_out_of_order_versions_matches_batch_report(
    spark, land, output_dir
):
    rng, landing_dir = Random(2), land()
    versions = [
        stop(
            id,
            rng.randrange(-9000, 9000),
            rng.choice([20, 400]),
            rng.choice(["Setup", "Jam", "Running"]),
        )
        | {"station_id": rng.choice([1, 2000]), "created_at": at(hours)}
        for id in range(50)
        for hours in range(3)
    ]
    rng.shuffle(versions)
    for offset in range(0, len(versions), 50):
        write_file(
            landing_dir, "machine_condition_data", versions[offset : offset + 60]
        )
    streamed_df = stream_stop_episodes(
        spark, landing_dir, output_dir, TriggerConfig(files_per_batch=1)
    )
    assert_same_rows(streamed_df, stop_episodes(spark, landing_dir))


def test_versions_with_same_created_at_are_deduplicated_without_state_store(
    spark, land, output_dir
):
    landing_dir = land(machine_condition_data=[stop(1, 0, 90), stop(2, 1000, 60)])
    stream_stop_episodes(spark, landing_dir, output_dir)
    write_file(
        landing_dir,
        "machine_condition_data",
        [stop(1, 0, 60), stop(2, 1000, 90), stop(2, 1000, 60)],
    )
    assert (
        values(
            stream_stop_episodes(spark, landing_dir, output_dir),
            "stop_count",
            "stopped_seconds",
        )
        == [(1, 60.0)] * 2
    )
    checkpoint_dir = Path(output_dir, "_streams", EPISODES.name)
    assert (checkpoint_dir / "offsets").exists() and not (
        checkpoint_dir / "state"
    ).exists()


def test_stream_fails_when_stops_table_exists_without_ledger(spark, land, output_dir):
    with Warehouse(spark, output_dir) as warehouse:
        warehouse.replace(STOPS.name, spark.range(1))
    with pytest.raises(StreamingQueryException, match="new output folder"):
        stream_stop_episodes(
            spark, land(machine_condition_data=[stop(1, 0, 60)]), output_dir
        )
