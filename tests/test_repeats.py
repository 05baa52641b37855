"""Tests that loads deduplicate only candidate duplicate IDs, with the same result as a full deduplication."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import DataFrame

from plantkpi.operators import keys, repeats
from plantkpi.plans import facts, loads, reconciliation
from plantkpi.plant import Plant
from plantkpi.sources.warehouse import Warehouse
from plantkpi.streaming import booking_ingest
from tests.building import (
    at,
    booking,
    create_df,
    list_scratch_tables,
    state,
    station,
    values,
    write_file,
)

IDS = range(1, 501)


@pytest.fixture
def ranked(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames passed to `first_per_key`, which shuffles and sorts its input."""
    captured_dfs = []
    first_per_key = keys.first_per_key
    monkeypatch.setattr(
        keys,
        "first_per_key",
        lambda df, *args: captured_dfs.append(df) or first_per_key(df, *args),
    )
    return captured_dfs


@pytest.fixture
def one_repeat(land) -> str:
    """Create a landing directory where ID 7 has a duplicate with an earlier `created_at` in both feeds."""
    return land(
        bookings=[*map(booking, IDS), booking(7, "fail", created_at=at(1))],
        machine_condition_data=[
            *(state(id, at(8), 60) for id in IDS),
            state(7, at(8), 60, "Setup", created_at=at(1)),
        ],
        stations=[station(1)],
    )


@pytest.mark.parametrize("words", [3, repeats.FILTER_WORDS])
def test_duplicate_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(repeats, "FILTER_WORDS", words)
    rng = Random(1)
    ids = [*range(-3000, 3000), *(rng.getrandbits(63) for _ in range(200))]
    ids = [
        id for id in ids for _ in range(rng.choices([1, 2, 3, 4], [300, 6, 1, 1])[0])
    ]
    ids += [None, -(2**63), 2**63 - 1] * 2
    other_ids = rng.sample(ids, 20)
    df, other_df = (
        create_df(spark, "id BIGINT", [(id,) for id in id_list])
        for id_list in (ids, other_ids)
    )
    unique_ids, candidate_ids = (
        [id for (id,) in values(split_df)]
        for split_df in repeats.split_duplicate_candidates(df, others=other_df)
    )
    counts = Counter(ids + other_ids)
    assert Counter(unique_ids + candidate_ids) == Counter(ids) and all(
        counts[id] == 1 for id in unique_ids
    )


def test_booking_stream_compares_only_ids_duplicated_in_batch_or_already_stored(
    spark, land, output_dir, monkeypatch
):
    row_counts = []
    materialize = booking_ingest.materialize
    monkeypatch.setattr(
        booking_ingest,
        "materialize",
        lambda df: row_counts.append(df.count()) or materialize(df),
    )
    landing_dir = land(
        bookings=[*map(booking, IDS), booking(7), booking(8, created_at=at(10))],
        stations=[station(1)],
    )
    booking_ingest.stream_booking_ingest(spark, landing_dir, output_dir)
    late_rows = [
        booking(9, created_at=at(1)),
        booking(10, created_at=at(11)),
        booking(2000, station_id=2),
    ]
    write_file(
        landing_dir, "bookings", [*(booking(500 + id) for id in IDS), *late_rows]
    )
    outcomes = values(
        booking_ingest.stream_booking_ingest(spark, landing_dir, output_dir),
        "outcome",
        "row_count",
    )
    assert outcomes == [("loaded", 1000), ("repeat", 4), ("unknown_station", 1)]
    assert row_counts == [3, 2]


def test_staging_ranks_only_duplicate_ids(spark, one_repeat, output_dir, ranked):
    plant = Plant(spark, one_repeat)
    warehouse = Warehouse(spark, output_dir)
    facts.stage_bookings(plant, warehouse)
    facts.stage_states(plant, warehouse)
    assert values(warehouse.read("bookings"), "id", "state") == [
        (id, "fail" if id == 7 else "pass") for id in IDS
    ]
    labels = values(warehouse.read("machine_condition_data"), "id", "condition_type")
    assert labels == [(id, "Setup" if id == 7 else "Running") for id in IDS]
    assert [df.count() for df in ranked] == [2, 2]


def test_staging_raises_on_unique_row_missing_required_value(spark, land, output_dir):
    plant = Plant(spark, land(bookings=[booking(1), booking(2, created_at=None)]))
    with pytest.raises(Exception, match="bookings: missing created_at"):
        facts.stage_bookings(plant, Warehouse(spark, output_dir))


def test_incremental_staging_compares_only_already_stored_ids(
    spark, land, output_dir, monkeypatch
):
    row_counts, materialize = [], facts.materialize
    monkeypatch.setattr(
        facts,
        "materialize",
        lambda df: row_counts.append(df.count()) or materialize(df),
    )
    landing_dir = land(bookings=[booking(2 * id) for id in IDS])
    warehouse = Warehouse(spark, output_dir)
    facts.stage_bookings(Plant(spark, landing_dir), warehouse)
    duplicates = [
        booking(8, "fail", created_at=at(1)),
        booking(10, "fail", created_at=at(11)),
    ]
    write_file(
        landing_dir, "bookings", [*(booking(2 * id - 1) for id in IDS), *duplicates]
    )
    scratch_tables_before = list_scratch_tables(spark)
    facts.stage_bookings(Plant(spark, landing_dir), warehouse)
    expected = [(id, "fail" if id == 8 else "pass") for id in range(1, 1001)]
    assert values(warehouse.read("bookings"), "id", "state") == expected
    assert row_counts == [1] and list_scratch_tables(spark) == scratch_tables_before


def test_kpi_recompute_ranks_only_duplicate_ids(spark, one_repeat, ranked):
    tables = reconciliation._recompute_kpi_tables(Plant(spark, one_repeat))
    assert values(tables["oee_kpi"], "quality_pct") == [(99.8,)]
    assert values(
        tables["downtime_by_station_kpi"], "downtime_type", "downtime_minutes"
    ) == [("Setup", 1.0)]
    assert [df.count() for df in ranked] == [2, 2]


@pytest.mark.parametrize("load", [loads.load_bookings_checked, loads.load_bookings])
def test_booking_load_ranks_only_duplicate_ids(
    spark, one_repeat, output_dir, ranked, load
):
    loaded_df = load(spark, one_repeat, output_dir)
    assert values(loaded_df, loaded_df.columns[0], "state") == [
        (id, "fail" if id == 7 else "pass") for id in IDS
    ]
    assert [df.count() for df in ranked] == [2]
