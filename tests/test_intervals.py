"""Tests for closing and splitting intervals and for sweep-line operations. Time slot size must not affect results."""

import pytest

from plantkpi.definitions import load_sql_definitions
from plantkpi.operators import intervals, timeline
from plantkpi.plant import Plant
from plantkpi.settings import SLOT_SECONDS_CONF
from tests.building import (
    at,
    booking,
    condition_rows,
    configured,
    state,
    station,
    values,
)
from tests.comparing import assert_same_rows, run_sql

HOUR = 3600


@pytest.fixture
def plant_with(spark, land):
    def build_plant(*states: dict, bookings=()) -> Plant:
        tables = {
            "stations": [station(1)],
            "machine_conditions": condition_rows(),
            "bookings": bookings,
        }
        return Plant(spark, land(machine_condition_data=states, **tables))

    return build_plant


def test_open_interval_ends_at_next_start_or_falls_back_to_own_start(plant_with):
    history_df = plant_with(
        state(1, at(8), None), state(2, at(9), -60), state(3, at(10), None)
    ).state_history
    assert values(history_df, "source_event_id", "end_time", "duration_seconds") == [
        (1, at(9), HOUR),
        (2, at(9, seconds=-60), 0),
        (3, at(10), 0),
    ]


def test_rows_with_unknown_condition_do_not_close_interval(plant_with):
    plant = plant_with(
        state(1, at(8), None),
        state(2, at(9), 60, condition_id=99),
        state(3, at(8, days=40), 0.5),
    )
    assert values(plant.state_history, "source_event_id", "duration_seconds") == [
        (1, 40 * 24 * HOUR),
        (3, 1),
    ]


def test_deduplicates_only_after_closing_open_intervals(plant_with):
    duplicates = [state(1, at(8), None)] * 2
    same_start = [
        state(3, at(9), 60),
        state(5, at(9), None, condition_id=10),
        state(4, at(9), 30),
    ]
    history_df = plant_with(
        *duplicates, *same_start, state(6, at(11), 60)
    ).state_history
    assert values(history_df, "source_event_id", "duration_seconds") == [
        (1, 0),
        (3, 60),
        (5, 2 * HOUR),
        (6, 60),
    ]


def test_interval_ending_at_midnight_has_no_slice_on_next_day(plant_with):
    slices_df = intervals.split_by_day(
        plant_with(state(1, at(22), 26 * HOUR)).state_history
    )
    assert values(slices_df, "production_day", "duration_seconds") == [
        (at().date(), 7200),
        (at(days=1).date(), 86_400),
    ]


def test_overlap_counts_nested_but_not_adjacent_intervals(plant_with):
    plant = plant_with(
        state(1, at(8), 2 * HOUR), state(2, at(10), HOUR), state(3, at(8.5), 0.25)
    )
    coverage_df = intervals.timeline_coverage(plant.state_history)
    assert values(
        coverage_df, "interval_count", "covered_seconds", "overlap_seconds"
    ) == [(3, 3.0 * HOUR, 0.25)]


def test_days_within_very_long_interval_are_fully_covered(plant_with):
    plant = plant_with(
        state(1, at(), 100_000 * 24 * HOUR), state(2, at(5.5, days=3), 2 * HOUR)
    )
    coverage_df = intervals.timeline_coverage(plant.state_history)
    assert values(
        coverage_df.groupBy("interval_count", "overlap_seconds", "gap_seconds").count()
    ) == [
        (1, 0.0, 0.0, 99_999),
        (2, 2.0 * HOUR, 0.0, 1),
    ]


def test_state_interval_is_half_open_regardless_of_duration(plant_with):
    duration_days = 300 * 365
    timestamps = [
        at(7),
        at(8),
        at(9),
        at(8, days=duration_days - 1),
        at(8, days=duration_days),
    ]
    plant = plant_with(
        state(1, at(8), duration_days * 24 * HOUR),
        state(2, at(8), HOUR),
        state(3, at(8), HOUR, "Setup"),
        bookings=[
            booking(id, date_of_booking=timestamp)
            for id, timestamp in enumerate(timestamps)
        ],
    )
    by_state_df = timeline.bookings_by_machine_state(plant.bookings, plant.states)
    assert values(by_state_df, "condition_type", "total_bookings") == [
        ("Running", 3),
        ("Setup", 1),
        (None, 2),
    ]


def test_booking_is_matched_to_latest_completed_stop(plant_with):
    stops = [
        state(2, at(7), HOUR, "Setup"),
        state(1, at(6), 2 * HOUR, "Cleaning"),
        state(3, at(9), 0, "Breakdown"),
    ]
    bookings = [
        booking(1, date_of_booking=at(7.5)),
        booking(2, "fail"),
        booking(3, date_of_booking=at(days=30)),
    ]
    plant = plant_with(*stops, bookings=bookings)
    defects_df = timeline.defects_after_stops(plant.bookings, plant.states)
    assert values(defects_df) == [(1, "Setup", 2, 1, 50.0), (1, None, 1, 0, 0.0)]


@pytest.mark.parametrize("slot_seconds", [900, 7001, 3 * 86_400])
def test_results_match_sql_definitions_for_any_slot_size(
    spark, messy_dir, slot_seconds
):
    plant = Plant(spark, messy_dir)
    with configured(spark, {SLOT_SECONDS_CONF: str(slot_seconds)}):
        results = {
            "load_state_intervals": plant.state_history.drop("production_day"),
            "state_timeline_audit": intervals.timeline_coverage(plant.state_history),
            "bookings_by_machine_state": timeline.bookings_by_machine_state(
                plant.bookings, plant.states
            ),
            "defects_after_stops": timeline.defects_after_stops(
                plant.bookings, plant.states
            ),
        }
    for name, result_df in results.items():
        assert_same_rows(result_df, run_sql(load_sql_definitions()[name], messy_dir))
