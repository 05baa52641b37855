"""Tests for breakdown histories (hand-computed cases) and frequent pattern mining (brute-force reference)."""

from collections import Counter
from itertools import combinations
from random import Random

from plantkpi.models.precursors import breakdown_histories, mine_frequent_patterns
from plantkpi.plant import Plant
from tests.building import at, create_df, state, values


def mine_patterns(spark, histories: list[list[str]]) -> list[tuple]:
    return values(
        mine_frequent_patterns(
            create_df(
                spark, "labels ARRAY<STRING>", [(labels,) for labels in histories]
            )
        )
    )


def test_history_lookback_stops_at_previous_breakdown_or_one_day(spark, land):
    events = [
        (at(days=-1, seconds=-0.000001), "Too early"),
        (at(days=-1), "Setup"),
        (at(-5), "Running"),
        (at(-4), None),
        (at(), "breakdown"),
        (at(), "Breakdown"),
        (at(), "Waiting"),
        (at(3), "Breakdown"),
        (at(3.1), "Breakdown"),
        (at(4), "After the last"),
    ]
    raw_states = [
        state(id, start, 60, label) for id, (start, label) in enumerate(events)
    ]
    raw_states += [
        state(20, at(1), 0, "Instant"),
        state(21, at(1), 60, "Elsewhere", station_id=2),
    ]
    histories_df = breakdown_histories(
        Plant(spark, land(machine_condition_data=raw_states)).stops
    )
    assert values(histories_df) == [
        (5, ["Setup", "breakdown"]),
        (7, ["Waiting"]),
        (8, []),
    ]


def test_support_counts_match_brute_force_enumeration(spark):
    rng = Random(1)
    histories = [
        rng.choices(["A", "B", "A>B", "\\"], [5, 3, 1, 1], k=rng.randrange(8))
        for _ in range(680)
    ]
    histories += [["Long"] * 13] * 7 + [["Just enough"]] * 7 + [["One short"]] * 6
    support_counts = Counter(
        pattern
        for labels in histories
        for n in range(len(labels))
        for pattern in set(combinations(labels, n + 1))
    )
    expected = [
        (
            ">".join(
                label.replace("\\", "\\\\").replace(">", "\\>") for label in pattern
            ),
            len(pattern),
            n,
            100 * n / 700,
        )
        for pattern, n in support_counts.items()
        if n >= 7
    ]
    assert mine_patterns(spark, histories) == sorted(expected)


def test_minimum_support_is_five_histories_on_small_inputs(spark):
    assert mine_patterns(spark, [["A"]] * 4) == mine_patterns(spark, [[]] * 9) == []
    assert mine_patterns(spark, [["A", "B"]] * 4 + [["A"]]) == [("A", 1, 5, 100.0)]
