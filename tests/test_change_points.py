"""Tests that PELT change point detection matches an exhaustive search over all segmentations."""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from itertools import groupby, pairwise
from statistics import mean, variance

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from plantkpi.models.change_points import find_change_points, detect_level_segments
from plantkpi.reports.dashboard import oee_daily
from plantkpi.reports.predictive import oee_change_points
from tests.building import at, configured, create_df, values


def squared_deviations(segment: list[int]) -> Fraction:
    return sum(value * value for value in segment) - Fraction(
        sum(segment) ** 2, len(segment)
    )


def change_point_penalty(series: list[int], penalty: float) -> Fraction:
    return (
        Fraction(penalty * math.log(len(series))) * variance(map(Fraction, series))
        if len(series) > 1
        else 0
    )


def brute_force_change_points(
    series: list[int], min_length: int, penalty: float
) -> list[int]:
    def iter_segmentations(start: int) -> Iterator[list[int]]:
        yield []
        for split in range(start + min_length, len(series) - min_length + 1):
            yield from ([split, *rest] for rest in iter_segmentations(split))

    def sort_key(splits: list[int]) -> tuple:
        cost = sum(
            squared_deviations(series[start:end])
            for start, end in pairwise([0, *splits, None])
        )
        return cost + len(splits) * split_penalty, len(splits), splits

    split_penalty = change_point_penalty(series, penalty)
    return min(iter_segmentations(0), key=sort_key)


def unpruned_change_points(series: list[int]) -> list[int]:
    @cache
    def find_best_segmentation(start: int) -> tuple:
        candidates = [(squared_deviations(series[start:]), 0, [])]
        for split in range(start + 3, len(series) - 2):
            cost, n_splits, splits = find_best_segmentation(split)
            candidates.append(
                (
                    squared_deviations(series[start:split]) + split_penalty + cost,
                    n_splits + 1,
                    [split, *splits],
                )
            )
        return min(candidates)

    split_penalty = change_point_penalty(series, 2)
    return find_best_segmentation(0)[2]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=15),
    st.integers(2, 4),
    st.sampled_from([0, 0.1, 0.5, 2]),
)
@example([0] * 6 + [1] + [2] * 6, 3, 2)
def test_change_points_match_brute_force(series, min_length, penalty):
    assert find_change_points(series, min_length, penalty) == brute_force_change_points(
        series, min_length, penalty
    )


def test_detects_level_shift_and_ignores_single_day_outlier(spark):
    series = {
        1: [80.0] * 6 + [None] + [50.25] * 6,
        2: [80.0] * 6 + [10.0] + [80.0] * 6,
        3: [7.0],
        4: [None],
    }
    rows = [
        (id, at(days=2 * day).date(), rate)
        for id, rates in series.items()
        for day, rate in enumerate(rates)
    ]
    daily_df = create_df(
        spark, "station_id BIGINT, production_day DATE, oee_pct DOUBLE", rows[::-1]
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        segments = values(detect_level_segments(daily_df, "oee_pct"))
    assert segments == [
        (1, 1, at().date(), at(days=10).date(), 6, 80.0, None),
        (1, 2, at(days=14).date(), at(days=24).date(), 6, 50.25, -29.75),
        (2, 1, at().date(), at(days=24).date(), 13, 970 / 13, None),
        (3, 1, at().date(), at().date(), 1, 7.0, None),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_station_segments_match_unpruned_search(request, spark, tables):
    landing_dir = request.getfixturevalue(tables)
    expected = []
    daily_rows = values(
        oee_daily(spark, landing_dir).dropna(subset="oee_pct"),
        "station_id",
        "production_day",
        "oee_pct",
    )
    for id, rows in groupby(daily_rows, lambda row: row[0]):
        _, days, rates = zip(*rows)
        for start, end in pairwise(
            [
                0,
                *unpruned_change_points([round(100 * rate) for rate in rates]),
                len(days),
            ]
        ):
            expected.append(
                (id, days[start], days[end - 1], pytest.approx(mean(rates[start:end])))
            )
    assert (
        values(
            oee_change_points(spark, landing_dir),
            "station_id",
            "first_day",
            "last_day",
            "mean_oee_pct",
        )
        == expected
    )
