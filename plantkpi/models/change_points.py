"""Change point detection on a station's daily rate, using PELT (Killick, Fearnhead and Eckley, 2012).

A series is segmented to minimise the squared deviations from the segment means plus a penalty per change point.
A UDTF processes one station's series at a time, which has one value per day regardless of event volume.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.functions.exact import to_hundredths

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEGMENT_COLUMNS = {
    "station_id": "bigint",
    "segment_no": "int",
    "first_day": "date",
    "last_day": "date",
    "day_count": "bigint",
    "mean": "double",
    "shift_points": "double",
}


def detect_level_segments(
    daily_df: DataFrame, rate_col: str, min_days: int = 3, penalty: float = 2
) -> DataFrame:
    """Return one row per station and constant-mean segment of ``rate_col``, a rate with two decimal places.

    Days with a null rate are skipped. A segment has at least ``min_days`` values, unless the whole series has fewer.
    A change point costs ``penalty`` * ln(n) * the series' sample variance. ``shift_points`` is the change in mean.
    """

    @F.arrow_udtf(returnType=", ".join(map(" ".join, _SEGMENT_COLUMNS.items())))
    class Segments:
        def __init__(self):
            self.batches = []

        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
            self.batches.append(batch)
            return iter(())

        def terminate(self) -> Iterator[pa.Table]:
            if self.batches:
                yield _segment_series(
                    pa.Table.from_batches(self.batches).to_pydict(), min_days, penalty
                )

    series = daily_df.select(
        "station_id", "production_day", to_hundredths(rate_col).alias("value")
    ).filter("value IS NOT NULL")
    segments = Segments(
        series.asTable().partitionBy("station_id").orderBy("production_day")
    )
    return segments.withColumnRenamed("mean", f"mean_{rate_col}")


def find_change_points(
    values: Sequence[int], min_length: int, penalty: float
) -> list[int]:
    """Return the start index of every segment but the first. Ties favour fewer change points, then earlier ones.

    The dynamic program runs backwards over the series, in integer arithmetic so that ties are exact. A candidate
    segment end that costs more than splitting at the segment's start can never be optimal once ``min_length``
    allows that split, so it is pruned.
    """
    n = len(values)
    prefix_sums = list(accumulate(values, initial=0))
    if n < 2 * min_length or len(set(values)) == 1:
        return []
    variance = Fraction(
        n * sum(value * value for value in values) - prefix_sums[n] ** 2, n * (n - 1)
    )
    split_cost, length_lcm = Fraction(penalty * math.log(n)) * variance, math.lcm(
        *range(1, n + 1)
    )
    split_cost, scale = (
        split_cost.numerator * length_lcm,
        split_cost.denominator * length_lcm,
    )

    # best[start] holds the minimum cost of the suffix, its segment count and the end of its first segment. The
    # sum of squares is the same for every segmentation, so it is omitted from the costs.
    best, dominated_at = {n: (0, 0, n)}, {}
    for start in range(n - min_length, -1, -1):
        if start + min_length in best:
            dominated_at[start + min_length] = -1
        dominated_at = {
            end: split
            for end, split in dominated_at.items()
            if split < start + min_length
        }
        costs = {
            end: best[end][0]
            - (prefix_sums[end] - prefix_sums[start]) ** 2 * (scale // (end - start))
            for end in dominated_at
        }
        best[start] = min(
            (cost + split_cost, best[end][1] + 1, end) for end, cost in costs.items()
        )
        for end in (end for end, cost in costs.items() if cost > best[start][0]):
            dominated_at[end] = max(dominated_at[end], start)

    segment_ends = [best[0][2]]
    while segment_ends[-1] < n:
        segment_ends.append(best[segment_ends[-1]][2])
    return segment_ends[:-1]


def _segment_series(
    series: dict[str, list], min_length: int, penalty: float
) -> pa.Table:
    days = series["production_day"]
    values = series["value"]
    rows = []
    previous_mean = None
    for segment_no, (start, end) in enumerate(
        pairwise([0, *find_change_points(values, min_length, penalty), len(values)]), 1
    ):
        mean = Fraction(sum(values[start:end]), 100 * (end - start))
        shift = None if previous_mean is None else float(mean - previous_mean)
        previous_mean = mean
        rows.append(
            (
                series["station_id"][0],
                segment_no,
                days[start],
                days[end - 1],
                end - start,
                float(mean),
                shift,
            )
        )
    return pa.table(dict(zip(_SEGMENT_COLUMNS, zip(*rows))))
