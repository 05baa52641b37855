"""Pareto analysis over sums of ratios, using exact rational arithmetic.

Ratios with different divisors have no common decimal scale, so rounding individual terms can change how a tie
in the total is resolved. Spark pre-aggregates amounts per divisor, and only those sums are converted to fractions.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from plantkpi.operators.keys import sum_by

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_METRIC_COLUMNS = ("loss_hours", "loss_pct", "cumulative_pct")


def exact_pareto(losses: DataFrame, always_listed: Sequence[str]) -> DataFrame:
    """Rank loss types by the sum of ``amount / per_hour``, returning hours, percentage and cumulative percentage.

    Rows with a null amount or a null or zero divisor are ignored. Types in ``always_listed`` with no valid rows
    get null metrics. The final single-partition stage reads one row per loss type and upstream task.
    """

    def rank_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hours_by_type = _sum_fractions(
            (loss_type, Fraction(int(num, 16), int(den, 16)))
            for loss_type, num, den in _rows(batches)
        )
        total, cumulative = sum(hours_by_type.values()), 0
        ranked = [
            {"loss_type": loss_type}
            for loss_type in sorted(hours_by_type, key=lambda t: (-hours_by_type[t], t))
        ]
        for row in ranked:
            hours = hours_by_type[row["loss_type"]]
            cumulative += hours
            row |= zip(
                _METRIC_COLUMNS,
                map(
                    _round_half_up,
                    (
                        (hours, 100 * hours / total, 100 * cumulative / total)
                        if total
                        else [hours]
                    ),
                ),
            )
        ranked += [
            {"loss_type": loss_type}
            for loss_type in always_listed
            if loss_type not in hours_by_type
        ]
        schema = pa.schema(
            {"loss_type": pa.string(), **dict.fromkeys(_METRIC_COLUMNS, pa.float64())}
        )
        yield pa.RecordBatch.from_pylist(ranked, schema)

    divisor_sums = sum_by(
        losses.filter("amount IS NOT NULL AND per_hour <> 0"),
        ["loss_type", "per_hour"],
        ["amount"],
    )
    partial_sums = divisor_sums.mapInArrow(
        _sum_arrow_batches, "loss_type string, top string, bottom string"
    )
    # Add a sentinel row with a null loss type so that the final stage runs even on empty input.
    partial_sums = partial_sums.unionByName(
        losses.sparkSession.sql("SELECT string(NULL) AS loss_type"), True
    )
    metrics_ddl = ", ".join(f"{metric} double" for metric in _METRIC_COLUMNS)
    return partial_sums.repartition(1).mapInArrow(
        rank_losses, f"loss_type string, {metrics_ddl}"
    )


def _sum_arrow_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hours_by_type = _sum_fractions(
        (loss_type, Fraction(amount) / Fraction(per_hour))
        for loss_type, per_hour, amount in _rows(batches)
    )
    for loss_type, total in hours_by_type.items():
        yield pa.record_batch(
            {
                "loss_type": [loss_type],
                "top": [hex(total.numerator)],
                "bottom": [hex(total.denominator)],
            }
        )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        tuple(row.values())
        for batch in batches
        for row in batch.drop_null().to_pylist()
    )


def _sum_fractions(terms: Iterable[tuple[str, Fraction]]) -> dict[str, Fraction]:
    totals = defaultdict(Fraction)
    for loss_type, term in terms:
        totals[loss_type] += term
    return totals


def _round_half_up(value: Fraction) -> float:
    """Round to two decimal places, with ties rounded away from zero."""
    return (
        (1 if value > 0 else -1) * math.floor(abs(value) * 100 + Fraction(1, 2)) / 100
    )
