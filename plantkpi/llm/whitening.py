"""Whitening embeddings: turning them to their principal components, each scaled to unit variance.

The sums of products are exact integers, so centring loses nothing however far the mean lies from zero, and the
fit is the same for any partitioning. Only those sums, one per pair of dimensions, reach the driver.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.llm.batches import list_array, matrix_of
from plantkpi.llm.exact_eigen import leading_eigenpairs
from plantkpi.llm.integer_vectors import most_common_dimension

# Integers are cut into digits of this many bits. The products of two digits in this many rows add up to less
# than 2^53, so double-precision matrix products of them are exact.
DIGIT_BITS = 20
CHUNK_ROWS = 1 << 13


class WhiteningModel(NamedTuple):
    """A fit to ``n`` vectors with the exact ``sums`` per dimension. Covariances have the divisor n.

    ``components`` are unit eigenvectors of the covariance, by falling eigenvalue; ``variances`` are those
    eigenvalues, and ``explained`` their shares of the total variance.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit_whitening(vectors: DataFrame, n_components: int) -> WhiteningModel:
    """Fit the leading principal components to the ``embedding`` of every ``quantised`` row.

    Every row counts, repeated ones too. Vectors that are not of the commonest length are left out. Only
    directions in which the vectors vary become components, so there may be fewer than asked for, and no rows or
    equal rows give none. Equal eigenvalues get an orthonormal basis of their space.
    """
    length, _ = most_common_dimension(vectors)
    moments = _exact_moments(vectors.select("embedding"), length)
    n, sums = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    values, components = leading_eigenpairs(vectors.sparkSession, scatter, n_components)
    return WhiteningModel(
        n,
        sums.tolist(),
        components,
        values / float(n) ** 2,
        values / float(scatter.trace()),
    )


def whiten(vectors: DataFrame, fit: WhiteningModel) -> DataFrame:
    """The ``quantised`` rows with a column ``whitened``: the centred vector's coordinate on each scaled component.

    A vector of another length than the fitted ones gets null. Other columns stay, and nothing is shuffled.
    """
    # The mean's whole part is taken off as an integer, so that only small numbers meet floating point.
    whole = np.array([total // fit.n for total in fit.sums], np.int64)
    fraction = np.array([total % fit.n / fit.n for total in fit.sums])
    projection = fit.components.T / np.sqrt(fit.variances)

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        fitting, matrix = _filter_by_dimension(embeddings, len(whole))
        return list_array((matrix - whole - fraction) @ projection).take(
            pa.array(fitting.cumsum() - 1, mask=~fitting)
        )

    return vectors.withColumn("whitened", project("embedding"))


def covariance_identity_error(whitened: DataFrame) -> float:
    """The largest absolute entry of the covariance of ``whitened`` minus the identity, or 0 without values."""

    def partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = filter(len, (batch[0].drop_null() for batch in batches))
        total = sum(
            rows.T @ rows for rows in map(_prepend_ones_column, map(matrix_of, present))
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"entry": np.arange(total.size), "value": total.ravel()}
            )

    parts = whitened.select("whitened").mapInArrow(
        partial_sums, "entry long, value double"
    )
    totals = (
        parts.groupBy("entry").sum("value").toArrow().sort_by("entry")[1].to_numpy()
    )
    if len(totals) <= 1:
        return 0.0
    means = totals.reshape(math.isqrt(len(totals)), -1) / totals[0]
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def _filter_by_dimension(
    embeddings: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have that length, and the matrix of those. A filter in the plan would compute each one twice."""
    fitting = pc.list_value_length(embeddings).fill_null(-1).to_numpy() == length
    return fitting, embeddings.filter(fitting).flatten().to_numpy().reshape(
        fitting.sum(), length
    )


def _prepend_ones_column(matrix: np.ndarray) -> np.ndarray:
    """With a column of ones in front, the sums of products also hold the row count and the plain sums."""
    return np.insert(matrix, 0, 1, axis=1)


def _split_into_digits(integers: np.ndarray) -> Iterator[np.ndarray]:
    """The digits of the integers, lowest first, each with its integer's sign."""
    signs, sizes = np.sign(integers), np.abs(integers)
    while sizes.any():
        yield (signs * (sizes & (1 << DIGIT_BITS) - 1)).astype(np.int64)
        sizes = sizes >> DIGIT_BITS


def _exact_moments(vectors: DataFrame, length: int) -> np.ndarray:
    """The sums of products of ``_with_ones`` over the vectors of that length, as Python integers.

    Tasks hand on their own sums digit by digit.
    """
    size = length + 1

    def partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), object)
        for chunk in (
            batch.slice(at, CHUNK_ROWS)
            for batch in batches
            for at in range(0, len(batch), CHUNK_ROWS)
        ):
            digits = [
                digit.astype(np.float64)
                for digit in _split_into_digits(
                    _prepend_ones_column(_filter_by_dimension(chunk[0], length)[1])
                )
            ]
            for (i, first), (j, second) in product(enumerate(digits), repeat=2):
                total += (first.T @ second).astype(np.int64).astype(
                    object
                ) << DIGIT_BITS * (i + j)
        for place, digit in enumerate(_split_into_digits(total.ravel())):
            yield pa.record_batch(
                {
                    "entry": np.arange(size**2),
                    "place": np.full(size**2, place),
                    "digit": digit,
                }
            )

    parts = vectors.mapInArrow(partial_sums, "entry long, place long, digit long")
    entries, places, digits = (
        column.to_numpy()
        for column in parts.groupBy("entry", "place").sum("digit").toArrow()
    )
    moments = np.zeros(size**2, object)
    np.add.at(
        moments, entries, digits.astype(object) << DIGIT_BITS * places.astype(object)
    )
    return moments.reshape(size, size)
