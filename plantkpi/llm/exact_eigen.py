"""Compute eigenpairs of a positive semidefinite integer matrix from its exact characteristic polynomial.

The polynomial is computed modulo many primes in parallel and reconstructed with the Chinese remainder theorem.
Rank and eigenvalue multiplicities are therefore exact, and small eigenvalues are as accurate as large ones. The
requested roots are then isolated, and their eigenvectors computed, in parallel Spark tasks.
"""

import decimal
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from plantkpi.llm.batches import list_array, matrix_of

# Primes are chosen so that inner products of residues stay below this limit, where double precision is exact.
MAX_EXACT_DOUBLE_INT = 1 << 53
ROOT_BITS = 128
INVERSE_ITERATIONS = 3
# With matrix entries of at most 1, an inverse within this norm retains about six significant digits in float64.
MAX_INVERSE_NORM = 1e9


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest positive eigenvalues of a matrix of Python integers, and unit eigenvectors as rows.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an orthonormal eigenspace basis.
    """
    polynomial = np.trim_zeros(characteristic_polynomial(spark, matrix), "b")
    count = min(count, len(polynomial) - 1)
    broadcast = spark.sparkContext.broadcast((matrix, polynomial))
    if not count:
        return np.empty(0), np.empty((0, len(matrix)))

    def compute_eigenpair(index: int) -> np.ndarray:
        root = nth_largest_root(broadcast.value[1], index + 1)
        return np.append(float(root), null_vector(broadcast.value[0], root, seed=index))

    pairs = _compute_rows_distributed(spark, count, compute_eigenpair, "double")
    values, vectors = pairs[:, 0], pairs[:, 1:].copy()
    for value in set(values[1:][values[1:] == values[:-1]]):
        vectors[values == value] = np.linalg.qr(vectors[values == value].T).Q.T
    return values, vectors * np.sign(
        np.take_along_axis(vectors, np.abs(vectors).argmax(1)[:, None], 1)
    )


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the coefficients of det(xI - matrix), highest degree first.

    The coefficients are sums of products of eigenvalues, so they are bounded by (1 + mean eigenvalue) ** size.
    """
    size = len(matrix)
    broadcast = spark.sparkContext.broadcast(matrix)
    bound = 2 * (matrix.trace() // max(size, 1) + 2) ** size
    primes = _primes_with_product_above(
        bound, below=math.isqrt(MAX_EXACT_DOUBLE_INT // (size + 1))
    )
    residues = _compute_rows_distributed(
        spark,
        len(primes),
        lambda i: characteristic_polynomial_mod(broadcast.value, primes[i]),
        "long",
    )
    coefficients, modulus = _chinese_remainder(residues, primes)
    return [value - modulus if 2 * value > modulus else value for value in coefficients]


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Return the characteristic polynomial modulo a prime, highest degree first.

    In Hessenberg form, the polynomial of each leading principal submatrix follows by recurrence from the smaller ones.
    """
    hessenberg = _to_hessenberg((matrix % prime).astype(np.float64), prime)
    size = len(matrix)
    polynomials = np.eye(size + 1)
    products = np.empty(0)
    for k in range(size):
        leading = slice(k + 1)
        products = np.append(products * hessenberg[k, k - 1] % prime, 1)
        weights = products * hessenberg[leading, k] % prime
        polynomials[k + 1, 1 : k + 1] = polynomials[k, :k]
        polynomials[k + 1, leading] = _mod_prime(
            polynomials[k + 1, leading] - weights @ polynomials[leading, leading], prime
        )
    return polynomials[size, ::-1].astype(np.int64)


def nth_largest_root(polynomial: Sequence[int], n: int) -> Fraction:
    """Return the ``n``-th largest root of a monic polynomial, to ``ROOT_BITS`` significant bits.

    All roots must be real and positive, and are counted with multiplicity. Bisection counts the roots above the
    midpoint until the interval contains a single root, then uses only the sign of the polynomial.
    """
    low, high, shift = 0, 1 << polynomial[1].bit_length(), 0
    n_above_low, n_above_high = len(polynomial) - 1, 0
    while (high - low) << ROOT_BITS > low:
        if high - low == 1:
            low, high, shift = 2 * low, 2 * high, shift + 1
        mid = (low + high) // 2
        scaled = [
            coefficient << shift * power for power, coefficient in enumerate(polynomial)
        ]
        if n_above_low - n_above_high == 1:
            n_above_mid = n_above_high + (
                _synthetic_division(scaled, mid)[-1] * (-1) ** n_above_high < 0
            )
        else:
            n_above_mid = _count_roots_above(scaled, mid)
        if n_above_mid >= n:
            low, n_above_low = mid, n_above_mid
        else:
            high, n_above_high = mid, n_above_mid
    return Fraction(high, 1 << shift)


def null_vector(matrix: np.ndarray, root: Fraction, seed: int) -> np.ndarray:
    """Find an approximate unit null vector of ``matrix - root * I`` by inverse iteration from a random start.

    Well-separated roots are solved in double precision and refined with exact residuals. Repeated or clustered roots
    fall back to high-precision decimals, which are much slower. In both cases the vector is rounded only once.
    """
    start = np.random.default_rng(seed).standard_normal(len(matrix))
    try:
        return _inverse_iteration_float64(matrix, root, start / np.linalg.norm(start))
    except np.linalg.LinAlgError:
        return _iterated_in_decimals(matrix, root, start)


def _inverse_iteration_float64(
    matrix: np.ndarray, root: Fraction, start: np.ndarray
) -> np.ndarray:
    """Run inverse iteration in double precision, raising LinAlgError if the root is too close to its neighbours.

    The shifted matrix is singular, but adding a vector's outer product makes it invertible, and the inverse then
    maps that vector into the null space.
    """
    trace = matrix.trace()
    to_int = np.vectorize(int, [object])
    shifted = (matrix / trace).astype(np.float64) - float(root / trace) * np.eye(
        len(matrix)
    )
    estimate = np.linalg.solve(shifted + np.outer(start, start), start)
    estimate /= np.linalg.norm(estimate)
    inverse = np.linalg.inv(shifted + np.outer(estimate, estimate))
    if not np.linalg.norm(inverse) <= MAX_INVERSE_NORM:
        raise np.linalg.LinAlgError("Another root is too close")
    vector = to_int(np.ldexp(estimate, ROOT_BITS))
    for _ in range(INVERSE_ITERATIONS):
        residual = (matrix @ vector * root.denominator - vector * root.numerator) / (
            trace * root.denominator
        )
        vector -= to_int(inverse @ residual.astype(np.float64))
    return (vector / math.isqrt(vector @ vector)).astype(np.float64)


def _iterated_in_decimals(
    matrix: np.ndarray, root: Fraction, start: np.ndarray
) -> np.ndarray:
    """Run inverse iteration with enough decimal digits to resolve the root's error relative to the largest entries."""
    precision = (
        math.ceil(math.log10(matrix.trace() / root) + ROOT_BITS * math.log10(2)) + 10
    )
    with decimal.localcontext(prec=precision):
        to_decimal = np.vectorize(decimal.Decimal, [object])
        size = len(matrix)
        # Perturb the shift so that the matrix stays invertible even when the root is exact.
        shift = (
            decimal.Decimal(root.numerator)
            / root.denominator
            * (1 + decimal.Decimal(2) ** -ROOT_BITS)
        )
        lu, permutation = _lu_factorise(
            to_decimal(matrix) - shift * np.eye(size, dtype=object)
        )
        vector = to_decimal(start)
        for _ in range(INVERSE_ITERATIONS):
            vector = vector[permutation]
            for row in range(1, size):
                vector[row] -= lu[row, :row] @ vector[:row]
            for row in reversed(range(size)):
                vector[row] = (
                    vector[row] - lu[row, row + 1 :] @ vector[row + 1 :]
                ) / lu[row, row]
            vector /= (vector @ vector).sqrt()
    return vector.astype(np.float64)


def _compute_rows_distributed(
    spark: SparkSession,
    count: int,
    compute: Callable[[int], np.ndarray],
    entry_type: str,
) -> np.ndarray:
    """Evaluate ``compute(0)`` to ``compute(count - 1)`` on the cluster and collect the results as matrix rows."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "row",
                list_array(np.array([compute(i) for i in batch["id"].to_pylist()])),
            )

    indices = spark.range(
        count, numPartitions=min(count, spark.sparkContext.defaultParallelism)
    )
    return matrix_of(
        indices.mapInArrow(process_batches, f"id long, row array<{entry_type}>")
        .toArrow()
        .sort_by("id")["row"]
    )


def _primes_with_product_above(bound: int, below: int) -> list[int]:
    primes, product = [], 1
    for candidate in range(below - 2 | 1, 2, -2):
        if (candidate % np.arange(3, math.isqrt(candidate) + 1, 2)).all():
            primes.append(candidate)
            if (product := product * candidate) > bound:
                return primes
    raise OverflowError(
        f"The primes below {below} cannot hold coefficients of {bound.bit_length()} bits"
    )


def _chinese_remainder(
    residues: np.ndarray, primes: Sequence[int]
) -> tuple[np.ndarray, int]:
    """Reconstruct integers from one row of residues per prime, and return them with the product of the primes.

    Divide and conquer keeps the operands small in all but the last few steps.
    """
    if len(primes) == 1:
        return residues[0].astype(object), primes[0]
    halves = slice(len(primes) // 2), slice(len(primes) // 2, None)
    (left, left_mod), (right, right_mod) = (
        _chinese_remainder(residues[half], primes[half]) for half in halves
    )
    return (
        left + left_mod * ((right - left) * pow(left_mod, -1, right_mod) % right_mod),
        left_mod * right_mod,
    )


def _mod_prime(integers: np.ndarray, prime: int) -> np.ndarray:
    """Reduce integer-valued doubles modulo a prime. Integer division is several times faster than float division."""
    return (integers.astype(np.int64) % prime).astype(np.float64)


def _to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce the matrix to upper Hessenberg form modulo a prime, using Hessenberg's direct method.

    Each new basis vector is the image of the previous one, minus its components along the existing basis. If that
    residual is zero, a unit vector starts a new block. Only vectors are reduced modulo the prime, never a matrix.
    """
    size = len(matrix)
    # Each basis vector is 1 at its own pivot and 0 at earlier ones. ``inverse`` inverts that triangular matrix.
    hessenberg = np.zeros((size, size))
    basis = np.zeros((size, size))
    inverse = np.eye(size)
    pivots, residual = np.arange(size), np.zeros(size)
    for k in range(size):
        leading = slice(k + 1)
        pivot_idx = k + residual[pivots[k:]].argmax()
        pivots[k], pivots[pivot_idx] = pivots[pivot_idx], pivots[k]
        if pivot_value := int(residual[pivots[k]]):
            hessenberg[k, k - 1], basis[k] = pivot_value, _mod_prime(
                residual * pow(pivot_value, -1, prime), prime
            )
        basis[k, pivots[k]] = 1
        inverse[k, :k] = _mod_prime(-basis[:k, pivots[k]] @ inverse[:k, :k], prime)
        image = _mod_prime(matrix @ basis[k], prime)
        hessenberg[leading, k] = components = _mod_prime(
            inverse[leading, leading] @ image[pivots[leading]], prime
        )
        residual = _mod_prime(image - components @ basis[leading], prime)
    return hessenberg


def _synthetic_division(polynomial: Sequence[int], point: int) -> list[int]:
    """Divide by (x - point), returning the quotient coefficients followed by the remainder (the value at ``point``)."""
    return list(
        accumulate(polynomial, lambda acc, coefficient: acc * point + coefficient)
    )


def _count_roots_above(polynomial: Sequence[int], point: int) -> int:
    """Count the roots above ``point`` by Descartes' rule of signs on the Taylor expansion around it.

    The count is exact when all roots are real.
    """
    signs = []
    while polynomial:
        *polynomial, coefficient = _synthetic_division(polynomial, point)
        if coefficient:
            signs.append(coefficient > 0)
    return sum(first != second for first, second in pairwise(signs))


def _lu_factorise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """LU-factorise the matrix in place with partial pivoting, returning the packed factors and the row permutation."""
    permutation = np.arange(len(matrix))
    for column in range(len(matrix) - 1):
        swap = [column, column + np.abs(matrix[column:, column]).argmax()]
        trailing = slice(column + 1, None)
        matrix[swap], permutation[swap] = matrix[swap[::-1]], permutation[swap[::-1]]
        matrix[trailing, column] /= matrix[column, column]
        matrix[trailing, trailing] -= np.outer(
            matrix[trailing, column], matrix[column, trailing]
        )
    return matrix, permutation
