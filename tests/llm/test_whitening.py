"""Test the exact characteristic polynomial against Newton's identities, and whitening against NumPy's eigensolver."""

import math
from fractions import Fraction
from functools import reduce

import numpy as np
import pytest

from plantkpi.llm import exact_eigen
from plantkpi.llm.exact_eigen import (
    characteristic_polynomial,
    leading_eigenpairs,
    nth_largest_root,
    null_vector,
)
from plantkpi.llm.integer_vectors import quantise_embeddings
from plantkpi.llm.whitening import fit_whitening, covariance_identity_error, whiten
from tests.building import configured, create_df, values
from tests.llm.corpus import sample_rows, with_clashing_columns


def vectors(spark, rows, scale=1):
    return quantise_embeddings(
        with_clashing_columns(
            create_df(
                spark, "vec_id long, embedding array<double>", list(rows)
            ).coalesce(3)
        ),
        scale,
    )


def reference_characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    traces = [
        np.linalg.matrix_power(matrix, power).trace()
        for power in range(1, len(matrix) + 1)
    ]
    coefficients = [1]
    for n in range(1, len(matrix) + 1):
        coefficients.append(
            -sum(coeff * trace for coeff, trace in zip(coefficients[::-1], traces)) // n
        )
    return coefficients


@pytest.mark.parametrize("density", [1, 0.15])
def test_characteristic_polynomial_is_exact(spark, density):
    rng = np.random.default_rng(1)
    points = (
        rng.integers(-(10**15), 10**15, (8, 12)) * (rng.random((8, 12)) < density)
    ).astype(object)
    assert characteristic_polynomial(
        spark, points.T @ points
    ) == reference_characteristic_polynomial(points.T @ points)


def test_characteristic_polynomial_of_large_matrix_with_repeated_roots(spark):
    hadamard = reduce(np.kron, [np.array([[1, 1], [1, -1]], object)] * 7)
    scales = np.random.default_rng(3).integers(0, 40, len(hadamard)).astype(object) ** 9
    expected = reduce(
        np.convolve, (np.array([1, -len(hadamard) * scale], object) for scale in scales)
    )
    assert (
        characteristic_polynomial(spark, hadamard * scales @ hadamard)
        == expected.tolist()
    )


def test_finds_repeated_clustered_and_tiny_roots():
    roots = [10**30 + 1, 10**30, 4096, 4096, 4096, 7, 1]
    polynomial = reduce(
        np.convolve, (np.array([1, -root], object) for root in roots)
    ).tolist()
    for n, root in enumerate(roots, 1):
        assert abs(nth_largest_root(polynomial, n) / root - 1) < Fraction(1, 10**38)
    assert math.isclose(nth_largest_root([1, -(10**40), 1], 2), 1e-40, rel_tol=1e-15)


def test_recovers_small_eigenvalue_of_ill_conditioned_matrix(spark):
    big = 10**30
    eigenvalues, eigenvectors = leading_eigenpairs(
        spark, np.array([[big + 1, big], [big, big + 1]], object), 5
    )
    np.testing.assert_allclose(eigenvalues, [2e30, 1], rtol=1e-15)
    np.testing.assert_allclose(
        eigenvectors * math.sqrt(2), [[1, 1], [1, -1]], rtol=1e-15
    )


@pytest.mark.parametrize("growth", [1, 10])
def test_refined_float64_eigenvectors_match_high_precision_decimal(spark, growth):
    points = np.random.default_rng(4).integers(-99, 100, (40, 12)).astype(
        object
    ) * growth ** np.arange(12)
    matrix = points.T @ points
    polynomial = characteristic_polynomial(spark, matrix)
    for n in range(1, len(matrix) + 1):
        root = nth_largest_root(polynomial, n)
        actual = null_vector(matrix, root, seed=n)
        expected = exact_eigen._iterated_in_decimals(matrix, root, points[0])
        assert np.array_equal(actual * np.sign(actual @ expected), expected)


def test_only_clustered_roots_use_decimal_fallback(monkeypatch):
    fallback_roots = []
    decimal_solver = exact_eigen._iterated_in_decimals
    monkeypatch.setattr(
        exact_eigen,
        "_iterated_in_decimals",
        lambda *args: fallback_roots.append(args[1]) or decimal_solver(*args),
    )
    hadamard = reduce(np.kron, [np.array([[1, 1], [1, -1]], object)] * 2)
    scales = np.array([10**20 + 1, 10**20, 10**19, 5], object)
    for eigenvector, scale in zip(hadamard, scales):
        assert (
            abs(
                null_vector(hadamard * scales @ hadamard, Fraction(4 * scale), seed=0)
                @ eigenvector
            )
            == 2
        )
    assert fallback_roots == [4 * scale for scale in scales[:2]]


def test_whitened_sample_vectors_match_numpy(spark, sample_dir):
    rows = sorted(sample_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    points = np.floor(64 * np.array([vector for _, vector in rows]))
    variances, eigenvectors = np.linalg.eigh(np.cov(points.T, bias=True))
    expected = ((points - points.mean(0)) @ eigenvectors / np.sqrt(variances))[
        :, :-33:-1
    ]

    model = fit_whitening(vectors(spark, rows, 64), 32)
    whitened_df = whiten(vectors(spark, rows, 64), model)
    actual = np.array(
        [vector for _, vector in values(whitened_df, "vec_id", "whitened")]
    )
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(0)), expected, atol=1e-10
    )
    np.testing.assert_allclose(
        model.explained, variances[:-33:-1] / variances.sum(), rtol=1e-12
    )
    assert (
        covariance_identity_error(whitened_df)
        < 1e-12
        < 0.1
        < covariance_identity_error(whitened_df.filter("vec_id % 10 = 0"))
    )


def test_fit_is_bitwise_invariant_to_mean_shift_and_partitioning(spark, like_a_cluster):
    points = np.random.default_rng(2).integers(-50, 50, (400, 6)).astype(float)
    base_df, shifted_df = (
        vectors(spark, enumerate((points + shift).tolist()))
        for shift in (0, -(2.0**52))
    )
    base_model = fit_whitening(base_df.coalesce(1), 6)
    shifted_model = fit_whitening(shifted_df.repartition(7), 6)
    assert np.array_equal(
        base_model.components, shifted_model.components
    ) and np.array_equal(base_model.variances, shifted_model.variances)
    assert covariance_identity_error(whiten(shifted_df, shifted_model)) < 1e-12


def test_repeated_eigenvalues_and_zero_variance_directions(spark):
    corners = [
        [x, y, z, x, 5.0] for x in (-1.0, 1.0) for y in (-1.0, 1.0) for z in (-1.0, 1.0)
    ]
    vectors_df = vectors(spark, enumerate(corners))
    model = fit_whitening(vectors_df, 32)
    assert model.variances.tolist() == [2, 1, 1] and model.explained.tolist() == [
        0.5,
        0.25,
        0.25,
    ]
    assert covariance_identity_error(whiten(vectors_df, model)) < 1e-14


def test_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1e300, 0.0],
    ]
    rows = [
        (1, [0.9, 7.0]),
        (1, [0.9, 7.0]),
        (2, [4.0, 7.5]),
        (None, [4.0, 7.0]),
        (3, [1.0] * 3),
    ]
    rows = vectors(spark, [*rows, *enumerate(invalid_embeddings, 10)])
    whitened_df = whiten(rows, fit_whitening(rows, 2))
    assert whitened_df.columns == [*rows.columns, "whitened"]
    assert values(whitened_df, "vec_id", "whitened") == [
        (1, [-1]),
        (1, [-1]),
        (2, [1]),
        (3, None),
        (None, [1]),
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert covariance_identity_error(whiten(rows, fit_whitening(rows, 2))) == 0


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]]
)
def test_zero_variance_input_has_no_components(spark, rows):
    model = fit_whitening(vectors(spark, rows), 2)
    whitened_df = whiten(vectors(spark, rows), model)
    assert model.n == len(rows) and values(whitened_df, "whitened") == [([],)] * len(
        rows
    )
    assert covariance_identity_error(whitened_df) == 0
