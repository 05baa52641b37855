"""Tests for models and estimates using reference implementations, synthetic data and held-out days."""

import math
import statistics
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from plantkpi.definitions import load_sql_definitions
from plantkpi.models.baseline import clipped_oee_baseline
from plantkpi.models.breakdown_risk import breakdown_risk
from plantkpi.models.clusters import cluster_stations
from plantkpi.models.forecast import backtest_forecasts, regression_forecast
from plantkpi.models.forest import isolation_forest, expected_path_length
from plantkpi.models.sampling import draw_samples
from plantkpi.plant import Plant
from plantkpi.reports import mart, predictive
from plantkpi.sources.scratch import materialize
from tests.building import at, condition_rows, create_df, state, station, values
from tests.comparing import assert_same_rows, run_sql

DAILY_OEE_SCHEMA = (
    "production_day DATE, station_id BIGINT, station_name STRING, oee_pct DOUBLE"
)
POINTS_SCHEMA = "id BIGINT, x DOUBLE, y DOUBLE"


def daily_oee(spark, series: dict[int, list]):
    rows = [
        (at(days=day).date(), id, "Press", value)
        for id, days in series.items()
        for day, value in enumerate(days)
    ]
    return create_df(spark, DAILY_OEE_SCHEMA, rows)


def run_sql_definition(name: str, input_dir: str) -> pd.DataFrame:
    return run_sql(load_sql_definitions()[name], input_dir).to_pandas()


@pytest.mark.parametrize("population", [30, 2000, 200_000])
def test_samples_are_full_size_unbiased_and_independent_of_partitioning(
    spark, population
):
    def sample_ids(num_partitions: int) -> list[tuple]:
        df = spark.range(population, numPartitions=num_partitions)
        return values(
            draw_samples(df, ["id"], population, samples=40, size=50, seed=3),
            "sample",
            "id",
        )

    sampled = sample_ids(2)
    assert sampled == sample_ids(5)
    assert len(set(sampled)) == 40 * min(50, population)
    assert statistics.mean(id + 0.5 for _, id in sampled) == pytest.approx(
        population / 2, rel=0.05
    )


def mean_path_lengths(points: np.ndarray, num_trees: int) -> np.ndarray:
    rng = np.random.default_rng(5)
    path_sums = np.zeros(len(points))

    def split_node(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        if depth == 8 or len(sample) == 1:
            path_sums[indices] += depth + expected_path_length(len(sample))
            return
        axis = rng.integers(points.shape[1])
        threshold = rng.uniform(sample[:, axis].min(), sample[:, axis].max())
        for op in (np.less, np.greater_equal):
            split_node(
                sample[op(sample[:, axis], threshold)],
                indices[op(points[indices, axis], threshold)],
                depth + 1,
            )

    for _ in range(num_trees):
        split_node(rng.permutation(points)[:256], np.arange(len(points)), 0)
    return path_sums / num_trees


def test_isolation_forest_matches_reference_and_detects_injected_outliers(spark):
    points = np.vstack(
        [[[9, 9], [-8, 7]], np.random.default_rng(1).normal(size=(1000, 2))]
    )
    df = create_df(
        spark,
        POINTS_SCHEMA,
        [(id, *point) for id, point in enumerate(points.tolist())]
        + [(9999, None, 0.0)],
    )
    scored = values(
        isolation_forest(df, ["x", "y"], ["id"]), "id", "anomaly_score", "is_anomaly"
    )

    scores = np.array([score for _, score, _ in scored[:-1]])
    assert (
        np.abs(
            scores - 2 ** (-mean_path_lengths(points, 300) / expected_path_length(256))
        ).max()
        < 0.05
    )
    assert set(np.argsort(scores)[-2:]) == {0, 1}
    assert [flag for *_, flag in scored[:-1]] == (scores > 0.6).tolist()
    assert scored[-1] == (9999, None, False)
    rescored_df = isolation_forest(df.repartition(3), ["x", "y"], ["id"])
    assert values(rescored_df, "id", "anomaly_score", "is_anomaly") == scored


@pytest.mark.parametrize(("complete", "score"), [(1, None), (2, 0.5), (9, 0.5)])
def test_isolation_forest_flags_no_anomalies_in_identical_rows(spark, complete, score):
    scored_df = isolation_forest(
        create_df(spark, POINTS_SCHEMA, [(id, 1.0, 2.0) for id in range(complete)]),
        ["x", "y"],
        ["id"],
    )
    assert (
        values(scored_df, "anomaly_score", "is_anomaly")
        == [(pytest.approx(score), False)] * complete
    )


def reference_clip(series: list) -> list[tuple]:
    non_null = {day: value for day, value in enumerate(series) if value is not None}
    inliers, removed, iteration = dict(non_null), {}, 0
    while inliers:
        mean, std = statistics.mean(inliers.values()), (
            statistics.stdev(inliers.values()) if len(inliers) > 1 else None
        )
        outliers = [
            day for day, value in inliers.items() if std and abs(value - mean) > 3 * std
        ]
        if not outliers:
            break
        iteration += 1
        removed |= dict.fromkeys(outliers, iteration)
        inliers = {day: value for day, value in inliers.items() if day not in removed}
    return [
        (value, removed.get(day), pytest.approx(mean), pytest.approx(std))
        for day, value in non_null.items()
    ]


def test_sigma_clipping_matches_iterative_reference(spark):
    series = {
        1: [70.0, 70.01] * 15 + [-(4.0**power) for power in range(1, 14)],
        2: [55.55] * 12 + [None, 3.0],
        3: [42.0],
        4: [None],
        5: [50.0] * 17 + [47.0, 53.0],
        6: np.round(60 + np.random.default_rng(2).standard_cauchy(200), 2).tolist(),
    }
    result_df = clipped_oee_baseline(daily_oee(spark, series))
    actual = values(result_df, "station_id", *result_df.drop("station_id").columns)
    assert [row[2:] for row in actual] == [
        row for days in series.values() for row in reference_clip(days)
    ]
    assert max(row[3] or 0 for row in actual) >= 10


def test_baseline_forecasts_use_calendar_days(spark):
    forecasts_df = backtest_forecasts(
        daily_oee(spark, {1: [10.0, 20.0, None, None, 0.0]}), at().date()
    )
    assert values(forecasts_df, "model_name", "predicted", "mae", "mape") == [
        ("last_value", 20.0, 20.0, None),
        ("linear_trend", pytest.approx(50), pytest.approx(50), None),
        ("moving_mean", 15.0, 15.0, None),
    ]


def test_regression_forecast_beats_naive_baseline_without_data_leakage(
    spark, sample_dir
):
    history_df = materialize(Plant(spark, sample_dir).daily_oee)
    test_from = date(2025, 2, 3)
    changed_from = date(2025, 2, 6)
    forecasts_df = regression_forecast(history_df, test_from)

    actuals = (
        history_df.toPandas().dropna(subset="oee_pct").sort_values("production_day")
    )
    naive_errors = (
        actuals.groupby("station_id")
        .oee_pct.diff()[actuals.production_day >= test_from]
        .dropna()
        .abs()
    )
    errors = [
        abs(actual - predicted)
        for actual, predicted in values(forecasts_df, "actual", "predicted")
    ]
    assert len(errors) == len(naive_errors)
    assert statistics.mean(errors) < 0.9 * naive_errors.mean()

    day = F.col("production_day")
    perturbed_df = history_df.withColumn(
        "oee_pct", history_df.oee_pct / F.when(day >= changed_from, 2).otherwise(1)
    )
    forecast_pair = (forecasts_df, regression_forecast(perturbed_df, test_from))
    assert_same_rows(
        *(
            df.where(day <= changed_from).select("station_id", day, "predicted")
            for df in forecast_pair
        )
    )


def test_regression_forecast_falls_back_to_running_median_without_training_data(spark):
    forecasts_df = regression_forecast(
        daily_oee(spark, {1: [10.0, 30.0, 50.0], 2: [None, None, 5.0]}),
        at(days=1).date(),
    )
    assert values(forecasts_df, "station_id", "predicted") == [("1", 10.0), ("1", 20.0)]


@pytest.mark.parametrize(
    ("training_rows", "tolerance"), [(1, 1.4), (49, 0.3), (50, 0.3)]
)
def test_robust_regression_tracks_linear_trend_across_training_sizes(
    spark, training_rows, tolerance
):
    trend_df = daily_oee(spark, {1: [20.0 + day for day in range(training_rows + 2)]})
    forecasts_df = regression_forecast(trend_df, at(days=training_rows + 1).date())
    expected = pytest.approx(21 + training_rows, abs=tolerance)
    assert values(forecasts_df, "model_name", "predicted") == [
        ("robust_regression", expected)
    ]


def test_regression_forecast_is_exact_for_constant_series(spark):
    forecasts_df = regression_forecast(
        daily_oee(spark, dict.fromkeys(range(5), [87.5] * 20)), at(days=19).date()
    )
    assert (
        values(forecasts_df, "model_name", "predicted")
        == [("robust_regression", pytest.approx(87.5))] * 5
    )


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_breakdown_risk_holdout_auc_is_comparable_to_historical_rate_baseline(
    spark, sample_dir
):
    states = run_sql_definition("counted_states", sample_dir).assign(
        breakdowns=lambda df: df.condition_type == "Breakdown"
    )
    daily = states.groupby(
        ["station_id", "production_day"], as_index=False
    ).breakdowns.sum()
    daily["rate"] = daily.groupby("station_id").breakdowns.transform(
        lambda counts: counts.expanding().mean().shift()
    )
    daily = daily[daily.production_day >= date(2025, 1, 27)].dropna()

    scored = daily.merge(
        predictive.breakdown_risk_model(spark, sample_dir).toPandas(), how="outer"
    )
    assert len(scored) == len(daily)
    assert (scored.had_breakdown == (scored.breakdowns > 0)).all()
    assert scored.breakdown_risk.between(0, 1).all()
    labels = scored.had_breakdown
    assert area_under_curve(labels, scored.breakdown_risk) > max(
        0.6, area_under_curve(labels, scored.rate) - 0.02
    )


def test_breakdown_risk_is_constant_without_positive_training_labels(spark, land):
    states = [
        state(day, at(days=day), 60, "Breakdown" if day == 3 else None)
        for day in range(5)
    ]
    risk_df = breakdown_risk(
        Plant(spark, land(machine_condition_data=states)).states, at(days=3).date()
    )
    assert values(risk_df, "had_breakdown", "breakdown_risk") == [
        (False, 0.25),
        (True, 0.25),
    ]


def test_breakdown_risk_handles_constant_features_and_perfect_separation(spark, land):
    labels = {1: "Breakdown", 2: "Running"}
    states = [
        state(10 * id + day, at(days=day), 60, labels[id], station_id=id)
        for id in labels
        for day in range(6)
    ]
    risk_df = breakdown_risk(
        Plant(spark, land(machine_condition_data=states)).states, at(days=5).date()
    )
    (_, failing_risk), (_, healthy_risk) = values(
        risk_df, "station_id", "breakdown_risk"
    )
    assert 0 <= healthy_risk < 0.2 < 0.8 < failing_risk <= 1


def best_kmeans_cost(points: np.ndarray, runs: int) -> float:
    rng = np.random.default_rng(0)
    best_cost = math.inf
    for _ in range(runs):
        centroids = rng.permutation(points)[:4]
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        best_cost = min(best_cost, distances.min(axis=1).sum())
    return best_cost


def assert_well_clustered(result: pd.DataFrame) -> None:
    features = result.drop(columns=["station_id", "cluster_id", "centre_distance"])
    centroids = features.groupby(result.cluster_id).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(
        result.centre_distance,
        distances[np.arange(len(result)), result.cluster_id],
        atol=1e-12,
    )
    assert (result.centre_distance - distances.min(axis=1)).max() <= 0.002
    assert (result.centre_distance**2).sum() <= 1.05 * best_kmeans_cost(
        features.to_numpy(), runs=20
    )


def test_loss_cluster_cost_is_close_to_best_kmeans_restart(spark, sample_dir):
    result = (
        predictive.station_loss_clusters(spark, sample_dir)
        .toPandas()
        .sort_values("station_id")
    )
    assert_well_clustered(result)

    labels = ["Breakdown", "Micro Stop", "Waiting", "Setup", "Part Shortage"]
    states = run_sql_definition("counted_states", sample_dir)
    losses = states[(states.us > 0) & states.condition_type.isin(labels)]
    durations = losses.pivot_table(
        "us", "station_id", "condition_type", "sum", fill_value=0
    )[labels]
    assert np.allclose(
        result.filter(like="_share"),
        durations.div(durations.sum(axis=1), axis=0),
        atol=1e-12,
    )


def test_clustering_converges_on_thousands_of_stations(spark):
    profiles = [
        (id, *row)
        for id, row in enumerate(
            np.random.default_rng(4).dirichlet([1, 2, 0.5], 5000).tolist()
        )
    ]
    profiles_df = create_df(
        spark, "station_id BIGINT, a DOUBLE, b DOUBLE, c DOUBLE", profiles
    )
    assert_well_clustered(cluster_stations(profiles_df).toPandas())


def test_rare_outlier_stations_form_singleton_clusters(spark):
    profiles_df = spark.range(20_000).selectExpr(
        "id AS station_id", "if(id < 3, id + 1, id / 1e7) / 3 AS share"
    )
    sizes_df = cluster_stations(profiles_df, starts=4).groupBy("cluster_id").count()
    assert values(sizes_df, "count") == [(1,), (1,), (1,), (19_997,)]


def test_weibull_fit_splits_lifetimes_at_failures_and_maximizes_likelihood(spark, land):
    run_hours = {0: 2, 2: 1, 10: 5, 20: 4, 30: 7}
    runs = [
        state(hour, at(hour), 3600 * duration) for hour, duration in run_hours.items()
    ]
    failures = [
        state(100 + hour, at(hour), 60, condition_id=10) for hour in (0, 10, 16, 17, 25)
    ]
    states = [*runs, *failures, state(200, at(), 1800, station_id=2)]
    input_dir = land(
        machine_condition_data=states,
        stations=[station(1), station(2)],
        machine_conditions=condition_rows(),
    )
    (*counts, shape, scale, b10), no_failure_row = values(
        predictive.breakdown_weibull_fit(spark, input_dir)
    )
    assert counts == [1, 3, 7.0] and no_failure_row == (2, 0, 0.5, None, None, None)
    assert math.exp(-((b10 / scale) ** shape)) == pytest.approx(0.9)

    def log_likelihood(k: float, s: float) -> float:
        return sum(math.log(k / s * (t / s) ** (k - 1)) for t in (3, 5, 4)) - sum(
            (t / s) ** k for t in (3, 5, 4, 7)
        )

    factors = (0.9999, 1, 1.0001)
    assert log_likelihood(shape, scale) == max(
        log_likelihood(shape * a, scale * b) for a in factors for b in factors
    )


def test_fewer_distinct_profiles_than_k_yields_one_cluster_per_profile(spark):
    df = create_df(
        spark,
        "station_id BIGINT, a DOUBLE, b DOUBLE",
        [(id, id % 2 / 2, 1 - id % 2 / 2) for id in range(9)],
    )
    assert set(values(cluster_stations(df), "a", "cluster_id", "centre_distance")) == {
        (0.0, 0, 0.0),
        (0.5, 1, 0.0),
    }


def test_approx_distinct_units_is_close_to_exact_count(spark, sample_dir):
    exact = run_sql(
        f"""SELECT site_id, date_trunc('week', production_day)::DATE AS production_week,
                   count(*) AS total_bookings, count(DISTINCT serial_number_id) AS units
            FROM ({load_sql_definitions()["counted_bookings"]}) LEFT JOIN stations ON stations.id = station_id
            WHERE serial_number_id IS NOT NULL GROUP BY GROUPING SETS ((1, 2), (1))""",
        sample_dir,
    ).to_pandas()
    joined = exact.merge(
        mart.approx_distinct_units(spark, sample_dir).toPandas(), how="outer"
    )
    assert len(joined) == len(exact)
    assert (
        (joined.distinct_units - joined.units).abs()
        <= np.maximum(0.03 * joined.units, 2)
    ).all()
