"""Station-level anomaly detection, forecasting and clustering reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plantkpi.models import (
    baseline,
    breakdown_risk,
    change_points,
    clusters,
    forecast,
    forest,
    precursors,
    weibull,
)
from plantkpi.operators import anomalies
from plantkpi.operators.keys import STATION_DAY_KEY
from plantkpi.operators.overview import METRIC_COLUMNS
from plantkpi.plant import Plant
from plantkpi.settings import FORECAST_HOLDOUT, RISK_HOLDOUT, TODAY


def station_day_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the anomaly model features: OEE, defect rate, downtime, MTBF and MTTR per station and day."""
    return Plant(spark, input_dir).measures


def kpi_zscores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the z-score of each daily metric relative to its station's baseline."""
    return anomalies.kpi_zscores(Plant(spark, input_dir).measures)


def kpi_iqr(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each daily metric against its station's interquartile range (IQR) fences."""
    return anomalies.kpi_fences(Plant(spark, input_dir).measures)


def kpi_moving_average(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each daily metric's deviation from the moving average of its station's last eight values."""
    return anomalies.kpi_moving_average(Plant(spark, input_dir).measures)


def isolation_forest_anomalies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a multivariate anomaly score per station-day, based on all five metrics."""
    return forest.isolation_forest(
        Plant(spark, input_dir).measures, METRIC_COLUMNS, STATION_DAY_KEY
    )


def clipped_oee_baseline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each station's baseline OEE excluding outlier days, and identify the excluded days."""
    return baseline.clipped_oee_baseline(Plant(spark, input_dir).daily_oee)


def oee_forecast_backtest(
    spark: SparkSession, input_dir: str, today: date = TODAY
) -> DataFrame:
    """Backtest three baseline OEE forecasting methods per station on the week before ``today``."""
    return forecast.backtest_forecasts(
        Plant(spark, input_dir).daily_oee, today - FORECAST_HOLDOUT
    )


def oee_forecast_learned(
    spark: SparkSession, input_dir: str, today: date = TODAY
) -> DataFrame:
    """Forecast OEE one day ahead for the week before ``today``, using a model trained on earlier data."""
    return forecast.regression_forecast(
        Plant(spark, input_dir).daily_oee, today - FORECAST_HOLDOUT
    )


def breakdown_risk_model(
    spark: SparkSession, input_dir: str, today: date = TODAY
) -> DataFrame:
    """Return predicted breakdown probabilities and actual outcomes for the two weeks before ``today``."""
    return breakdown_risk.breakdown_risk(
        Plant(spark, input_dir).states, today - RISK_HOLDOUT
    )


def station_loss_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group stations into four clusters by time-loss profile, since similar stations may need the same fixes."""
    return clusters.cluster_stations(
        clusters.loss_profiles(Plant(spark, input_dir).states)
    )


def breakdown_weibull_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each station's Weibull failure pattern (wear-out or random) and service interval in run hours."""
    return weibull.fit_weibull(
        weibull.lifetimes_between_failures(Plant(spark, input_dir).state_history)
    )


def breakdown_precursors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mine frequent stop sequences from the day before each breakdown, for maintenance to investigate."""
    return precursors.mine_frequent_patterns(
        precursors.breakdown_histories(Plant(spark, input_dir).stops)
    )


def oee_change_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Segment each station's daily OEE at sustained level shifts, ignoring single-day outliers."""
    return change_points.detect_level_segments(
        Plant(spark, input_dir).daily_oee, "oee_pct"
    )
