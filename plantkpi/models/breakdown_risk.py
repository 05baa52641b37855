"""Predict the probability that a station breaks down on its next working day."""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantkpi.models.linear import fit_linear_term
from plantkpi.operators.keys import STATION_DAY_KEY
from plantkpi.operators.states import with_day_and_duration
from plantkpi.sources.scratch import materialize


def breakdown_risk(
    states: DataFrame, test_from: date, breakdown_label: str = "Breakdown"
) -> DataFrame:
    """Score working days from ``test_from`` onward with a logistic regression trained on earlier days.

    A working day is a station-day with staged states. Features come from the station's earlier working
    days, so its first day is not scored. If the training set has only one class, the risk is constant.
    """
    station_days = (
        with_day_and_duration(states)
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.count_if(F.col("condition_type") == breakdown_label).alias("breakdowns"),
            F.count("*").alias("events"),
        )
        .withColumn("label", F.expr("double(breakdowns > 0)"))
    )
    station_window = Window.partitionBy("station_id").orderBy("production_day")
    history_window = station_window.rowsBetween(Window.unboundedPreceding, -1)
    # Additive smoothing (0.5 breakdowns over one extra day) keeps the log finite and stabilises short histories.
    smoothed_day_count = F.count("*").over(history_window) + 1
    features = {
        "log_breakdown_rate": F.log(
            (F.sum("breakdowns").over(history_window) + 0.5) / smoothed_day_count
        ),
        "breakdown_day_share": (F.sum("label").over(history_window) + 0.5)
        / smoothed_day_count,
        "log_recent_breakdowns": F.log1p(
            F.avg("breakdowns").over(station_window.rowsBetween(-3, -1))
        ),
        "log_activity": F.log(F.avg("events").over(history_window)),
    }
    features_df = materialize(
        station_days.withColumns(features).filter("log_activity IS NOT NULL")
    )
    is_test = F.col("production_day") >= test_from
    train_df = features_df.filter(~is_test)

    n_examples, n_positives = train_df.selectExpr(
        "count(*)", "count_if(breakdowns > 0)"
    ).first()
    risk = F.lit((n_positives + 1) / (n_examples + 2))
    if 0 < n_positives < n_examples:
        # With so few features, Newton's method needs far fewer passes than gradient descent.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=0.01, tol=1e-4
        )
        log_odds = fit_linear_term(estimator, train_df, list(features))
        risk = 1 / (1 + F.exp(-log_odds))
    return features_df.filter(is_test).select(
        *STATION_DAY_KEY,
        F.expr("breakdowns > 0 AS had_breakdown"),
        risk.alias("breakdown_risk")
    )
