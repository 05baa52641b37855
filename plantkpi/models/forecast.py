"""Daily OEE forecasts per station, using only data from earlier days."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plantkpi.functions.exact import zero_if_negligible
from plantkpi.sources.scratch import materialize

# Features of the learned correction to a station's baseline, and the L2 penalty on their coefficients.
CORRECTION_FEATURES = ("1", "usual / 100", "recent - usual", "previous - usual")
RIDGE_PENALTY = 1.0
IRLS_ITERATIONS = 2
SMALL_ERROR_POINTS = 3.0


def backtest_forecasts(
    daily_oee: DataFrame, test_from: date, recent_days: int = 3
) -> DataFrame:
    """Backtest last-value, moving-average and linear-trend forecasts from ``test_from`` onward, with error metrics.

    A day is forecast only if its station has at least two earlier values.
    """
    station_window = _station_window()
    history_window = _trailing_window()
    day_offset = F.datediff("production_day", F.lit(test_from))
    slope = F.regr_slope("actual", day_offset).over(history_window)
    forecasts = {
        "last_value": F.lag("actual").over(station_window),
        "moving_mean": F.avg("actual").over(_trailing_window(recent_days)),
        "linear_trend": F.regr_intercept("actual", day_offset).over(history_window)
        + slope * day_offset,
    }
    test_df = (
        _oee_series(daily_oee)
        .withColumns({**forecasts, "earlier_days": F.count("*").over(history_window)})
        .filter(F.col("production_day") >= test_from)
        .filter("earlier_days >= 2")
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in forecasts)
    return _with_error_metrics(
        test_df.selectExpr(
            "*", f"stack({len(forecasts)}, {stack_args}) AS (model_name, predicted)"
        )
    )


def regression_forecast(daily_oee: DataFrame, test_from: date) -> DataFrame:
    """Forecast days from ``test_from`` onward with one robust regression trained on all stations' earlier days.

    The model corrects a station's long-term baseline using its recent level. Both are medians, since a single
    bad day is a poor predictor of the next. With less training data, the correction shrinks towards zero.
    """
    # Clip at zero: invalid durations can make OEE strongly negative, which would give that day undue leverage.
    series = _oee_series(daily_oee).withColumn("label", F.expr("greatest(actual, 0D)"))
    features = {
        "usual": F.percentile("label", 0.5).over(_trailing_window(30)),
        "recent": F.percentile("label", 0.5).over(_trailing_window(5)),
        "previous": F.lag("label").over(_station_window()),
    }
    features_df = materialize(
        series.withColumns(features).filter("previous IS NOT NULL")
    )
    is_test = F.col("production_day") >= test_from

    predicted = F.col("usual")
    # IRLS: weighting each day by the inverse of its previous residual approximates an absolute error loss.
    for _ in range(IRLS_ITERATIONS):
        weight = 1 / F.greatest(
            F.abs(predicted - F.col("label")), F.lit(SMALL_ERROR_POINTS)
        )
        predicted = F.col("usual") + _fit_correction(
            features_df.filter(~is_test).withColumn("weight", weight)
        )
    forecasts = {"model_name": F.lit("robust_regression"), "predicted": predicted}
    return _with_error_metrics(features_df.filter(is_test).withColumns(forecasts))


def _fit_correction(train_df: DataFrame) -> Column:
    """Fit a weighted ridge regression to the baseline's residuals by solving the normal equations.

    Coefficients are rounded to nine decimal places, since their low-order bits depend on summation order.
    """
    columns = (*CORRECTION_FEATURES, "label - usual")
    sum_exprs = [
        f"zeroifnull(sum(weight * ({row}) * ({column})))"
        for row in CORRECTION_FEATURES
        for column in columns
    ]
    moments = np.reshape(
        train_df.selectExpr(*sum_exprs).first()[:], (len(CORRECTION_FEATURES), -1)
    )
    coefs = np.linalg.solve(
        moments[:, :-1] + RIDGE_PENALTY * np.eye(len(CORRECTION_FEATURES)),
        moments[:, -1],
    )
    return F.expr(
        " + ".join(
            f"{coef:.9f}D * ({term})"
            for coef, term in zip(coefs, CORRECTION_FEATURES, strict=True)
        )
    )


def _oee_series(daily_oee: DataFrame) -> DataFrame:
    return daily_oee.filter("oee_pct IS NOT NULL").selectExpr(
        "production_day",
        "string(station_id) AS station_id",
        "station_name",
        "oee_pct AS actual",
    )


def _station_window() -> WindowSpec:
    return Window.partitionBy("station_id").orderBy("production_day")


def _trailing_window(days: int | None = None) -> WindowSpec:
    return _station_window().rowsBetween(
        Window.unboundedPreceding if days is None else -days, -1
    )


def _with_error_metrics(forecasts: DataFrame) -> DataFrame:
    """Add MAE and MAPE per station and model, and select the output columns."""
    model_window = Window.partitionBy("station_id", "model_name")
    abs_error_sql = "abs(actual - predicted)"
    metrics = {
        "mae": F.avg(F.expr(abs_error_sql)).over(model_window),
        "mape": F.avg(F.expr(f"try_divide(100 * {abs_error_sql}, abs(actual))")).over(
            model_window
        ),
    }
    return forecasts.withColumns(metrics).select(
        "production_day",
        "station_id",
        "station_name",
        "model_name",
        "actual",
        *(zero_if_negligible(name).alias(name) for name in ("predicted", *metrics)),
    )
