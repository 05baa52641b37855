"""Anomaly detection on daily time series using z-scores, IQR bounds and moving averages.

The input has one row per ``production_day`` and ``by`` group, so window partition size is bounded by
the number of days rather than by data volume. With no ``by`` columns, the series covers the whole plant.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantkpi.functions.exact import zero_if_negligible, to_hundredths, percent, ratio
from plantkpi.operators.overview import METRIC_COLUMNS

_STATION_DAY_COLUMNS = ["production_day", "station_id", "station_name"]
_KPI_SERIES_KEYS = ["station_id", "kpi_name"]
_KPI_POINT_COLUMNS = [*_STATION_DAY_COLUMNS, "kpi_name", "kpi_value"]


def production_zscore_anomalies(
    daily_totals: DataFrame, threshold: float = 3, by: Sequence[str] = ()
) -> DataFrame:
    """Flag days whose production is more than ``threshold`` sample standard deviations from the mean."""
    return _with_zscore(daily_totals, "total_production", by).select(
        *by,
        "production_day",
        "total_production",
        F.expr("mean AS avg_production"),
        F.expr("std AS std_production"),
        F.expr("round(zscore, 2) AS z_score"),
        _anomaly_flag(f"abs(zscore) > {threshold}"),
    )


def production_iqr_anomalies(
    daily_totals: DataFrame, iqr_multiplier: float = 1.5, by: Sequence[str] = ()
) -> DataFrame:
    """Flag days whose production is more than ``iqr_multiplier`` times the IQR below Q1 or above Q3."""
    return _with_quartiles(daily_totals, "total_production", by).select(
        *by,
        "production_day",
        "total_production",
        "q1",
        "q3",
        F.expr("q3 - q1 AS iqr"),
        _anomaly_flag(_iqr_outlier_condition("total_production", iqr_multiplier)),
    )


def production_moving_average_anomalies(
    daily_totals: DataFrame,
    preceding: int = 7,
    threshold: float = 10_000,
    by: Sequence[str] = (),
) -> DataFrame:
    """Flag days whose production deviates from the moving average by more than ``threshold`` units.

    The window covers the current row and the ``preceding`` rows.
    """
    scaled_deviation = "total_production * recent_count - recent_sum"
    return _with_rolling_totals(daily_totals, "total_production", by, preceding).select(
        *by,
        "production_day",
        "total_production",
        F.expr("try_divide(recent_sum, recent_count) AS moving_avg"),
        ratio(scaled_deviation, "recent_count").alias("deviation"),
        _anomaly_flag(f"abs({scaled_deviation}) > {threshold} * recent_count"),
    )


def scrap_prediction(
    daily_totals: DataFrame,
    preceding: int = 2,
    alert_factor: float = 1.2,
    by: Sequence[str] = (),
) -> DataFrame:
    """Forecast the next scrap rate as the moving average of the rounded daily rates.

    The window covers the current row and the ``preceding`` rows. A day is flagged when its rate
    exceeds ``alert_factor`` times that average.
    """
    rates = daily_totals.withColumn(
        "scrap_rate_pct", percent("total_scrap", "total_production")
    )
    rates = rates.withColumn("basis_points", to_hundredths("scrap_rate_pct"))
    alert_condition = f"basis_points * recent_count > {alert_factor} * recent_sum"
    return _with_rolling_totals(rates, "basis_points", by, preceding).select(
        *by,
        "production_day",
        "total_production",
        "total_scrap",
        "scrap_rate_pct",
        ratio("recent_sum", "100 * recent_count").alias("predicted_scrap_rate_j1"),
        ratio("basis_points * recent_count - recent_sum", "100 * recent_count").alias(
            "deviation"
        ),
        F.expr(f"if({alert_condition}, 'SCRAP_ALERT', 'NORMAL') AS alert_flag"),
    )


def kpi_zscores(
    measures: DataFrame, warning: float = 2, critical: float = 3
) -> DataFrame:
    """Compute the z-score and severity of each daily value, per station and KPI."""
    return _with_zscore(_kpi_series(measures), "scaled", _KPI_SERIES_KEYS).select(
        *_KPI_POINT_COLUMNS,
        zero_if_negligible("zscore").alias("zscore"),
        _severity(f"abs(zscore) > {warning}", f"abs(zscore) > {critical}"),
    )


def kpi_fences(
    measures: DataFrame, warning: float = 1.5, critical: float = 3
) -> DataFrame:
    """Check each daily value against Tukey's inner and outer fences, per station and KPI."""
    return _with_quartiles(_kpi_series(measures), "scaled", _KPI_SERIES_KEYS).select(
        *_KPI_POINT_COLUMNS,
        F.expr(f"(q1 - {warning} * (q3 - q1)) / 100 AS lower_bound"),
        F.expr(f"(q3 + {warning} * (q3 - q1)) / 100 AS upper_bound"),
        _severity(
            _iqr_outlier_condition("scaled", warning),
            _iqr_outlier_condition("scaled", critical),
        ),
    )


def kpi_moving_average(
    measures: DataFrame,
    preceding: int = 7,
    warning_pct: float = 20,
    critical_pct: float = 40,
) -> DataFrame:
    """Compare each daily value with its moving average, per station and KPI.

    The window covers the current value and the ``preceding`` values.
    """
    deviations = _with_rolling_totals(
        _kpi_series(measures), "scaled", _KPI_SERIES_KEYS, preceding
    ).selectExpr(
        *_KPI_POINT_COLUMNS,
        "recent_sum / (100 * recent_count) AS ma_value",
        "try_divide(100 * (scaled * recent_count - recent_sum), recent_sum) AS deviation_pct",
    )
    return deviations.withColumn(
        "deviation_pct", zero_if_negligible("deviation_pct")
    ).select(
        "*",
        _severity(
            f"abs(deviation_pct) > {warning_pct}",
            f"abs(deviation_pct) > {critical_pct}",
        ),
    )


def _kpi_series(measures: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null KPI value. ``scaled`` holds it in hundredths to keep IQR bounds exact."""
    unpivoted = measures.unpivot(
        _STATION_DAY_COLUMNS, METRIC_COLUMNS, "kpi_name", "kpi_value"
    ).filter("kpi_value IS NOT NULL")
    return unpivoted.withColumn("scaled", to_hundredths("kpi_value"))


def _with_zscore(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*by).orderBy("production_day")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    with_stats = df.withColumns(
        {
            "mean": F.avg(value_col).over(window),
            "std": F.stddev_samp(value_col).over(window),
        }
    )
    return with_stats.withColumn(
        "zscore", F.expr(f"try_divide({value_col} - mean, std)")
    )


def _with_quartiles(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    quartiles = F.percentile(value_col, [0.25, 0.75]).over(Window.partitionBy(*by))
    return df.withColumn("quartiles", quartiles).selectExpr(
        "*", "quartiles[0] AS q1", "quartiles[1] AS q3"
    )


def _with_rolling_totals(
    df: DataFrame, value_col: str, by: Sequence[str], preceding: int
) -> DataFrame:
    window = (
        Window.partitionBy(*by)
        .orderBy("production_day")
        .rowsBetween(-preceding, Window.currentRow)
    )
    return df.withColumns(
        {
            "recent_sum": F.sum(value_col).over(window),
            "recent_count": F.count(value_col).over(window),
        }
    )


def _iqr_outlier_condition(value_col: str, iqr_multiplier: float) -> str:
    return f"{value_col} NOT BETWEEN q1 - {iqr_multiplier} * (q3 - q1) AND q3 + {iqr_multiplier} * (q3 - q1)"


def _anomaly_flag(condition: str) -> Column:
    return F.expr(f"if({condition}, 'ANOMALY', 'NORMAL') AS anomaly_flag")


def _severity(warning: str, critical: str) -> Column:
    return F.expr(
        f"CASE WHEN {critical} THEN 'critical' WHEN {warning} THEN 'warning' ELSE 'normal' END AS severity"
    )
