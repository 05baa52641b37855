"""Job that populates the five model result tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plantkpi.models import forecast, forest
from plantkpi.operators import anomalies
from plantkpi.operators.keys import STATION_DAY_KEY
from plantkpi.operators.overview import METRIC_COLUMNS
from plantkpi.plans.steps import run_concurrently, compute_control_totals
from plantkpi.plant import Plant
from plantkpi.settings import FORECAST_HOLDOUT, TODAY
from plantkpi.sources.schemas import MODEL_RESULT_SCHEMAS
from plantkpi.sources.scratch import materialize
from plantkpi.sources.warehouse import Warehouse

CONTROL_COLUMNS = {
    "zscore_results": "kpi_value",
    "iqr_results": "upper_bound",
    "ma_results": "ma_value",
    "forecast_results": "predicted",
    "iforest_results": "oee_pct",
}


def model_results_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Run five models on the same metrics, overwrite their result tables, and return row counts and control totals."""
    metrics_df = materialize(Plant(spark, input_dir).measures)
    models = {
        "iforest_results": partial(
            forest.isolation_forest, features=METRIC_COLUMNS, key=STATION_DAY_KEY
        ),
        "zscore_results": anomalies.kpi_zscores,
        "iqr_results": anomalies.kpi_fences,
        "ma_results": anomalies.kpi_moving_average,
        "forecast_results": partial(
            forecast.backtest_forecasts, test_from=today - FORECAST_HOLDOUT
        ),
    }
    with Warehouse(spark, output_dir) as warehouse:

        def write_results(name: str) -> None:
            warehouse.replace(
                name, validate_result_schema(models[name](metrics_df), name)
            )

        run_concurrently(spark, [partial(write_results, name) for name in models])
    return compute_control_totals(warehouse, CONTROL_COLUMNS)


def validate_result_schema(results_df: DataFrame, table_name: str) -> DataFrame:
    """Return ``results_df`` if it has the schema dashboards expect for ``table_name``; otherwise raise ValueError."""
    expected_schema = StructType.fromDDL(
        MODEL_RESULT_SCHEMAS[table_name]
    ).simpleString()
    actual_schema = results_df.schema.simpleString()
    if actual_schema != expected_schema:
        raise ValueError(
            f"{table_name} is declared as {expected_schema}, not {actual_schema}"
        )
    return results_df
