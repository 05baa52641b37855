"""Scrap forecasts and drift alerts per station, updated incrementally from counter readings."""

from pyspark.sql import DataFrame, SparkSession

from plantkpi.operators import anomalies, production
from plantkpi.operators.keys import STATION_KEY, STATION_DAY_KEY, sum_by
from plantkpi.sources.landing import LandingZone
from plantkpi.sources.warehouse import Warehouse
from plantkpi.streaming.live_table import StationSeries
from plantkpi.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

ALERTS_TABLE = "live_scrap_alerts"

_ALERTS = StationSeries(
    ALERTS_TABLE, STATION_DAY_KEY, period="unix_date(production_day)", looks_back=2
)
_MEASURE_COLUMNS = ["total_production", "total_scrap"]


def stream_scrap_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update and return ``live_scrap_alerts``, each station's daily scrap rate, next-day prediction and alert.

    Each batch is added to the stored daily totals. A late reading affects its own day and the predictions
    for the station's next two days with data, so only those rows and the two preceding rows are read.
    """
    readings = LandingZone(spark, input_dir).stream(
        "quality_data", pace.files_per_batch
    )
    valid_df = readings.filter("station_id IS NOT NULL AND event_time IS NOT NULL")
    return run_stream(valid_df, ALERTS_TABLE, _update_alerts, output_dir, pace).read(
        ALERTS_TABLE
    )


def _update_alerts(readings: DataFrame, warehouse: Warehouse) -> None:
    def predict(totals_df: DataFrame) -> DataFrame:
        return anomalies.scrap_prediction(
            sum_by(totals_df, STATION_DAY_KEY, _MEASURE_COLUMNS),
            _ALERTS.looks_back,
            by=STATION_KEY,
        )

    _ALERTS.absorb(
        warehouse,
        production.aggregate_readings(readings).select(
            *STATION_DAY_KEY, *_MEASURE_COLUMNS
        ),
        predict,
    )
