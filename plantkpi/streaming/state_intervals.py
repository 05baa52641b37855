"""Cleaned machine state history, updated incrementally from the state stream."""

from pyspark.sql import DataFrame, SparkSession

from plantkpi.functions.clock import SECONDS_PER_DAY
from plantkpi.operators import intervals
from plantkpi.sources.landing import LandingZone
from plantkpi.sources.warehouse import Warehouse
from plantkpi.streaming.live_table import StationSeries
from plantkpi.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

HISTORY_TABLE = "live_state_intervals"
PERIODS_PER_DAY = 6

_PERIOD_EXPR = f"floor(unix_seconds(event_time) / {SECONDS_PER_DAY // PERIODS_PER_DAY})"
_HISTORY = StationSeries(
    HISTORY_TABLE, intervals.HISTORY_KEY, _PERIOD_EXPR, PERIODS_PER_DAY, looks_ahead=1
)


def stream_close_state_intervals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update and return ``live_state_intervals``, the state history over all rows ingested so far.

    Intervals are recomputed for each station and four-hour period in the batch, and for the station's previous
    period, which may end with an open interval. Only shards containing a changed interval are rewritten.
    """
    landing = LandingZone(spark, input_dir)

    def process_batch(batch_df: DataFrame, warehouse: Warehouse) -> None:
        reports_df = intervals.state_reports(
            batch_df, landing.read("stations"), landing.read("machine_conditions")
        )
        _HISTORY.absorb(
            warehouse,
            reports_df,
            lambda df: intervals.close_intervals(intervals.merge_state_reports(df)),
        )

    stream_df = landing.stream("machine_condition_data", pace.files_per_batch)
    warehouse = run_stream(stream_df, HISTORY_TABLE, process_batch, output_dir, pace)
    return warehouse.read(HISTORY_TABLE).select(intervals.HISTORY_COLUMNS)
