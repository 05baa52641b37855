"""Hourly output per production line, updated incrementally from the booking stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkpi.functions.clock import utc_hour
from plantkpi.operators import master_data
from plantkpi.operators.bookings import MatchMode, filter_complete_bookings
from plantkpi.operators.keys import sum_by
from plantkpi.sources.landing import LandingZone
from plantkpi.sources.warehouse import DAY_COLUMN, Warehouse
from plantkpi.streaming.incremental import add_to_totals, resolve_version_changes
from plantkpi.streaming.live_table import STATIONS_PER_SHARD, LiveTable
from plantkpi.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

OUTPUT_TABLE = "live_line_output"
LEDGER_TABLE = "live_line_output_ledger"

_TOTALS = LiveTable(OUTPUT_TABLE, f"line_id div {STATIONS_PER_SHARD}")
_HOUR_KEY = [DAY_COLUMN, "hour_start"]
_MEASURE_COLUMNS = ["total_production", "total_scrap", "total_rework"]


def stream_line_output_hourly(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update and return ``live_line_output``, the booking, scrap and rework counts per line and clock hour.

    Bookings are attributed to lines at processing time, so rebuild the table in a new output directory
    after stations are reassigned to other lines.
    """
    landing = LandingZone(spark, input_dir)
    state = MatchMode.ANY_CASE.state
    bookings_df = filter_complete_bookings(
        landing.stream("bookings", pace.files_per_batch)
    ).select(
        "id",
        "created_at",
        "station_id",
        DAY_COLUMN,
        utc_hour("date_of_booking").alias("hour_start"),
        F.expr("1 AS total_production"),
        F.expr(f"if({state} = 'scrap', 1, 0) AS total_scrap"),
        F.expr(f"if({state} = 'fail', 1, 0) AS total_rework"),
    )

    def process_batch(batch_df: DataFrame, warehouse: Warehouse) -> None:
        changes_df = resolve_version_changes(warehouse, LEDGER_TABLE, batch_df, ["id"])
        per_station_df = sum_by(
            changes_df, ["station_id", *_HOUR_KEY, "sign"], _MEASURE_COLUMNS
        )
        per_line_df = per_station_df.join(
            master_data.line_stations(landing.read("stations")), "station_id"
        )
        add_to_totals(
            warehouse,
            _TOTALS,
            per_line_df,
            ["line_id", *_HOUR_KEY],
            _MEASURE_COLUMNS,
            _with_good_quantity,
        )

    return (
        run_stream(bookings_df, OUTPUT_TABLE, process_batch, output_dir, pace)
        .read(OUTPUT_TABLE)
        .drop(DAY_COLUMN)
    )


def _with_good_quantity(totals: DataFrame) -> DataFrame:
    active_hours_df = totals.filter("total_production > 0")
    return active_hours_df.withColumn(
        "good_qty", F.expr("total_production - total_scrap - total_rework")
    )
