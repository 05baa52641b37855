"""Daily OEE for the dashboard, updated incrementally from the booking and state streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkpi.operators import bookings, oee, states
from plantkpi.operators.keys import STATION_DAY_KEY
from plantkpi.operators.lookups import with_station_name
from plantkpi.sources.landing import LandingZone
from plantkpi.sources.warehouse import Warehouse
from plantkpi.streaming.incremental import add_to_totals, resolve_version_changes
from plantkpi.streaming.live_table import STATIONS_PER_SHARD, LiveTable
from plantkpi.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

OEE_TABLE = "live_oee"
LEDGER_TABLE = "live_oee_ledger"

_TOTALS = LiveTable(OEE_TABLE, f"station_id div {STATIONS_PER_SHARD}")
_VERSION_COLUMNS = ["id", "created_at", *STATION_DAY_KEY]
_MEASURE_COLUMNS = [
    "counted_rows",
    "total_bookings",
    "good_count",
    "productive_rows",
    "productive_us",
    "scheduled_us",
]


def stream_oee_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update and return ``live_oee``, the daily OEE over all rows ingested so far.

    The table stores the additive measures behind its rates. Each batch adds to them and retracts
    superseded versions, so a day never has to be re-aggregated from its fact rows.
    """
    landing = LandingZone(spark, input_dir)
    bookings_df = _booking_measures(landing.stream("bookings", pace.files_per_batch))
    states_df = _state_measures(
        landing.stream("machine_condition_data", pace.files_per_batch)
    )

    def with_rates(totals_df: DataFrame) -> DataFrame:
        daily_df = totals_df.filter("counted_rows > 0").withColumns(
            {
                "total_bookings": F.nullifzero("total_bookings"),
                "productive_us": F.expr("if(productive_rows > 0, productive_us, NULL)"),
            }
        )
        return with_station_name(oee.with_oee_rates(daily_df), landing.read("stations"))

    def process_batch(batch_df: DataFrame, warehouse: Warehouse) -> None:
        changes_df = resolve_version_changes(
            warehouse, LEDGER_TABLE, batch_df, ["id", "is_booking"]
        )
        add_to_totals(
            warehouse,
            _TOTALS,
            changes_df,
            STATION_DAY_KEY,
            _MEASURE_COLUMNS,
            with_rates,
        )

    stream_df = bookings_df.unionByName(states_df, allowMissingColumns=True).withColumn(
        "counted_rows", F.lit(1)
    )
    return (
        run_stream(stream_df, OEE_TABLE, process_batch, output_dir, pace)
        .read(OEE_TABLE)
        .select(oee.DAILY_COLUMNS)
    )


def _booking_measures(raw_df: DataFrame) -> DataFrame:
    return bookings.filter_complete_bookings(raw_df).selectExpr(
        *_VERSION_COLUMNS,
        "true AS is_booking",
        "1 AS total_bookings",
        "if(state = 'pass', 1, 0) AS good_count",
    )


def _state_measures(raw_df: DataFrame) -> DataFrame:
    duration_cols = oee.oee_duration_columns()
    durations_df = states.with_day_and_duration(
        states.filter_complete_states(raw_df)
    ).withColumns(duration_cols)
    return durations_df.selectExpr(
        *_VERSION_COLUMNS,
        "false AS is_booking",
        "int(productive_us IS NOT NULL) AS productive_rows",
        *duration_cols,
    )
