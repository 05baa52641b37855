"""Streaming version of the strict bookings load, with an audit of every row's outcome."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantkpi.functions.clock import utc_day
from plantkpi.operators.bookings import VALIDATED_BOOKING_KEY, validate_bookings
from plantkpi.operators.repeats import split_duplicate_candidates
from plantkpi.sources.landing import LandingZone
from plantkpi.sources.scratch import materialize, scratch_scope, stored
from plantkpi.sources.warehouse import COMPRESSION, DAY_COLUMN, Warehouse
from plantkpi.streaming.incremental import resolve_version_changes
from plantkpi.streaming.live_table import IDS_PER_SHARD, LiveTable
from plantkpi.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

LOADED_TABLE = "live_bookings"
QUARANTINE_TABLE = "live_bookings_set_aside"
LEDGER_TABLE = "live_bookings_ledger"

_LOADED = LiveTable(LOADED_TABLE, f"booking_id div {IDS_PER_SHARD}")
_QUARANTINE = LiveTable(QUARANTINE_TABLE, _LOADED.shard, by_day=False)
_LEDGER = LiveTable(LEDGER_TABLE, _LOADED.shard, by_day=False)


def stream_booking_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Load valid, deduplicated bookings and return input row counts per landing day and outcome.

    ``live_bookings`` holds the loaded rows, partitioned by day, and a ledger tracks the ``created_at`` used to
    rank versions. All other rows are quarantined in ``live_bookings_set_aside`` with a ``reason`` and ``copies`` count.
    """
    landing = LandingZone(spark, input_dir)

    def process_batch(batch_df: DataFrame, warehouse: Warehouse) -> None:
        validated_df = validate_bookings(
            batch_df, landing.read("stations"), landing.read("work_orders")
        )
        with scratch_scope():
            _load_batch(stored(validated_df, COMPRESSION), warehouse)

    warehouse = run_stream(
        landing.stream("bookings", pace.files_per_batch),
        LOADED_TABLE,
        process_batch,
        output_dir,
        pace,
    )
    loaded_df = warehouse.read(LEDGER_TABLE).selectExpr(
        "created_at", "'loaded' AS outcome", "sign AS copies"
    )
    quarantine_df = warehouse.read(QUARANTINE_TABLE).selectExpr(
        "created_at", "reason AS outcome", "copies"
    )
    return (
        loaded_df.unionByName(quarantine_df)
        .groupBy(utc_day("created_at").alias("landed_day"), "outcome")
        .agg(F.sum("copies").alias("row_count"))
        .filter("row_count > 0")
    )


def _load_batch(validated_df: DataFrame, warehouse: Warehouse) -> None:
    """Deduplicate the batch against the ledger, loading each earliest valid version and quarantining the rest.

    Only rows whose ID may be duplicated in the batch or the ledger are shuffled for comparison. Exact duplicates
    are first collapsed into a count, so a booking has at most one row per landing time.
    """
    validated_df = validated_df.withColumn(DAY_COLUMN, utc_day("date_of_booking"))
    columns = validated_df.drop("reason", "created_at").columns
    ledger_df = (
        _LEDGER.near(warehouse, validated_df) if LEDGER_TABLE in warehouse else None
    )
    unique_df, candidates_df = split_duplicate_candidates(
        validated_df, "booking_id", others=ledger_df
    )
    unique_df = unique_df.selectExpr("*", "1L AS copies", "reason IS NULL AS competes")
    row_num = F.row_number().over(
        Window.partitionBy(*VALIDATED_BOOKING_KEY).orderBy(
            F.asc_nulls_first("reason"), "created_at"
        )
    )
    candidates_df = candidates_df.groupBy(validated_df.columns).agg(
        F.count("*").alias("copies")
    )
    candidates_df = materialize(
        candidates_df.withColumn("competes", F.isnull("reason") & (row_num == 1))
    )

    versions_df = (
        unique_df.unionByName(candidates_df)
        .filter("competes")
        .select(*VALIDATED_BOOKING_KEY, "created_at", DAY_COLUMN)
    )
    changes_df = resolve_version_changes(
        warehouse, LEDGER_TABLE, versions_df, VALIDATED_BOOKING_KEY, may_repeat=False
    )
    _, accepted_df = split_duplicate_candidates(
        changes_df.filter("sign = 1"), "booking_id", others=candidates_df
    )
    resolved_df = candidates_df.join(
        accepted_df.select(*VALIDATED_BOOKING_KEY, "sign"),
        VALIDATED_BOOKING_KEY,
        "left",
    )
    resolved_df = resolved_df.withColumn(
        "wins", F.expr("competes AND sign IS NOT NULL")
    ).drop("sign")
    resolved_df = resolved_df.unionByName(
        unique_df.withColumn("wins", F.col("competes"))
    )
    quarantine_exprs = [
        "created_at",
        "coalesce(reason, 'repeat') AS reason",
        "copies - int(wins) AS copies",
    ]
    quarantine_df = resolved_df.selectExpr(*columns, *quarantine_exprs).filter(
        "copies > 0"
    )

    if LOADED_TABLE in warehouse:
        retractions_df = changes_df.filter("sign = -1")
        superseded_df = _LOADED.near(warehouse, retractions_df).join(
            retractions_df.drop(DAY_COLUMN), VALIDATED_BOOKING_KEY
        )
        quarantine_df = quarantine_df.union(
            superseded_df.selectExpr(*columns, "created_at", "'repeat'", "1L")
        )
        _LOADED.revise(
            warehouse,
            retractions_df,
            VALIDATED_BOOKING_KEY,
            superseded_df.select(columns).limit(0),
        )
    _LOADED.append(warehouse, resolved_df.filter("wins").select(columns))
    _QUARANTINE.append(warehouse, quarantine_df)
