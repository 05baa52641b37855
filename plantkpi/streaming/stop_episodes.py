"""Stop episodes per station, updated incrementally from the state stream.

Deduplication uses a ledger table that holds the earliest version of each state ID. IDs never expire, so Spark's
state store, which lives on the executor heap by default, would have to hold the full history.

Streaming session windows are not used because they require a watermark, drop late rows and cannot split an
existing session. Instead, batch session windows are recomputed over only the affected range of stored stops.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkpi.functions.clock import utc_day
from plantkpi.operators import episodes, states
from plantkpi.operators.keys import STATION_KEY
from plantkpi.operators.lookups import join_lookup
from plantkpi.sources.landing import LandingZone
from plantkpi.sources.scratch import materialize
from plantkpi.sources.warehouse import DAY_COLUMN, SHARD_COLUMN, Warehouse
from plantkpi.streaming.incremental import resolve_version_changes
from plantkpi.streaming.live_table import STATIONS_PER_SHARD, LiveTable
from plantkpi.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

# Stops are partitioned by start day and episodes by end day. Every episode that overlaps a given timestamp
# is therefore in that day's partition or a later one, regardless of when it started.
STOPS = LiveTable("live_stops", f"station_id div {STATIONS_PER_SHARD}")
EPISODES = LiveTable("live_stop_episodes", STOPS.shard)
LEDGER_TABLE = "live_stops_ledger"

_STATE_COLUMNS = ["station_id", "date_from", "date_to", "condition_type"]
_GAP_INTERVAL = f"INTERVAL {episodes.EPISODE_GAP_SECONDS} SECONDS"


def stream_stop_episodes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update and return ``live_stop_episodes``, the stop episodes over all states ingested so far.

    Late data is never dropped. A late stop extends or merges stored episodes, and an earlier version of a stored
    stop supersedes it, which may shorten or split an episode. Only the shards around a change are read.
    """
    states_df = states.filter_complete_states(
        LandingZone(spark, input_dir).stream(
            "machine_condition_data", pace.files_per_batch
        )
    )
    versions = states_df.select("id", "created_at", *_STATE_COLUMNS)
    return (
        run_stream(versions, EPISODES.name, _apply_batch, output_dir, pace)
        .read(EPISODES.name)
        .drop(DAY_COLUMN)
    )


def _apply_batch(versions: DataFrame, warehouse: Warehouse) -> None:
    """Insert newly accepted stops, delete superseded ones and recompute the affected episodes."""
    if STOPS.name in warehouse and LEDGER_TABLE not in warehouse:
        raise FileNotFoundError(
            f"{LEDGER_TABLE} is missing. Rebuild {EPISODES.name} in a new output folder."
        )
    changes_df = _filter_stops(
        resolve_version_changes(
            warehouse, LEDGER_TABLE, versions, ["id"], ties=_STATE_COLUMNS
        )
    )
    inserts_df = changes_df.filter("sign = 1").drop("sign")
    if STOPS.name not in warehouse:
        STOPS.append(warehouse, inserts_df)
        EPISODES.append(warehouse, _build_episodes(inserts_df))
        return

    STOPS.revise(warehouse, changes_df, ["id"], inserts_df)

    ranges_df = changes_df.selectExpr(
        "station_id",
        f"date_from - {_GAP_INTERVAL} AS since",
        f"date_to + {_GAP_INTERVAL} AS until",
    )
    stale_df = materialize(
        _read_overlapping(
            warehouse, EPISODES, ranges_df, "episode_start", "episode_end"
        )
    )
    ranges_df = ranges_df.union(
        stale_df.select("station_id", "episode_start", "episode_end")
    )
    recomputed_df = materialize(
        _build_episodes(
            _read_overlapping(warehouse, STOPS, ranges_df, "date_from", "date_from")
        )
    )
    EPISODES.revise(
        warehouse,
        stale_df.unionByName(recomputed_df),
        ["station_id", "episode_start"],
        recomputed_df,
    )


def _filter_stops(versions: DataFrame) -> DataFrame:
    return versions.filter(episodes.is_stop()).withColumn(
        DAY_COLUMN, utc_day("date_from")
    )


def _build_episodes(stops_df: DataFrame) -> DataFrame:
    return episodes.stop_episodes(stops_df).withColumn(
        DAY_COLUMN, utc_day("episode_end")
    )


def _read_overlapping(
    warehouse: Warehouse,
    table: LiveTable,
    ranges_df: DataFrame,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Read rows overlapping their station's [min(since), max(until)] from a table partitioned by ``end_col``'s day."""
    ranges_df = ranges_df.groupBy(STATION_KEY).agg(
        F.min("since").alias("since"), F.max("until").alias("until")
    )
    min_days = (
        ranges_df.groupBy(F.expr(table.shard)).agg(F.min(utc_day("since"))).collect()
    )
    days = warehouse.day_releases(table.name)
    partitions = [
        f"{DAY_COLUMN}={day}/{SHARD_COLUMN}={shard}"
        for shard, min_day in min_days
        for day in days
        if day >= min_day
    ]
    existing_df = warehouse.read(table.name, partitions)
    joined_df = join_lookup(
        existing_df, ranges_df, "station_id", "inner", spread_by=start_col
    )
    return joined_df.filter(f"{end_col} >= since AND {start_col} <= until").select(
        existing_df.columns
    )
