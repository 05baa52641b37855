"""Flow of serial-numbered units through the plant: per-unit routes and transit times between stations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantkpi.functions.clock import micros_between, time_bucket
from plantkpi.operators.bookings import MatchMode
from plantkpi.operators.lookups import join_salted
from plantkpi.operators.numbering import with_sum_before
from plantkpi.settings import slot_seconds
from plantkpi.sources.scratch import stored

UNIT_KEY = ["workorder_id", "serial_number_id"]
_STATION_PAIR_KEY = ["from_station_id", "to_station_id"]


def unit_traceability(bookings: DataFrame) -> DataFrame:
    """Return each unit's route, lead time, verdict, first defect and whether it changed station right after a defect."""
    sort_key = "struct(date_of_booking, id)"
    visits = (
        _with_previous_booking(bookings)
        .groupBy(*UNIT_KEY, "station_id")
        .agg(
            F.expr("count(*) AS bookings"),
            F.expr(
                f"collect_list(struct({sort_key}, station_id)) FILTER (WHERE NOT stays) AS arrivals"
            ),
            F.expr("min(date_of_booking) AS first_at"),
            F.expr("max(date_of_booking) AS last_at"),
            F.expr(f"max_by(state, {sort_key}) AS last_state"),
            F.expr("bool_or(state = 'scrap') AS scrapped"),
            F.expr(
                f"min(struct({sort_key}, station_id, failed_id)) FILTER (WHERE is_defect) AS defect"
            ),
            F.expr("bool_or(previous.is_defect AND NOT stays) AS escaped"),
        )
    )
    verdict_sql = """CASE WHEN bool_or(scrapped) THEN 'scrapped' WHEN bool_or(last_state = 'fail') THEN 'failed'
                      WHEN bool_and(last_state <=> 'pass') THEN 'good' ELSE 'unknown' END"""
    return visits.groupBy(*UNIT_KEY).agg(
        F.expr("sum(bookings) AS booking_count"),
        F.expr(
            "array_join(sort_array(flatten(collect_list(arrivals))).station_id, '>') AS route"
        ),
        F.expr("min(first_at) AS first_booked_at"),
        (micros_between("min(first_at)", "max(last_at)") / 1e6).alias(
            "lead_time_seconds"
        ),
        F.expr(f"{verdict_sql} AS verdict"),
        F.expr("min(defect).station_id AS first_defect_station_id"),
        F.expr("min(defect).failed_id AS first_failed_id"),
        F.expr("bool_or(escaped) IS TRUE AS escaped"),
    )


def station_flow_times(bookings: DataFrame) -> DataFrame:
    """Return move counts and transit time statistics for each ordered pair of stations.

    The exact median uses cumulative counts over narrow duration buckets, so no task sorts all moves of a pair.
    """
    moves = (
        _with_previous_booking(bookings)
        .filter("previous.station_id <> station_id")
        .selectExpr(
            *UNIT_KEY,
            "previous.station_id AS from_station_id",
            "station_id AS to_station_id",
            "unix_micros(date_of_booking) - unix_micros(previous.date_of_booking) AS us",
        )
    )
    moves = stored(moves)
    pair_stats = moves.groupBy(*_STATION_PAIR_KEY).agg(
        F.count("*").alias("move_count"),
        F.count_distinct(*UNIT_KEY).alias("unit_count"),
        F.expr("sum(CAST(us AS DECIMAL(18, 0))) / 1e6 / count(*) AS mean_seconds"),
        F.expr("max(us) / 1e6 AS max_seconds"),
    )
    outbound_count = F.sum("move_count").over(Window.partitionBy("from_station_id"))
    pair_stats = stored(
        pair_stats.withColumn("share_pct", 100 * F.col("move_count") / outbound_count)
    )

    duration_counts = moves.groupBy(*_STATION_PAIR_KEY, "us").agg(
        F.count("*").alias("n")
    )
    ranked = with_sum_before(
        duration_counts,
        _STATION_PAIR_KEY,
        F.floor(100 * F.log1p("us")),
        ["us"],
        "n",
        "quicker",
    )
    pair_counts = pair_stats.select(
        F.struct(*_STATION_PAIR_KEY).alias("leg"), "move_count"
    )
    ranked = join_salted(
        ranked.withColumn("leg", F.struct(*_STATION_PAIR_KEY)),
        pair_counts,
        "leg",
        ["us"],
        "inner",
    )
    median_rows = ranked.filter(
        "2 * quicker <= move_count AND move_count <= 2 * (quicker + n)"
    )
    return pair_stats.join(
        median_rows.groupBy(*_STATION_PAIR_KEY).agg(
            F.expr("avg(us) / 1e6 AS median_seconds")
        ),
        _STATION_PAIR_KEY,
    ).select(
        *_STATION_PAIR_KEY,
        "move_count",
        "unit_count",
        "share_pct",
        "mean_seconds",
        "median_seconds",
        "max_seconds",
    )


def _with_previous_booking(bookings: DataFrame) -> DataFrame:
    """Add the unit's ``previous`` booking and a ``stays`` flag that is true if the station is unchanged.

    Placeholder serial numbers can cause heavy skew, so bookings are ordered within time slots first.
    Only the first and last row of each slot go through the unit-wide window.
    """
    state_sql = MatchMode.TRIMMED_ANY_CASE.state
    unit_bookings = bookings.dropna(subset=UNIT_KEY).selectExpr(
        *UNIT_KEY,
        "id",
        "station_id",
        "date_of_booking",
        "failed_id",
        f"{state_sql} AS state",
    )
    unit_bookings = unit_bookings.withColumn(
        "is_defect", F.col("state").isin("fail", "scrap")
    )
    slot = time_bucket("date_of_booking", slot_seconds(bookings.sparkSession))
    slot_window, unit_window = (
        Window.partitionBy(*UNIT_KEY, *extra_keys).orderBy("date_of_booking", "id")
        for extra_keys in ([slot], [])
    )
    previous = F.lag(F.struct("station_id", "date_of_booking", "is_defect"))

    bucketed = unit_bookings.withColumns(
        {
            "previous": previous.over(slot_window),
            "next_id": F.lead("id").over(slot_window),
        }
    )
    boundary_rows = bucketed.filter("previous IS NULL OR next_id IS NULL").withColumn(
        "across", previous.over(unit_window)
    )
    first_in_slot = (
        boundary_rows.filter("previous IS NULL")
        .drop("previous")
        .withColumnRenamed("across", "previous")
    )
    with_previous = bucketed.filter("previous IS NOT NULL").unionByName(first_in_slot)
    return with_previous.withColumn(
        "stays", F.expr("previous.station_id <=> station_id")
    )
