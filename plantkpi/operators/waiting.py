"""Root cause analysis of a station's waiting time, based on overlapping stops at other stations on its line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantkpi.functions.clock import time_bucket
from plantkpi.functions.exact import MICROS_PER_SECOND
from plantkpi.operators.lookups import join_lookup
from plantkpi.settings import slot_seconds
from plantkpi.sources.scratch import stored

# Total overlap of two arrays of disjoint intervals. In start order, each adds its part before the maximum end so far.
_OVERLAP_SQL = """aggregate(
    sort_array(waits || spans),
    struct(0L AS shared, bigint(NULL) AS reached),
    (sofar, span) -> struct(
        sofar.shared + if(sofar.reached > span.from_us, least(sofar.reached, span.to_us) - span.from_us, 0) AS shared,
        greatest(sofar.reached, span.to_us) AS reached
    )
).shared"""


def waiting_root_causes(states: DataFrame, line_stations: DataFrame) -> DataFrame:
    """Compute how long each station waited while a neighbour on its line was stopped, per neighbour and stop type.

    Overlapping states are merged to avoid double counting. Neighbours are compared only within the time slots
    in which the station is waiting.
    """
    intervals = stored(
        _merge_state_intervals(
            states.filter("date_to > date_from AND condition_type <> 'Running'")
        )
    )
    waiting = intervals.filter("condition_type = 'Waiting'")
    waiting_totals = waiting.groupBy("station_id").agg(
        F.expr("sum(covered_us) / 1e6 AS waiting_seconds")
    )
    stops = intervals.filter("condition_type <> 'Waiting'").selectExpr(
        "station_id AS neighbour_station_id",
        "slot",
        "condition_type AS stop_type",
        "spans",
    )

    other_stations = line_stations.withColumnRenamed(
        "station_id", "neighbour_station_id"
    )
    waiting_stations = line_stations.join(waiting_totals, "station_id", "left_semi")
    neighbours = join_lookup(
        waiting_stations, other_stations, "line_id", "inner", spread_by="station_id"
    )
    neighbours = stored(
        neighbours.filter("station_id <> neighbour_station_id")
        .drop("line_id")
        .distinct()
    )
    waits = waiting.selectExpr("station_id", "slot", "spans AS waits")
    joined = join_lookup(waits, neighbours, "station_id", "inner", "slot").join(
        stops, ["neighbour_station_id", "slot"]
    )
    overlaps = joined.groupBy("station_id", "neighbour_station_id", "stop_type").agg(
        F.expr(f"sum({_OVERLAP_SQL}) / 1e6 AS overlap_seconds")
    )
    positive_overlaps = overlaps.filter("overlap_seconds > 0").join(
        waiting_totals, "station_id"
    )
    return positive_overlaps.withColumn(
        "overlap_pct", F.expr("100 * overlap_seconds / waiting_seconds")
    )


def _merge_state_intervals(states: DataFrame) -> DataFrame:
    """Merge states into disjoint ``spans`` per station, label and time slot, and compute their total duration."""
    seconds = slot_seconds(states.sparkSession)
    slot_us = seconds * MICROS_PER_SECOND
    group_key = ["station_id", "condition_type", "slot"]
    first_slot, last_slot = (
        time_bucket(bound, seconds)
        for bound in ("date_from", "timestamp_micros(unix_micros(date_to) - 1)")
    )
    segments = states.withColumn(
        "slot", F.explode(F.sequence(first_slot, last_slot))
    ).selectExpr(
        *group_key,
        f"greatest(unix_micros(date_from), slot * {slot_us}) AS from_us",
        f"least(unix_micros(date_to), (slot + 1) * {slot_us}) AS to_us",
    )
    preceding_window = (
        Window.partitionBy(*group_key)
        .orderBy("from_us")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint = segments.withColumn(
        "from_us", F.greatest("from_us", F.max("to_us").over(preceding_window))
    ).filter("from_us < to_us")
    return disjoint.groupBy(*group_key).agg(
        F.expr("collect_list(struct(from_us, to_us)) AS spans"),
        F.expr("sum(to_us - from_us) AS covered_us"),
    )
