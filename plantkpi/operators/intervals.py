"""Build the cleaned state history: deduplicate reports, close open intervals and split them at midnight."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantkpi.functions.clock import SECONDS_PER_DAY, time_bucket, utc_day
from plantkpi.functions.exact import MICROS_PER_SECOND
from plantkpi.operators.lookups import filter_by_foreign_key, join_lookup
from plantkpi.operators.states import parse_state_timestamps
from plantkpi.settings import slot_seconds

HISTORY_KEY = ["event_time", "station_id", "condition_id"]
HISTORY_COLUMNS = [*HISTORY_KEY, "end_time", "duration_seconds", "source_event_id"]
CHANGE_ORDER = ["event_time", "last_report"]
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def state_history(
    raw_states: DataFrame, stations: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Return one closed interval per start time, known station and known condition, with its ``production_day``."""
    changes = merge_state_reports(state_reports(raw_states, stations, conditions))
    return close_intervals(changes).select(*HISTORY_COLUMNS, "production_day")


def state_reports(
    raw_states: DataFrame, stations: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Return rows with valid foreign keys and a parseable start time, in the ``merge_state_reports`` input schema."""
    parsed = parse_state_timestamps(raw_states).filter("date_from IS NOT NULL")
    return _to_state_reports(
        filter_by_foreign_key(
            filter_by_foreign_key(parsed, "condition_id", conditions),
            "station_id",
            stations,
        )
    )


def parse_state_reports(raw_states: DataFrame) -> DataFrame:
    """Parse reports like ``state_reports``, but keep rows whose station or condition is not yet in the lookup tables."""
    return _to_state_reports(
        parse_state_timestamps(raw_states).dropna(
            subset=["date_from", "station_id", "condition_id"]
        )
    )


def merge_state_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports to one row per state change, with its first report, last report and report count.

    The output can be merged again. Partial aggregation combines any number of duplicates before the shuffle.
    """
    return reports.groupBy(*HISTORY_KEY).agg(
        F.expr("min(first_report) AS first_report"),
        F.expr("max(last_report) AS last_report"),
        F.expr("sum(reports) AS reports"),
    )


def reported_end_time() -> Column:
    """Return a state change's end time from its own reports, or null if it depends on the next change."""
    return F.expr("coalesce(first_report.end_time, if(reports > 1, event_time, NULL))")


def close_intervals(changes: DataFrame) -> DataFrame:
    """Add ``end_time``, ``duration_seconds``, ``source_event_id`` and ``production_day`` to state changes.

    The end time comes from the first report, falling back to the start of the station's next report. In the
    fallback case, a change ends at its own start if it was reported more than once or has no next report.

    The next report is looked up within a time slot first. Only the first row of each slot, and the last row
    if it is still open, go through the station-wide window.
    """
    slot = time_bucket("event_time", slot_seconds(changes.sparkSession))
    slot_window = Window.partitionBy("station_id", slot).orderBy(*CHANGE_ORDER)
    station_window = Window.partitionBy("station_id").orderBy(*CHANGE_ORDER)

    bucketed = changes.withColumns(
        {
            "end_time": F.coalesce(
                reported_end_time(), F.lead("event_time").over(slot_window)
            ),
            "_place_in_slot": F.row_number().over(slot_window),
        }
    )
    closed_across_slots = (
        bucketed.filter("end_time IS NULL OR _place_in_slot = 1")
        .withColumn("_next_start", F.lead("event_time").over(station_window))
        .filter("end_time IS NULL")
        .withColumn("end_time", F.coalesce("_next_start", "event_time"))
        .drop("_next_start")
    )
    closed = (
        bucketed.filter("end_time IS NOT NULL")
        .unionByName(closed_across_slots)
        .drop("_place_in_slot")
    )

    return closed.withColumns(
        {
            "duration_seconds": rounded_duration_seconds("event_time", "end_time"),
            "source_event_id": F.expr("first_report.id"),
            "production_day": utc_day("event_time"),
        }
    )


def rounded_duration_seconds(start: str, end: str) -> Column:
    """Return the duration rounded to the nearest second, or 0 if either bound is null or ``end`` precedes ``start``."""
    duration_us = f"greatest(unix_micros({end}) - unix_micros({start}), 0)"
    return F.expr(f"({duration_us} + {MICROS_PER_SECOND // 2}) div {MICROS_PER_SECOND}")


def history_by_day(
    reports: DataFrame, conditions: DataFrame, codes: Sequence[int]
) -> DataFrame:
    """Compute partial history totals for ``codes`` per station and day, using only that day's reports.

    ``totals`` holds ``intervals`` and ``duration_seconds`` for each code. If the day's last change is still open,
    it is stored in ``left_open`` and its duration is excluded. ``first_start`` closes an earlier day's open interval.
    """
    valid_reports = join_lookup(
        reports,
        conditions.selectExpr("id AS condition_id"),
        "condition_id",
        "left_semi",
        "event_time",
    )
    closed = close_intervals(merge_state_reports(valid_reports)).withColumn(
        "is_open", F.isnull(reported_end_time())
    )

    def aggregate_code(code: int) -> Column:
        seconds = F.expr(
            f"sum(if(condition_id = {code}, duration_seconds, 0)) AS seconds"
        )
        return F.struct(
            F.lit(code).alias("code"),
            F.expr(f"count_if(condition_id = {code}) AS intervals"),
            seconds,
        )

    last_change = F.max(
        F.struct(*CHANGE_ORDER, "condition_id", "is_open", "duration_seconds")
    ).alias("last")
    daily_totals = closed.groupBy("production_day", "station_id").agg(
        F.min("event_time").alias("first_start"),
        last_change,
        F.array(*map(aggregate_code, codes)).alias("totals"),
    )
    closed_seconds_sql = "t.seconds - if(last.is_open AND last.condition_id = t.code, last.duration_seconds, 0)"
    return daily_totals.selectExpr(
        "* EXCEPT (last, totals)",
        "if(last.is_open, struct(last.event_time, last.condition_id), NULL) AS left_open",
        f"transform(totals, t -> struct(t.code AS condition_id, t.intervals, {closed_seconds_sql} AS duration_seconds)) AS totals",
    )


def merge_daily_history(daily_totals: DataFrame) -> DataFrame:
    """Flatten ``history_by_day`` output to one row per station, day and condition, adding open intervals' durations."""
    next_start = F.lead("first_start").over(
        Window.partitionBy("station_id").orderBy("production_day")
    )
    totals = (
        daily_totals.withColumn("next_start", next_start)
        .selectExpr("*", "inline(totals)")
        .filter("intervals > 0")
    )
    open_seconds = F.when(
        F.expr("left_open.condition_id = condition_id"),
        rounded_duration_seconds("left_open.event_time", "next_start"),
    )
    duration = (F.col("duration_seconds") + open_seconds.otherwise(0)).alias(
        "duration_seconds"
    )
    return totals.select("station_id", "condition_id", "intervals", duration)


def slice_at_midnight(history: DataFrame) -> DataFrame:
    """Split positive-length intervals at midnight into ``from_us`` to ``to_us`` slices, one per ``production_day``."""
    inclusive_end = "timestamp_micros(unix_micros(end_time) - 1)"
    days = F.sequence(
        time_bucket("event_time", SECONDS_PER_DAY),
        time_bucket(inclusive_end, SECONDS_PER_DAY),
    )
    bounds = {
        "production_day": F.date_from_unix_date("day_number"),
        "from_us": F.expr(
            f"greatest(unix_micros(event_time), day_number * {MICROS_PER_DAY})"
        ),
        "to_us": F.expr(
            f"least(unix_micros(end_time), (day_number + 1) * {MICROS_PER_DAY})"
        ),
    }
    nonempty_intervals = history.filter("end_time > event_time")
    return (
        nonempty_intervals.withColumn("day_number", F.explode(days))
        .withColumns(bounds)
        .drop("day_number")
    )


def split_by_day(history: DataFrame) -> DataFrame:
    """Return one row per interval and UTC day it spans, with the exact duration in seconds on that day."""
    return slice_at_midnight(history).selectExpr(
        "station_id",
        "condition_id",
        "event_time",
        "production_day",
        "(to_us - from_us) / 1e6 AS duration_seconds",
    )


def timeline_coverage(history: DataFrame) -> DataFrame:
    """Return recorded, covered, overlap and gap seconds per station and day.

    Slices are sorted by start within each time slot, and each adds coverage only past the maximum preceding end.
    """
    slot_window = Window.partitionBy("station_id", "production_day", "slot").orderBy(
        "from_us"
    )
    prior_max_end = F.max("to_us").over(
        slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    slices = _split_by_slot(slice_at_midnight(history)).withColumn(
        "reached_us", prior_max_end
    )
    daily_totals = slices.groupBy("station_id", "production_day").agg(
        F.expr("count_if(piece = 0) AS interval_count"),
        F.expr("sum(CAST(to_us - from_us AS DECIMAL(18, 0))) AS recorded_us"),
        F.expr(
            f"least(sum(greatest(to_us - greatest(from_us, reached_us), 0)), {MICROS_PER_DAY}) AS covered_us"
        ),
    )
    return daily_totals.selectExpr(
        "station_id",
        "production_day",
        "interval_count",
        "recorded_us / 1e6 AS recorded_seconds",
        "covered_us / 1e6 AS covered_seconds",
        "(recorded_us - covered_us) / 1e6 AS overlap_seconds",
        f"({MICROS_PER_DAY} - covered_us) / 1e6 AS gap_seconds",
    )


def _to_state_reports(parsed: DataFrame) -> DataFrame:
    return parsed.selectExpr(
        "date_from AS event_time",
        "station_id",
        "condition_id",
        "struct(id, created_at, date_to AS end_time) AS first_report",
        "struct(id, created_at) AS last_report",
        "1L AS reports",
    )


def _split_by_slot(slices: DataFrame) -> DataFrame:
    """Split day slices at slot boundaries. Full-day slices are not split, since they already cover the whole day."""
    slot_size_seconds = slot_seconds(slices.sparkSession)
    slot_size_us = slot_size_seconds * MICROS_PER_SECOND
    is_full_day = F.expr(f"to_us - from_us = {MICROS_PER_DAY}")
    first_slot, last_slot = (
        time_bucket(f"timestamp_micros({bound})", slot_size_seconds)
        for bound in ("from_us", "to_us - 1")
    )
    slots = F.posexplode(
        F.sequence(first_slot, F.when(is_full_day, first_slot).otherwise(last_slot))
    )
    bounds = {
        "from_us": F.expr(f"greatest(from_us, slot * {slot_size_us})"),
        "to_us": F.when(is_full_day, F.col("to_us")).otherwise(
            F.expr(f"least(to_us, (slot + 1) * {slot_size_us})")
        ),
    }
    return slices.select("*", slots.alias("piece", "slot")).withColumns(bounds)
