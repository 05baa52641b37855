"""Match bookings to their station's states with a sweep-line algorithm instead of a range join.

Bookings and state boundaries (starts and ends) are aggregated per timestamp and scanned in time order.
The sweep is partitioned by station and time slot, and only a few aggregates per slot feed the window over the
whole station. The cost is therefore linear, regardless of station skew or state duration.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantkpi.functions.clock import time_bucket
from plantkpi.functions.exact import percent
from plantkpi.operators.keys import sum_by
from plantkpi.settings import slot_seconds

_COUNT_COLUMNS = ["total_bookings", "defect_count"]
_SLOT_KEY = ["station_id", "slot"]
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def defects_after_stops(
    bookings: DataFrame, states: DataFrame, running_label: str = "Running"
) -> DataFrame:
    """Count bookings and defects per station and label of the latest stop that ended at or before the booking.

    Ties on end time are broken by the highest id. Bookings with no preceding stop get a null label.
    """
    stops = states.filter("date_to > date_from").filter(
        F.col("condition_type") != running_label
    )
    stop_ends = stops.selectExpr("station_id", "date_to AS at", "condition_type", "id")
    events = _build_timeline_events(bookings, stop_ends, "max(id) AS id")

    slot_window = (
        Window.partitionBy(*_SLOT_KEY)
        .orderBy("at", "total_bookings", "id")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    labelled_events = events.withColumns(
        {
            "last_stop_type": F.last("condition_type", ignorenulls=True).over(
                slot_window
            ),
            "place": F.row_number().over(slot_window),
        }
    )
    slot_totals = labelled_events.groupBy(*_SLOT_KEY, "last_stop_type").agg(
        F.max("place").alias("last_place"),
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS),
    )

    # Forward-fill the label from earlier slots for bookings that precede their slot's first stop.
    station_window = (
        Window.partitionBy("station_id")
        .orderBy("slot", "last_place")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    filled = slot_totals.withColumn(
        "last_stop_type",
        F.last("last_stop_type", ignorenulls=True).over(station_window),
    )
    return _with_defect_rate(
        sum_by(filled, ["station_id", "last_stop_type"], _COUNT_COLUMNS)
    )


def bookings_by_machine_state(bookings: DataFrame, states: DataFrame) -> DataFrame:
    """Count bookings and defects per station and state label active at booking time, once per label.

    Bookings outside every labelled state get a null label. A label becomes active when its number of open
    states rises from zero and inactive when it returns to zero. Its total is therefore the sum of the cumulative
    booking counts at the ends of those periods, minus the sum at their starts.
    """
    boundaries = states.filter(
        "date_to > date_from AND condition_type IS NOT NULL"
    ).selectExpr(
        "station_id",
        "condition_type",
        "stack(2, date_from, 1, date_to, -1) AS (at, step)",
    )
    events = _build_timeline_events(bookings, boundaries, "sum(step) AS step")
    slot_totals = _aggregate_min_level_boundaries(_get_boundaries_with_counts(events))

    preceding_frame = (Window.unboundedPreceding, -1)
    station_window = (
        Window.partitionBy("station_id").orderBy("slot").rangeBetween(*preceding_frame)
    )
    label_window = (
        Window.partitionBy("station_id", "condition_type")
        .orderBy("slot")
        .rowsBetween(*preceding_frame)
    )
    earlier_counts = {
        f"earlier_{column}": F.zeroifnull(F.sum(f"slot_{column}").over(station_window))
        for column in _COUNT_COLUMNS
    }
    open_before = F.zeroifnull(F.sum("net_step").over(label_window))
    with_offsets = slot_totals.withColumns(earlier_counts).withColumn(
        "open_before", open_before
    )

    def build_total_sql(column: str) -> str:
        covered_sql = f"sum(if(open_before + lowest = 0, crossed_{column} + net_crossings * earlier_{column}, 0))"
        return f"if(condition_type IS NULL, sum(slot_{column}) - {covered_sql}, {covered_sql}) AS {column}"

    totals = with_offsets.groupBy("station_id", "condition_type").agg(
        *(F.expr(build_total_sql(column)) for column in _COUNT_COLUMNS)
    )
    return _with_defect_rate(totals)


def _build_timeline_events(
    bookings: DataFrame, boundaries: DataFrame, boundary_agg_sql: str
) -> DataFrame:
    """Combine bookings and state boundaries into one row per station, timestamp and label (null for bookings).

    Boundaries have zero ``total_bookings``, so sorting on it puts them before bookings with the same timestamp.
    """
    booking_events = bookings.selectExpr(
        "station_id", "date_of_booking AS at", "state IN ('fail', 'scrap') AS is_defect"
    )
    return (
        boundaries.unionByName(booking_events, allowMissingColumns=True)
        .groupBy("station_id", "at", "condition_type")
        .agg(
            F.expr("count_if(condition_type IS NULL) AS total_bookings"),
            F.expr("count_if(is_defect) AS defect_count"),
            F.expr(boundary_agg_sql),
        )
        .withColumn("slot", time_bucket("at", slot_seconds(bookings.sparkSession)))
    )


def _get_boundaries_with_counts(events: DataFrame) -> DataFrame:
    """Return each boundary with its slot's running booking counts, under its own label and under null ("any label").

    The last event of each slot is also kept, since its running counts are the slot's totals.
    """
    slot_window = Window.partitionBy(*_SLOT_KEY).orderBy("at", "total_bookings")
    running_counts = {
        column: F.sum(column).over(slot_window.rowsBetween(*_CUMULATIVE_FRAME))
        for column in _COUNT_COLUMNS
    }
    return (
        events.withColumns(
            {**running_counts, "next_at": F.lead("at").over(slot_window)}
        )
        .filter("step != 0 OR next_at IS NULL")
        .withColumn(
            "condition_type",
            F.expr("explode(array_distinct(array(condition_type, NULL)))"),
        )
    )


def _aggregate_min_level_boundaries(boundaries: DataFrame) -> DataFrame:
    """Aggregate, per slot and label, the boundaries that enter or leave the ``lowest`` level of open states.

    Levels are relative to the start of the slot, so only the minimum can correspond to zero open states.
    """
    label_window = Window.partitionBy(*_SLOT_KEY, "condition_type").orderBy(
        "at", F.desc("step")
    )
    unbounded_window = label_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lower_level = F.sum("step").over(
        label_window.rowsBetween(*_CUMULATIVE_FRAME)
    ) - F.expr("greatest(step, 0)")
    with_levels = boundaries.withColumn("level", lower_level).withColumn(
        "lowest", F.min("level").over(unbounded_window)
    )

    crossing_sign = "CASE WHEN level = lowest AND step < 0 THEN 1 WHEN level = lowest AND step > 0 THEN -1 ELSE 0 END"
    return with_levels.groupBy(*_SLOT_KEY, "condition_type", "lowest").agg(
        F.expr("sum(step) AS net_step"),
        F.expr(f"sum({crossing_sign}) AS net_crossings"),
        *(
            F.expr(f"sum({crossing_sign} * {column}) AS crossed_{column}")
            for column in _COUNT_COLUMNS
        ),
        *(
            F.expr(f"max(if(condition_type IS NULL, {column}, 0)) AS slot_{column}")
            for column in _COUNT_COLUMNS
        ),
    )


def _with_defect_rate(totals: DataFrame) -> DataFrame:
    nonzero_totals = totals.filter("total_bookings > 0")
    return nonzero_totals.withColumn(
        "defect_rate_pct", percent("defect_count", "total_bookings")
    )
