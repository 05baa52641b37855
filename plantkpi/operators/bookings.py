"""Validation, deduplication and aggregation of bookings (one per unit processed at a station)."""

from collections.abc import Sequence
from enum import Enum
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.functions.clock import utc_day
from plantkpi.functions.text import parse_hundredths
from plantkpi.operators.keys import STATION_DAY_KEY, deduplicate_earliest
from plantkpi.operators.lookups import join_lookup

VALIDATED_BOOKING_KEY = ["booking_id", "station_id"]
OUTCOME_COUNTS = {"good_count": "pass", "fail_count": "fail", "scrap_count": "scrap"}


class MatchMode(Enum):
    """How strictly a report matches a booking's state against pass, fail and scrap."""

    EXACT = "exact"
    ANY_CASE = "any_case"
    TRIMMED_ANY_CASE = "trimmed"

    @property
    def state(self) -> str:
        """SQL expression that normalizes the state for this mode. Most values are already clean and skip the conversion."""
        if self is MatchMode.EXACT:
            return "state"
        state_expr = "trim(state)" if self is MatchMode.TRIMMED_ANY_CASE else "state"
        lowercase_expr = (
            f"translate({state_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
        )
        return f"if(state IN ('pass', 'fail', 'scrap'), state, {lowercase_expr})"

    @property
    def totals(self) -> dict[str, str]:
        """Mapping from each report count to its source column in the output of ``aggregate_bookings``."""
        return {"total_bookings": "total_bookings"} | {
            count_col: f"{count_col}_{self.value}" for count_col in OUTCOME_COUNTS
        }


def filter_complete_bookings(landed: DataFrame) -> DataFrame:
    """Keep the raw bookings that have a station and a date, and add ``production_day``."""
    complete = landed.filter("station_id IS NOT NULL AND date_of_booking IS NOT NULL")
    return complete.withColumn("production_day", utc_day("date_of_booking"))


def counted_bookings(landed: DataFrame, may_repeat: bool = True) -> DataFrame:
    """Deduplicate bookings for reporting, keeping the earliest version of each id that has a station and a date."""
    return deduplicate_earliest(filter_complete_bookings(landed), may_repeat=may_repeat)


def validate_bookings(
    landed: DataFrame, stations: DataFrame, work_orders: DataFrame
) -> DataFrame:
    """Cast raw bookings to the strict load's schema and set ``reason`` to the first failed check, if any."""
    known_stations = stations.selectExpr("id AS station_id", "true AS station_known")
    known_orders = work_orders.selectExpr(
        "id AS workorder_id", "true AS order_known"
    ).distinct()
    joined = join_lookup(landed, known_stations, "station_id", "left")
    joined = join_lookup(joined, known_orders, "workorder_id", "left")
    return joined.withColumn(
        "real_cycle_time", parse_hundredths("real_cycle_time") / 100
    ).selectExpr(
        "id AS booking_id",
        "workorder_id",
        "station_id",
        "string(failed_id) AS failed_id",
        "string(serial_number_id) AS serial_number_id",
        "date_of_booking",
        "state",
        "string(mesure_id) AS mesure_id",
        "real_cycle_time",
        "booking_type",
        "created_at",
        """CASE WHEN date_of_booking IS NULL THEN 'no_date'
                WHEN station_id IS NULL THEN 'no_station'
                WHEN station_known IS NULL THEN 'unknown_station'
                WHEN workorder_id IS NOT NULL AND order_known IS NULL THEN 'unknown_order'
           END AS reason""",
    )


def checked_bookings(
    landed: DataFrame,
    stations: DataFrame,
    work_orders: DataFrame,
    may_repeat: bool = True,
) -> DataFrame:
    """Build the strict load: bookings that pass validation, deduplicated to the earliest per id and station."""
    valid = (
        validate_bookings(landed, stations, work_orders)
        .filter("reason IS NULL")
        .drop("reason")
    )
    deduplicated = deduplicate_earliest(valid, VALIDATED_BOOKING_KEY, may_repeat).drop(
        "created_at"
    )
    return deduplicated.withColumn("production_day", utc_day("date_of_booking"))


def with_cycle_time(bookings: DataFrame) -> DataFrame:
    """Add ``cycle_cs``, the cycle time in centiseconds, or null if it is unparseable or not positive."""
    parsed = bookings.withColumn("cycle_cs", parse_hundredths("real_cycle_time"))
    return parsed.withColumn("cycle_cs", F.expr("if(cycle_cs > 0, cycle_cs, NULL)"))


def aggregate_bookings(
    bookings: DataFrame, by: Sequence[str] = tuple(STATION_DAY_KEY)
) -> DataFrame:
    """Compute all aggregates used by the booking reports, grouped by ``by`` (station and day by default).

    Outcomes are counted for every ``MatchMode`` (see ``aggregate_outcome_counts``), so one pass can feed
    all reports. With column pruning, a single report computes only the aggregates it selects.
    """
    outcome_exprs = [
        f"count_if({match_mode.state} = '{state}') AS {match_mode.totals[count_col]}"
        for match_mode in MatchMode
        for count_col, state in OUTCOME_COUNTS.items()
    ]
    agg_exprs = [
        "count(*) AS total_bookings",
        "count(state) AS stated_bookings",
        *outcome_exprs,
        "count(cycle_cs) AS measured_bookings",
        "sum(cycle_cs) AS cycle_sum_cs",
        "min(cycle_cs) AS cycle_min_cs",
        "max(cycle_cs) AS cycle_max_cs",
    ]
    return with_cycle_time(bookings).groupBy(*by).agg(*map(F.expr, agg_exprs))


def aggregate_outcome_counts(
    booking_totals: DataFrame,
    by: Sequence[str],
    match_mode: MatchMode,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Roll up the output of ``aggregate_bookings`` to total_bookings, good_count, fail_count and scrap_count.

    ``extra_cols`` lists additional columns to sum.
    """
    source_cols = match_mode.totals | {name: name for name in extra_cols}
    return booking_totals.groupBy(*by).agg(
        *(F.expr(f"sum({source}) AS {name}") for name, source in source_cols.items())
    )
