"""Quality, defect, scrap and yield rates from bookings.

``totals`` is always the output of ``bookings.aggregate_bookings``. The reports differ in how strictly they
match a booking's state, so their counts may differ.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantkpi.functions.exact import percent, ratio
from plantkpi.operators.bookings import MatchMode, aggregate_outcome_counts
from plantkpi.operators.keys import STATION_KEY, STATION_DAY_KEY
from plantkpi.operators.lookups import with_station_name

COUNT_COLUMNS = ["total_bookings", "good_count", "fail_count", "scrap_count"]
DEFECT_COUNT_SQL = "fail_count + scrap_count"


def quality_kpi_daily(totals: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute quality, defect and scrap rates per station and day, matching states exactly."""
    return with_station_name(
        aggregate_outcome_counts(totals, STATION_DAY_KEY, MatchMode.EXACT), stations
    ).select(
        *STATION_DAY_KEY,
        "station_name",
        *COUNT_COLUMNS,
        F.expr(f"{DEFECT_COUNT_SQL} AS defect_count"),
        percent("good_count", "total_bookings").alias("quality_pct"),
        percent(DEFECT_COUNT_SQL, "total_bookings").alias("defect_rate_pct"),
        percent("scrap_count", "total_bookings").alias("scrap_rate_pct"),
    )


def quality_kpi(daily_quality: DataFrame) -> DataFrame:
    """Select the columns of ``quality_kpi_daily`` for the dashboard's quality table."""
    return daily_quality.drop("defect_count", "scrap_rate_pct")


def defect_rate_kpi(daily_quality: DataFrame) -> DataFrame:
    """Select the columns of ``quality_kpi_daily`` for the dashboard's defect table."""
    return daily_quality.drop("quality_pct", "scrap_rate_pct")


def scrap_kpi(daily_quality: DataFrame) -> DataFrame:
    """Select the columns of ``quality_kpi_daily`` for the dashboard's scrap table."""
    return daily_quality.select(
        *STATION_DAY_KEY,
        "station_name",
        "total_bookings",
        "scrap_count",
        "scrap_rate_pct",
    )


def defect_rate_by_station(totals: DataFrame) -> DataFrame:
    """Compute each station's all-time rate of failed and scrapped bookings, matching states case-insensitively."""
    return aggregate_outcome_counts(
        totals, STATION_KEY, MatchMode.ANY_CASE
    ).withColumns(
        {
            "defect_count": F.expr(DEFECT_COUNT_SQL),
            "defect_rate_pct": percent(DEFECT_COUNT_SQL, "total_bookings"),
        }
    )


def scrap_by_day(totals: DataFrame) -> DataFrame:
    """Compute each station's daily scrap rate, matching states case-insensitively."""
    counts = aggregate_outcome_counts(totals, STATION_DAY_KEY, MatchMode.ANY_CASE).drop(
        "good_count", "fail_count"
    )
    return counts.withColumn("scrap_rate_pct", percent("scrap_count", "total_bookings"))


def yield_by_day(totals: DataFrame, min_volume: int = 10) -> DataFrame:
    """Compute each station's daily yield, flagging days with fewer than ``min_volume`` bookings."""
    return aggregate_outcome_counts(
        totals, STATION_DAY_KEY, MatchMode.TRIMMED_ANY_CASE
    ).withColumns(
        {
            "yield_pct": percent("good_count", "total_bookings"),
            "volume_flag": F.when(
                F.col("total_bookings") < min_volume, "LOW_VOLUME"
            ).otherwise("NORMAL"),
        }
    )


def station_summary(totals: DataFrame) -> DataFrame:
    """Summarize outcomes, yield and cycle time per station. Null states count toward the total but not as unknown."""
    extra_columns = ["stated_bookings", "measured_bookings", "cycle_sum_cs"]
    return aggregate_outcome_counts(
        totals, STATION_KEY, MatchMode.TRIMMED_ANY_CASE, extra_columns
    ).select(
        "station_id",
        *COUNT_COLUMNS,
        F.expr(f"{DEFECT_COUNT_SQL} AS defect_count"),
        F.expr(
            f"stated_bookings - good_count - ({DEFECT_COUNT_SQL}) AS unknown_state_count"
        ),
        percent(DEFECT_COUNT_SQL, "total_bookings").alias("defect_rate_pct"),
        percent("good_count", "total_bookings").alias("yield_pct"),
        "measured_bookings",
        ratio("cycle_sum_cs", "100 * measured_bookings").alias("avg_real_cycle_time"),
        percent("measured_bookings", "total_bookings").alias("cycle_data_coverage_pct"),
    )


def line_quality_daily(
    totals: DataFrame, line_stations: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute daily output per line. Failed bookings count as rework, and anything not rework or scrap as good."""
    counts = aggregate_outcome_counts(
        totals.join(line_stations, "station_id"),
        ["production_day", "line_id"],
        MatchMode.ANY_CASE,
    )
    good_qty_expr = f"total_bookings - ({DEFECT_COUNT_SQL})"
    return counts.join(lines, "line_id").select(
        "production_day",
        "line_id",
        "line_name",
        F.expr("total_bookings AS total_production"),
        F.expr("scrap_count AS total_scrap"),
        F.expr("fail_count AS total_rework"),
        F.expr(f"{good_qty_expr} AS good_qty"),
        percent(good_qty_expr, "total_bookings").alias("line_quality_rate_pct"),
        percent("scrap_count", "total_bookings").alias("line_scrap_rate_pct"),
    )


def failure_ranking(bookings: DataFrame, failure_groups: DataFrame) -> DataFrame:
    """Rank the failure codes booked at each station, most frequent first.

    This report treats ``failed_id`` as a failure group id and casts it to string, so in a tie '10' precedes '9'.
    """
    counts = (
        bookings.filter("failed_id IS NOT NULL")
        .groupBy("station_id", "failed_id")
        .agg(
            F.expr("string(failed_id) AS failure_group_id"),
            F.expr("count(*) AS failure_count"),
        )
    )
    station_window = Window.partitionBy("station_id")
    rank = F.row_number().over(
        station_window.orderBy(F.desc("failure_count"), "failure_group_id")
    )
    ranked = counts.withColumns(
        {
            "station_count": F.sum("failure_count").over(station_window),
            "rank_in_station": rank,
        }
    )
    return ranked.join(
        failure_groups.withColumnRenamed("id", "failed_id"), "failed_id", "left"
    ).select(
        "station_id",
        "failure_group_id",
        "failure_group_name",
        "failure_group_desc",
        "failure_count",
        percent("failure_count", "station_count").alias("failure_pct"),
        "rank_in_station",
    )
