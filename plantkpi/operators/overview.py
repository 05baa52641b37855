"""Views over daily OEE: reliability overview, station statistics, hierarchy rollup and model comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.functions.clock import week_start
from plantkpi.functions.exact import (
    to_hundredths,
    mean_of_rounded,
    minutes,
    percent,
    ratio,
    rounded_mean,
)
from plantkpi.operators import oee
from plantkpi.operators.downtime import is_downtime
from plantkpi.operators.keys import STATION_DAY_KEY
from plantkpi.operators.lookups import with_station_name
from plantkpi.operators.quality import DEFECT_COUNT_SQL

METRIC_COLUMNS = [
    "oee_pct",
    "defect_rate_pct",
    "downtime_minutes",
    "mtbf_hours",
    "mttr_hours",
]
HIERARCHY_LEVELS = {
    "machine_group": "machine_group_id",
    "cell": "cell_id",
    "site": "site_id",
    "company": "company_code_id",
    "total": "bigint(NULL)",
}


def dashboard_overview(daily_oee: DataFrame, reliability: DataFrame) -> DataFrame:
    """Join each station's all-time MTBF and MTTR to its daily OEE rows."""
    return daily_oee.join(reliability, "station_id", "left").select(
        *STATION_DAY_KEY, "station_name", *oee.RATE_COLUMNS, "mtbf_hours", "mttr_hours"
    )


def station_day_measures(
    booking_totals: DataFrame,
    label_totals: DataFrame,
    reliability: DataFrame,
    stations: DataFrame,
) -> DataFrame:
    """Compute the five ``METRIC_COLUMNS`` used by the anomaly models, per station and day.

    The values match the dashboard's, but are computed in a single pass over each input. ``station_id`` is
    cast to string to match the model result tables.
    """
    downtime_columns = {
        "downtime_centiminutes": F.when(
            is_downtime(), to_hundredths(minutes("duration_us"))
        )
    }
    daily_metrics = oee.with_oee_rates(
        oee.station_days(
            booking_totals, label_totals, oee.oee_duration_columns() | downtime_columns
        )
    )
    return with_station_name(
        daily_metrics.join(reliability, "station_id", "left"), stations
    ).select(
        "production_day",
        F.expr("string(station_id) AS station_id"),
        "station_name",
        "oee_pct",
        percent(DEFECT_COUNT_SQL, "total_bookings").alias("defect_rate_pct"),
        F.expr("zeroifnull(downtime_centiminutes) / 100 AS downtime_minutes"),
        "mtbf_hours",
        "mttr_hours",
    )


def oee_station_stats(daily_oee: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and mean daily OEE per station name. Stations sharing a name are merged."""
    return daily_oee.groupBy("station_name").agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(oee_pct) AS min_oee"),
        F.expr("max(oee_pct) AS max_oee"),
        mean_of_rounded("oee_pct").alias("mean_oee"),
    )


def oee_hierarchy_rollup(
    daily_oee: DataFrame, stations: DataFrame, sites: DataFrame
) -> DataFrame:
    """Roll up weekly OEE by machine group, cell, site and company, plus a grand total.

    Each station-day counts once per level. Those with no unit at a level are grouped under a null ``unit_id``.
    """
    station_weeks = daily_oee.groupBy(
        "station_id", week_start("production_day").alias("production_week")
    ).agg(
        F.expr("count(oee_pct) AS days"),
        F.expr("min(oee_pct) AS lowest"),
        F.expr("max(oee_pct) AS highest"),
        F.sum(to_hundredths("oee_pct")).alias("basis_points"),
    )
    hierarchy = stations.selectExpr(
        "id AS station_id", "machine_group_id", "cell_id", "site_id"
    )
    companies = sites.selectExpr("id AS site_id", "company_code_id")
    enriched = (
        station_weeks.filter("days > 0")
        .join(hierarchy, "station_id", "left")
        .join(companies, "site_id", "left")
    )

    stack_args = ", ".join(
        f"'{level}', {unit_id}" for level, unit_id in HIERARCHY_LEVELS.items()
    )
    return (
        enriched.selectExpr(
            "*",
            f"stack({len(HIERARCHY_LEVELS)}, {stack_args}) AS (unit_level, unit_id)",
        )
        .groupBy("unit_level", "unit_id", "production_week")
        .agg(
            F.expr("count(*) AS station_count"),
            F.expr("sum(days) AS station_days"),
            F.expr("min(lowest) AS min_oee_pct"),
            F.expr("max(highest) AS max_oee_pct"),
            ratio("sum(basis_points)", "100 * sum(days)").alias("mean_oee_pct"),
        )
    )


def oee_model_comparison(
    daily_oee: DataFrame, daily_trend: DataFrame, station_oee: DataFrame
) -> DataFrame:
    """Compare each station's OEE under the three definitions, including the spread (maximum minus minimum)."""
    dashboard_oee = daily_oee.groupBy("station_id").agg(
        rounded_mean("oee_pct").alias("dashboard_oee_pct")
    )
    mart_oee = daily_trend.groupBy("station_id").agg(
        rounded_mean("oee_pct").alias("mart_oee_pct")
    )
    quantity_oee = station_oee.selectExpr(
        "station_id", "trs_oee_pct AS quantity_oee_pct"
    )
    joined = dashboard_oee.join(mart_oee, "station_id", "full").join(
        quantity_oee, "station_id", "full"
    )

    oee_values = F.array_compact(
        F.array("dashboard_oee_pct", "mart_oee_pct", "quantity_oee_pct")
    )
    spread = to_hundredths(F.array_max(oee_values) - F.array_min(oee_values)) / 100
    return joined.withColumns(
        {
            "model_count": F.size(oee_values),
            "spread_pct": F.when(F.size(oee_values) > 1, spread),
        }
    )
