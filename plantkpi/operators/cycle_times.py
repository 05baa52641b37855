"""Measured cycle time statistics per station and bottleneck detection per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.functions.exact import percent, ratio
from plantkpi.operators.bookings import with_cycle_time
from plantkpi.operators.lookups import join_salted
from plantkpi.operators.numbering import with_sum_before
from plantkpi.sources.scratch import stored

QUARTILES = {"q1": 0.25, "median_cycle_time": 0.5, "q3": 0.75}
# Roughly the square root of the number of distinct parseable cycle time values.
CYCLE_BUCKET_WIDTH = 1 << 15


def cycle_time_by_station(booking_totals: DataFrame) -> DataFrame:
    """Compute each station's mean, minimum and maximum cycle time from the output of ``aggregate_bookings``."""
    return booking_totals.groupBy("station_id").agg(
        F.expr("sum(total_bookings) AS total_bookings"),
        F.expr("sum(measured_bookings) AS measured_bookings"),
        ratio("sum(cycle_sum_cs)", "100 * sum(measured_bookings)").alias(
            "avg_real_cycle_time"
        ),
        F.expr("min(cycle_min_cs) / 100 AS min_real_cycle_time"),
        F.expr("max(cycle_max_cs) / 100 AS max_real_cycle_time"),
    )


def line_bottlenecks(booking_totals: DataFrame, line_stations: DataFrame) -> DataFrame:
    """Find the station with the longest mean cycle time for each line and day.

    ``balance_pct`` is the fastest station's mean cycle time as a percentage of the bottleneck's.
    ``booking_totals`` is the output of ``aggregate_bookings`` per station and day. Ties are broken by
    the lowest station id.
    """
    measured = booking_totals.filter("measured_bookings > 0").join(
        line_stations, "station_id"
    )
    mean_expr = "cycle_sum_cs / measured_bookings"
    struct_fields = "station_id, CAST(cycle_sum_cs AS DECIMAL(19, 0)) AS total_cs, measured_bookings AS cycles"
    extremes = measured.groupBy("line_id", "production_day").agg(
        F.expr("count(*) AS station_count"),
        F.expr(f"min(struct(-{mean_expr}, {struct_fields})) AS slowest"),
        F.expr(f"min(struct({mean_expr}, {struct_fields})) AS fastest"),
    )
    return extremes.select(
        "line_id",
        "production_day",
        "station_count",
        F.expr("slowest.station_id AS bottleneck_station_id"),
        ratio("slowest.total_cs", "100 * slowest.cycles").alias(
            "bottleneck_cycle_time"
        ),
        ratio("fastest.total_cs", "100 * fastest.cycles").alias("fastest_cycle_time"),
        percent(
            "fastest.total_cs * slowest.cycles", "slowest.total_cs * fastest.cycles"
        ).alias("balance_pct"),
    )


def cycle_time_fences(bookings: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Compute each station's cycle time quartiles and outlier count.

    An outlier is more than ``iqr_multiplier`` times the IQR below Q1 or above Q3.

    Cycle times have two decimal places, so they are first aggregated into a histogram whose size depends
    on the value range rather than the number of bookings. Nearest-rank quartiles and outlier counts are
    both derived from it, whereas a quantile sketch would need a second pass over the bookings. The
    cumulative sum is computed in buckets, so no single task holds a station's entire histogram.
    """
    histogram = (
        with_cycle_time(bookings)
        .groupBy("station_id", "cycle_cs")
        .agg(F.count("cycle_cs").alias("cycles"))
    )
    histogram = stored(histogram.filter("cycles > 0"))
    station_totals = histogram.groupBy("station_id").agg(
        F.sum("cycles").alias("measured_bookings")
    )

    bucket = F.expr(f"cycle_cs div {CYCLE_BUCKET_WIDTH}")
    cumulative = with_sum_before(
        histogram, ["station_id"], bucket, ["cycle_cs"], "cycles", "shorter"
    )
    quartile_exprs = [
        F.expr(
            f"min(if(shorter + cycles >= {quantile} * measured_bookings, cycle_cs, NULL)) AS {name}"
        )
        for name, quantile in QUARTILES.items()
    ]
    cumulative = join_salted(
        cumulative, station_totals, "station_id", ["cycle_cs"], "inner"
    )
    station_quartiles = cumulative.groupBy("station_id", "measured_bookings").agg(
        *quartile_exprs
    )
    within_bounds = f"cycle_cs BETWEEN q1 - {iqr_multiplier}D * (q3 - q1) AND q3 + {iqr_multiplier}D * (q3 - q1)"
    return (
        join_salted(histogram, station_quartiles, "station_id", ["cycle_cs"], "inner")
        .groupBy("station_id", "measured_bookings")
        .agg(
            *(F.expr(f"min({name}) / 100 AS {name}") for name in QUARTILES),
            F.expr(f"sum(if({within_bounds}, 0, cycles)) AS outlier_count"),
        )
    )
