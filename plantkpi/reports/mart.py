"""Data mart reports. They look up states by condition id in the cleaned history and tolerate inconsistent casing."""

from pyspark.sql import DataFrame, SparkSession

from plantkpi.operators import (
    availability,
    cycle_times,
    downtime,
    flows,
    intervals,
    losses,
    quality,
    units,
)
from plantkpi.plant import Plant


def station_mtbf_mttr(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mean time between failures (MTBF) and mean time to repair (MTTR) per station."""
    return availability.mtbf_mttr(Plant(spark, input_dir).state_history)


def downtime_by_code(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return downtime duration and stop count per station, day and cause code."""
    return downtime.downtime_by_code(Plant(spark, input_dir).state_history)


def split_intervals_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split state intervals at midnight, allocating each duration across the days it spans."""
    return intervals.split_by_day(Plant(spark, input_dir).state_history)


def pareto_daily_mixed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank stops and defects together per station-day, weighting each defective unit as one hour."""
    plant = Plant(spark, input_dir)
    return losses.pareto_daily_mixed(
        losses.daily_mixed_losses(plant.state_history, plant.bookings_by_day)
    )


def cycle_time_by_station(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mean and range of measured cycle times per station."""
    return cycle_times.cycle_time_by_station(
        Plant(spark, input_dir).bookings_by_station
    )


def approx_cycle_time_fences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return approximate cycle time quartiles and the outlier count per station."""
    return cycle_times.cycle_time_fences(Plant(spark, input_dir).bookings)


def line_bottlenecks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the bottleneck station and line balance per line and day."""
    plant = Plant(spark, input_dir)
    return cycle_times.line_bottlenecks(plant.bookings_by_day, plant.line_stations)


def station_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize bookings per station: outcomes, yield, cycle time and data completeness."""
    return quality.station_summary(Plant(spark, input_dir).bookings_by_station)


def defect_rate_by_station(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the share of failed or scrapped bookings per station."""
    return quality.defect_rate_by_station(Plant(spark, input_dir).bookings_by_station)


def line_quality_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return total, good, reworked and scrapped bookings per line and day."""
    plant = Plant(spark, input_dir)
    return quality.line_quality_daily(
        plant.bookings_by_day, plant.line_stations, plant.lines
    )


def scrap_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the scrap rate of bookings per station and day."""
    return quality.scrap_by_day(Plant(spark, input_dir).bookings_by_day)


def yield_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the pass rate of bookings per station and day, flagging small sample sizes."""
    return quality.yield_by_day(Plant(spark, input_dir).bookings_by_day)


def failure_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each station's failure codes by descending booking count."""
    plant = Plant(spark, input_dir)
    return quality.failure_ranking(plant.bookings, plant.landed("failure_groups"))


def first_pass_yield(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the share of each work order's units that passed every station on the first attempt."""
    return units.first_pass_yield(Plant(spark, input_dir).bookings)


def approx_distinct_units(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct physical units booked at each site, per week and overall."""
    plant = Plant(spark, input_dir)
    return units.distinct_units_by_site(plant.bookings, plant.stations)


def approx_shared_units(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the unit overlap between each pair of sites, to show how far a quality problem can spread."""
    plant = Plant(spark, input_dir)
    return units.shared_units(units.build_site_sketches(plant.bookings, plant.stations))


def unit_traceability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each serialized unit's route, elapsed time, final state and whether it advanced while defective."""
    return flows.unit_traceability(Plant(spark, input_dir).bookings)


def station_flow_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return unit counts and transfer times for each pair of stations, to locate delays."""
    return flows.station_flow_times(Plant(spark, input_dir).bookings)
