"""Counter-based reports. They group states by class and derive production output from counter readings."""

from pyspark.sql import DataFrame, SparkSession

from plantkpi.operators import (
    anomalies,
    availability,
    losses,
    master_data,
    oee,
    production,
    states,
)
from plantkpi.plant import Plant


def classify_states(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every parseable state interval with its class and flags: the detail rows for the aggregates below."""
    raw_states_df = Plant(spark, input_dir).landed("machine_condition_data")
    return states.classify_states(
        raw_states_df, states.build_class_lookup(spark)
    ).selectExpr(
        "id",
        "station_id",
        "condition_id",
        "condition_class",
        *states.CLASS_FLAGS,
        "duration_us / 1e6 AS duration_s"
    )


def availability_reliability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return hours by state class, availability, MTBF, MTTR and machine efficiency per station."""
    return availability.availability_reliability(Plant(spark, input_dir).class_totals)


def state_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return total hours per station and state class."""
    return availability.state_distribution(Plant(spark, input_dir).class_totals)


def performance_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the share of each station's operating time that was not lost to micro-stops."""
    return availability.performance_rate(Plant(spark, input_dir).class_totals)


def oee_by_station(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all-time OEE per station, with the quality factor derived from counter readings."""
    plant = Plant(spark, input_dir)
    return oee.oee_by_station(plant.class_totals, plant.readings_by_station)


def quality_by_station(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return produced, scrapped and reworked quantities per station, from counter readings."""
    return production.quality_by_station(Plant(spark, input_dir).readings_by_station)


def quality_by_line(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return produced, scrapped and reworked quantities per line, from counter readings."""
    plant = Plant(spark, input_dir)
    return production.quality_by_line(
        plant.readings_by_station, plant.line_stations, plant.lines
    )


def production_by_period(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate plant-wide output and quality by day, week and month."""
    return production.production_by_period(Plant(spark, input_dir).readings_by_day)


def pareto_global(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank plant-wide stop, scrap and rework losses in equivalent hours, to prioritize improvements."""
    plant = Plant(spark, input_dir)
    nominal_rates_df = master_data.nominal_rates(plant.stations)
    return losses.pareto_global(
        plant.class_totals, plant.readings_by_station, nominal_rates_df
    )


def pareto_by_station(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each station's stop, scrap and rework losses in equivalent hours."""
    plant = Plant(spark, input_dir)
    return losses.pareto_by_station(plant.class_totals, plant.readings_by_station)


def production_anomaly_zscore(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily plant output, flagging days more than three standard deviations from the mean."""
    return anomalies.production_zscore_anomalies(
        _load_daily_production(spark, input_dir)
    )


def production_anomaly_iqr(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily plant output, flagging days outside the interquartile range (IQR) fences."""
    return anomalies.production_iqr_anomalies(_load_daily_production(spark, input_dir))


def production_anomaly_moving_average(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily plant output, flagging days that deviate from the trailing moving average."""
    return anomalies.production_moving_average_anomalies(
        _load_daily_production(spark, input_dir)
    )


def scrap_prediction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the plant's daily scrap rate, its next predicted value and an alert for upward trends."""
    return anomalies.scrap_prediction(_load_daily_production(spark, input_dir))


def _load_daily_production(spark: SparkSession, input_dir: str) -> DataFrame:
    return production.aggregate_daily_production(
        Plant(spark, input_dir).readings_by_day
    )
