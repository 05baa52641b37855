"""Dashboard reports. Machine states are classified by label, and booking states are matched exactly."""

from pyspark.sql import DataFrame, SparkSession

from plantkpi.operators import (
    diagnosis,
    downtime,
    episodes,
    losses,
    oee,
    overview,
    quality,
    timeline,
    waiting,
)
from plantkpi.plant import Plant


def quality_kpi_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute quality, defect and scrap rates per station and day."""
    plant = Plant(spark, input_dir)
    return quality.quality_kpi_daily(plant.bookings_by_day, plant.stations)


def oee_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute availability, performance, quality and OEE per station and day, using a 30-second ideal cycle time."""
    return Plant(spark, input_dir).daily_oee


def downtime_by_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute downtime duration and event count per station, day and state label."""
    plant = Plant(spark, input_dir)
    return downtime.downtime_by_label(plant.label_totals, plant.stations)


def main_downtime_alert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the plant's largest downtime category, formatted as an alert banner."""
    return downtime.main_downtime_alert(downtime_by_label(spark, input_dir))


def pareto_daily_states(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank state labels by duration per station and day, flagging those within the cumulative 80% threshold."""
    plant = Plant(spark, input_dir)
    return losses.pareto_daily_states(plant.label_totals, plant.stations)


def dashboard_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join daily OEE with each station's MTBF and MTTR for the overview page."""
    plant = Plant(spark, input_dir)
    return overview.dashboard_overview(plant.daily_oee, plant.reliability)


def oee_station_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the minimum, maximum and mean daily OEE per station name."""
    return overview.oee_station_stats(Plant(spark, input_dir).daily_oee)


def oee_hierarchy_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up weekly OEE at every level from machine group to the whole network."""
    plant = Plant(spark, input_dir)
    return overview.oee_hierarchy_rollup(
        plant.daily_oee, plant.stations, plant.landed("sites")
    )


def oee_model_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the three OEE definitions per station, to explain discrepancies between reports."""
    plant = Plant(spark, input_dir)
    counter_based_oee = oee.oee_by_station(
        plant.class_totals, plant.readings_by_station
    )
    return overview.oee_model_comparison(
        plant.daily_oee, plant.daily_trend, counter_based_oee
    )


def failure_loss_diagnostic(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each station's most frequent failure, largest time loss and criticality."""
    return Plant(spark, input_dir).diagnosis


def station_action_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a recommended action for each station, ranked by priority."""
    return diagnosis.rank_by_priority(Plant(spark, input_dir).advice)


def criticality_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count stations per criticality level, most severe first."""
    return diagnosis.criticality_counts(Plant(spark, input_dir).advice)


def diagnostic_snapshot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one summary row with the highest-priority station and the station count per criticality level."""
    return diagnosis.diagnostic_snapshot(Plant(spark, input_dir).advice)


def bookings_by_machine_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate bookings and defects by machine state at booking time, to detect units booked during stops."""
    plant = Plant(spark, input_dir)
    return timeline.bookings_by_machine_state(plant.bookings, plant.states)


def defects_after_stops(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute defect rates by preceding stop type, for root cause analysis."""
    plant = Plant(spark, input_dir)
    return timeline.defects_after_stops(plant.bookings, plant.states)


def waiting_root_causes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stops elsewhere on a station's lines that overlap its waiting intervals, as input to a flow audit."""
    plant = Plant(spark, input_dir)
    return waiting.waiting_root_causes(plant.states, plant.line_stations)


def stop_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessionize each station's stops with a maximum gap of five minutes, so that each disruption counts once."""
    return episodes.stop_episodes(Plant(spark, input_dir).stops)
