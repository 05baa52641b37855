"""Cleaned tables and shared aggregates derived from a landing zone."""

from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from plantkpi.operators import (
    availability,
    bookings,
    diagnosis,
    episodes,
    intervals,
    master_data,
    oee,
    orders,
    overview,
    production,
    states,
)
from plantkpi.operators.keys import STATION_KEY, STATION_DAY_KEY, deduplicate_earliest
from plantkpi.sources.landing import LandingZone


class Plant:
    """Shared inputs for reports and jobs. Each property is a lazy DataFrame; no data is loaded or persisted."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.landing = LandingZone(spark, input_dir)
        # List each table's files once, so all steps of a run see the same snapshot even as new files arrive.
        self.landed = cache(self.landing.read)

    @cached_property
    def stations(self) -> DataFrame:
        """The raw station master."""
        return self.landed("stations")

    @cached_property
    def line_stations(self) -> DataFrame:
        """The mapping between production lines and stations."""
        return master_data.line_stations(self.stations)

    @cached_property
    def lines(self) -> DataFrame:
        """The production lines and their names."""
        return master_data.production_lines(self.stations)

    @cached_property
    def orders(self) -> DataFrame:
        """One typed row per work order."""
        return orders.parse_work_orders(self.landed("work_orders"))

    @cached_property
    def assignments(self) -> DataFrame:
        """Deduplicated order-to-station assignments. Foreign keys are not validated."""
        return deduplicate_earliest(self.landed("active_workorders"))

    @cached_property
    def bookings(self) -> DataFrame:
        """Deduplicated bookings that have a station and a date."""
        return bookings.counted_bookings(self.landed("bookings"))

    @cached_property
    def states(self) -> DataFrame:
        """Deduplicated, complete machine states, as used by the dashboard."""
        return states.staged_states(self.landed("machine_condition_data"))

    @cached_property
    def stops(self) -> DataFrame:
        """States with a positive duration and a label other than Running, including their ingestion time."""
        return states.staged_states(
            self.landed("machine_condition_data"), ["created_at"]
        ).filter(episodes.is_stop())

    @cached_property
    def state_history(self) -> DataFrame:
        """Validated, closed state intervals, as used by the data mart."""
        return intervals.state_history(
            self.landed("machine_condition_data"),
            self.stations,
            self.landed("machine_conditions"),
        )

    @cached_property
    def bookings_by_day(self) -> DataFrame:
        """Booking totals per station and day."""
        return bookings.aggregate_bookings(self.bookings)

    @cached_property
    def bookings_by_station(self) -> DataFrame:
        """Booking totals per station."""
        return bookings.aggregate_bookings(self.bookings, STATION_KEY)

    @cached_property
    def label_totals(self) -> DataFrame:
        """Total state duration per station, day and label."""
        return states.label_totals(self.states)

    @cached_property
    def class_totals(self) -> DataFrame:
        """State duration by condition class over all parseable rows, as used by the counter-based reports."""
        return states.class_totals(
            self.landed("machine_condition_data"), states.build_class_lookup(self.spark)
        )

    @cached_property
    def readings_by_station(self) -> DataFrame:
        """Counter totals per station."""
        return production.aggregate_readings(self.landed("quality_data"), STATION_KEY)

    @cached_property
    def readings_by_day(self) -> DataFrame:
        """Plant-wide counter totals per day."""
        return production.aggregate_readings(
            self.landed("quality_data"), ["production_day"]
        )

    @cached_property
    def daily_oee(self) -> DataFrame:
        """OEE per station and day, using the dashboard definition."""
        station_days = oee.station_days(
            self.bookings_by_day, states.with_day_and_duration(self.states)
        )
        return oee.oee_daily(station_days, self.stations)

    @cached_property
    def daily_trend(self) -> DataFrame:
        """OEE per station and day, using the data mart definition."""
        return oee.oee_daily_trend(self.state_history, self.bookings_by_day)

    @cached_property
    def reliability(self) -> DataFrame:
        """MTBF and MTTR per station."""
        return availability.mtbf_mttr(self.state_history)

    @cached_property
    def measures(self) -> DataFrame:
        """The five input features of the anomaly models, per station and day."""
        return overview.station_day_measures(
            self.bookings_by_day, self.label_totals, self.reliability, self.stations
        )

    @cached_property
    def diagnosis(self) -> DataFrame:
        """Each station's mean OEE, most frequent failure and largest loss."""
        # OEE and the top causes share the same aggregates, so each feed is read and shuffled once.
        booking_totals = bookings.aggregate_bookings(
            self.bookings, [*STATION_DAY_KEY, "failed_id"]
        )
        daily_oee = oee.oee_daily(
            oee.station_days(booking_totals, self.label_totals), self.stations
        )
        return diagnosis.diagnose_stations(
            daily_oee,
            booking_totals,
            self.label_totals,
            self.landed("failure_types"),
            self.landed("failure_groups"),
        )

    @cached_property
    def advice(self) -> DataFrame:
        """The station diagnosis with recomputed criticality and a recommended action."""
        return diagnosis.recommend_actions(
            diagnosis.regrade_criticality(self.diagnosis)
        )
