"""Defaults shared by reports and jobs."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

# The library never reads the system clock, so reruns are deterministic. This is the default
# reporting timestamp; the CLI passes the current time instead.
RUN_TIME = datetime(2025, 2, 10, tzinfo=UTC)
TODAY = RUN_TIME.date()

# Holdout periods before today, excluded from training and used to evaluate forecasts and breakdown risk.
FORECAST_HOLDOUT = timedelta(days=7)
RISK_HOLDOUT = timedelta(days=14)

SLOT_SECONDS_CONF = "spark.plantkpi.slotSeconds"


def slot_seconds(spark: SparkSession) -> int:
    """Return the configured length of the time slots used to sort a station's events (default: one hour).

    Slots mitigate skew by spreading a high-volume station across tasks. Reduce the length if an hour of its
    events is too large for one task. The setting never affects results.
    """
    return int(spark.conf.get(SLOT_SECONDS_CONF, "3600"))
