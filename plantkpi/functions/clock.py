"""Column expressions for days, weeks, time buckets and durations, always computed in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400


def time_bucket(timestamp: str, seconds: int) -> Column:
    """Return the index of the bucket containing ``timestamp``, counting ``seconds``-wide buckets from the epoch."""
    return F.expr(f"floor(unix_seconds({timestamp}) / {seconds})")


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY))


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def micros_between(start: str, end: str) -> Column:
    """Return ``end - start`` in microseconds, as a decimal so that plant-wide sums cannot overflow."""
    return F.expr(f"CAST(unix_micros({end}) - unix_micros({start}) AS DECIMAL(18, 0))")
