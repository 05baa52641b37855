"""Strict parsers for timestamps, numbers and ids ingested as strings.

Spark's casts accept many formats that the plant's systems are not meant to send (``2025``, ``1e3``, ``NaN``), so
values are validated against a regex first. Leading and trailing spaces are ignored, and invalid input returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?:19|2\d)\d\d-\d\d-\d\d"
_TIME_OF_DAY_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"Z|[+-](?:(?:0\d|1[0-3])(?::\d\d)?|14(?::00)?)"

# The patterns only validate the format. The subsequent cast rejects values such as 30 February and 24:00:00.
TIMESTAMP_PATTERN = (
    f"{_DATE_PATTERN}(?:[ T]{_TIME_OF_DAY_PATTERN}(?:{_TIMEZONE_PATTERN})?)?"
)
NUMBER_PATTERN = r"-?\d{1,7}(?:\.\d{1,6})?"
ID_PATTERN = r"\d{1,18}"


def parse_timestamp(column: str) -> Column:
    """Parse a ``YYYY-MM-DD[ HH:MM:SS[.ffffff][zone]]`` timestamp. The time zone defaults to UTC."""
    text = f"trim({column})"
    zone_suffix = f"""CASE WHEN current_timezone() IN ('UTC', 'Etc/UTC') THEN ''
                            WHEN length({text}) = 10 THEN ' 00:00:00Z'
                            WHEN substr({text}, 20) RLIKE '[Z+-]' THEN ''
                            ELSE 'Z' END"""
    return _if_matches(
        text, TIMESTAMP_PATTERN, f"try_cast(concat({text}, {zone_suffix}) AS TIMESTAMP)"
    )


def parse_hundredths(column: str) -> Column:
    """Parse a plain decimal number into integer hundredths, rounded half away from zero."""
    text = f"trim({column})"
    # A double preserves all 13 digits and parses faster than a decimal. An offset slightly above 0.5 rounds
    # ties correctly, since no other value lies within 0.0001 of a tie.
    rounding_offset = f"if(startswith({text}, '-'), -0.50005D, 0.50005D)"
    return _if_matches(
        text,
        NUMBER_PATTERN,
        f"bigint(try_cast({text} AS DOUBLE) * 100 + {rounding_offset})",
    )


def parse_id(column: str) -> Column:
    """Parse an id of up to 18 digits as a bigint."""
    text = f"trim({column})"
    return _if_matches(text, ID_PATTERN, f"try_cast({text} AS BIGINT)")


def _if_matches(text: str, pattern: str, value: str) -> Column:
    return F.expr(rf"CASE WHEN {text} RLIKE r'\A{pattern}\z' THEN {value} END")
