"""Tests for exact rounding, strict string parsing and UTC date functions."""

import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from plantkpi.functions.clock import utc_day, utc_hour, week_start
from plantkpi.functions.exact import (
    zero_if_negligible,
    to_hundredths,
    percent,
    percent_product,
    ratio,
)
from plantkpi.functions.text import parse_hundredths, parse_id, parse_timestamp
from tests.building import configured, create_df, values

few_large_examples = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)
numbers_near_ties = st.from_regex(
    r"-?[0-9]{1,7}\.[0-9]{2}(5|4999|5001|[0-9]{0,4})", fullmatch=True
)


def round_half_up(fraction: Fraction, places: int = 2) -> float:
    return math.copysign(
        math.floor(abs(fraction) * 10**places + Fraction(1, 2)) / 10**places, fraction
    )


@few_large_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**9), 10**9), st.integers(-4000, 4000)),
        min_size=100,
        max_size=200,
    )
)
@example(
    [
        (201, 200),
        (-201, 200),
        (201, -200),
        (201, 20_000),
        (1, 8),
        (5, 0),
        (0, 0),
        (-1, 1000),
    ]
)
def test_quotients_round_half_away_from_zero(spark, pairs):
    df = create_df(spark, "n BIGINT, d BIGINT", pairs)
    for n, d, *actual in values(
        df.select("*", ratio("n", "d"), ratio("n", "d", places=4), percent("n", "d"))
    ):
        exact = Fraction(n, d) if d else None
        assert actual == (
            [round_half_up(exact), round_half_up(exact, 4), round_half_up(100 * exact)]
            if d
            else [None] * 3
        )


def test_ratio_distinguishes_tie_from_near_tie_at_30_digits(spark):
    pairs = [(Decimal(1005 * 10**27 - delta), Decimal(10**30)) for delta in (1, 0)]
    df = create_df(spark, "n DECIMAL(38, 0), d DECIMAL(38, 0)", pairs)
    assert values(df.select(ratio("n", "d"))) == [(1.0,), (1.01,)]


@pytest.mark.parametrize(
    "size", [1, 10**18], ids=["fits_a_decimal", "overflows_a_decimal"]
)
def test_percent_product_rounds_only_once(spark, size):
    df = create_df(spark, "a BIGINT, b BIGINT", [(2 * size, 3 * size)])
    assert values(df.select(percent_product(("a", "b"), ("a", "b"), ("a", "b")))) == [
        (29.63,)
    ]
    assert values(df.select(percent_product(("a", "b"), ("a", "b"), ("a", "0")))) == [
        (None,)
    ]


def test_percent_product_rounds_ties_and_near_ties_beyond_38_digits(spark):
    cases = [
        (
            sign * (51 * size + delta),
            100 * size,
            75 * (size + 7),
            100 * (size + 7),
            82 * (size + 3),
            100 * (size + 3),
        )
        for size in (765, 765_000_000_000, 10**35 + 1)
        for delta in (-1, 0, 1)
        for sign in (1, -1)
    ]
    df = create_df(
        spark,
        ", ".join(f"{name} DECIMAL(38, 0)" for name in "abcdef"),
        [map(Decimal, row) for row in cases],
    )
    for *operands, actual in values(
        df.select("*", percent_product(("a", "b"), ("c", "d"), ("e", "f")))
    ):
        assert actual == round_half_up(
            100
            * math.prod(map(Fraction, operands[::2]))
            / math.prod(map(Fraction, operands[1::2]))
        )


def test_to_hundredths_round_trips_rounded_values(spark):
    df = spark.range(-20_000, 20_000).selectExpr("id", "id / 100 AS value")
    assert df.filter(to_hundredths("value") != df.id).isEmpty()


def test_negligible_floating_point_error_is_zeroed(spark):
    df = create_df(spark, "x DOUBLE", [(-1e-12,), (1e-8,), (None,)])
    assert values(df.select(zero_if_negligible("x"))) == [(0.0,), (1e-8,), (None,)]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_parse_timestamp_accepts_only_valid_formats(spark, zone):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "  1900-01-01 00:00:00 ": datetime(1900, 1, 1),
        "2025-03-30 02:30:00": datetime(2025, 3, 30, 2, 30),
        "2999-12-31T23:59:59.999999Z": datetime(2999, 12, 31, 23, 59, 59, 999_999),
        "2025-01-06 08:00:00.5+01": datetime(2025, 1, 6, 7, 0, 0, 500_000),
        "2025-01-06T22:00:00-03:30": datetime(2025, 1, 7, 1, 30),
        "2025-01-06 14:00:00+14:00": datetime(2025, 1, 6),
        "2025-01-06 08:00:00-00:00": datetime(2025, 1, 6, 8),
    }
    # Synthetic values, deliberately malformed for this test.
    invalid = [
        *(
            "",
            "NULL",
            "epoch",
            "2025",
            "2025-1-6",
            "2025-02-29",
            "2025-13-01",
            "2025-00-10",
            "1899-12-31",
        ),
        *(
            "3000-01-01",
            "2025-01-06T",
            "2025-01-06Z",
            "2025-01-06\n",
            "\t2025-01-06",
            "٢٠٢٥-01-06",
        ),
        *(
            f"2025-01-06 {time}"
            for time in ("08:00", "24:00:00", "08:60:00", "23:59:60", " 08:00:00")
        ),
        *(f"2025-01-06 08:00:00{suffix}" for suffix in (".", ".1234567", "z", " Z")),
        *(
            f"2025-01-06 08:00:00+{offset}"
            for offset in ("1", "0100", "14:01", "15", "01:60")
        ),
    ]
    df = create_df(spark, "text STRING", [(text,) for text in [*valid, *invalid]])
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        actual = dict(values(df.select("text", parse_timestamp("text"))))
    assert actual == {
        text: timestamp.replace(tzinfo=UTC) for text, timestamp in valid.items()
    } | dict.fromkeys(invalid)


@few_large_examples
@given(st.lists(numbers_near_ties, min_size=40, max_size=80))
@example(["1.005", "-1.005", "0.004999", "9999999.995", "9999999.994999", " 7 ", "-0"])
def test_parse_hundredths_matches_decimal_rounding(spark, texts):
    df = create_df(spark, "text STRING", [(text,) for text in texts])
    for text, actual in values(df.select("text", parse_hundredths("text"))):
        assert actual == (100 * Decimal(text)).quantize(1, ROUND_HALF_UP)


def test_invalid_numbers_and_ids_parse_to_null(spark):
    texts = [
        "",
        "NULL",
        "NaN",
        "28,7",
        "1e3",
        "+1",
        ".5",
        "5.",
        "1.1234567",
        "1\n",
        "٣",
        "1" * 19,
        None,
    ]
    df = create_df(spark, "text STRING", [(text,) for text in texts])
    assert set(values(df.select(parse_hundredths("text"), parse_id("text")))) == {
        (None, None)
    }


def test_parse_id_accepts_only_unsigned_integers(spark):
    df = create_df(spark, "text STRING", [(" 007 ",), ("9" * 18,), ("-1",), ("1.0",)])
    assert values(df.select(parse_id("text"))) == [
        (7,),
        (10**18 - 1,),
        (None,),
        (None,),
    ]


def test_day_hour_and_week_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2025, 1, 5, 23, 45, tzinfo=UTC),
    ]
    df = create_df(spark, "t TIMESTAMP", [(timestamp,) for timestamp in timestamps])
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        actual = values(
            df.select(utc_day("t"), utc_hour("t"), week_start(utc_day("t")))
        )
    assert actual == [
        (
            date(1969, 12, 31),
            datetime(1969, 12, 31, 23, tzinfo=UTC),
            date(1969, 12, 29),
        ),
        (date(2025, 1, 5), datetime(2025, 1, 5, 23, tzinfo=UTC), date(2024, 12, 30)),
    ]
