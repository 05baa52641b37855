"""Division with exact rounding.

KPIs are rounded half away from zero, and several are derived from other rounded KPIs, so a
floating-point error at a tie (201/200 giving 1.00) would propagate. These functions divide integers
or decimals, keep one guard digit, round on that digit and only then convert to double.

An operand is a Column or a SQL expression such as ``"run_us + micro_stop_us"``. A null operand or a zero
divisor returns null.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Operand = Column | str | int

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
NOISE_FLOOR = 1e-9


def ratio(
    numerator: Operand, denominator: Operand, places: int = 2, times: int = 1
) -> Column:
    """Return ``times * numerator / denominator``, rounded to ``places`` decimal places."""
    scale = 10 ** (places + 1)
    scaled = _decimal_literal(times * scale) * _to_column(numerator)
    return _round_off_last_digit(
        _integer_divide(scaled, _to_column(denominator)), scale
    )


def percent(part: Operand, total: Operand) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return ratio(part, total, times=100)


def hours(micros: Operand) -> Column:
    """Convert microseconds to hours, rounded to two decimal places."""
    return ratio(micros, MICROS_PER_HOUR)


def minutes(micros: Operand) -> Column:
    """Convert microseconds to minutes, rounded to two decimal places."""
    return ratio(micros, MICROS_PER_MINUTE)


def percent_product(*fractions: tuple[str, str]) -> Column:
    """Return the product of integer (numerator, denominator) pairs as a percentage, rounded to two decimal places.

    Numerators and denominators are multiplied separately and divided once. If that overflows Spark's 38-digit
    decimal precision, the nearest integer quotient is estimated with doubles, then corrected by using long
    multiplication to check whether the exact quotient is smaller in magnitude.
    """
    scale = 1000
    numerators, denominators = zip(*fractions, strict=True)
    numerator = reduce(
        F.try_multiply, map(F.expr, numerators), _decimal_literal(100 * scale)
    )
    denominator = reduce(F.try_multiply, map(F.expr, denominators), _decimal_literal(1))
    approx_product = " * ".join(
        f"try_divide(double({num}), double({den}))" for num, den in fractions
    )
    is_overestimate = _is_smaller_product(
        [str(100 * scale), *numerators], ["nearest", *denominators]
    )
    fallback_sql = f"""transform(
        array(bigint(rint({100 * scale} * {approx_product}))),
        nearest -> nearest - if({is_overestimate}, bigint(sign(nearest)), 0)
    )[0]"""
    return _round_off_last_digit(
        F.coalesce(_integer_divide(numerator, denominator), F.expr(fallback_sql)), scale
    )


def to_hundredths(rounded: Operand) -> Column:
    """Convert a value already rounded to two decimal places to integer hundredths, for exact sums and comparisons."""
    return F.rint(_to_column(rounded) * 100).cast("long")


def mean_of_rounded(column: str) -> Column:
    """Aggregate values with two decimal places into an unrounded mean that is independent of row order."""
    return F.try_divide(F.sum(to_hundredths(column)), F.count(column) * 100)


def rounded_mean(column: str) -> Column:
    """Aggregate values with two decimal places into a mean, also rounded to two decimal places."""
    return ratio(F.sum(to_hundredths(column)), F.count(column) * 100)


def zero_if_negligible(value: Operand) -> Column:
    """Replace near-zero floating-point noise in an unrounded statistic with zero."""
    value = _to_column(value)
    return F.when(F.abs(value) < NOISE_FLOOR, 0.0).otherwise(value)


def _to_column(operand: Operand) -> Column:
    return operand if isinstance(operand, Column) else F.expr(str(operand))


def _decimal_literal(number: int) -> Column:
    return F.expr(f"{number}BD")


def _integer_divide(numerator: Column, denominator: Column) -> Column:
    return F.call_function("div", numerator, F.nullifzero(denominator))


def _round_off_last_digit(scaled: Column, scale: int) -> Column:
    return F.round(scaled, -1) / float(scale)


def _is_smaller_product(left: Sequence[str], right: Sequence[str]) -> str:
    """Build a SQL predicate for ``|product(left)| < |product(right)|``, given equally many integers on each side.

    Each integer is split into limbs (digit groups) short enough that a product of one limb from each fits a decimal.
    """
    width = 32 // len(left)
    n_limbs = -(-38 // width)
    base = f"{10**width}BD"
    zero = "CAST(0 AS DECIMAL(38, 0))"

    def multiply(factors: Sequence[str]) -> str:
        # Strip the sign from the string form, because Spark's abs keeps only 34 digits of a negative decimal.
        unsigned = (
            f"replace(string(CAST({factor} AS DECIMAL(38, 0))), '-')"
            for factor in factors
        )
        digits = (f"lpad({text}, {n_limbs * width}, '0')" for text in unsigned)
        term = f"coalesce(get(sofar, place - at), 0) * bigint(substr(digits, -{width} * (at + 1), {width}))"
        limb_sum = f"aggregate(sequence(0, {n_limbs - 1}), {zero}, (total, at) -> total + {term})"
        product = (
            f"transform(sequence(0, size(sofar) + {n_limbs - 2}), place -> {limb_sum})"
        )
        return f"aggregate(array({', '.join(digits)}), array({zero} + 1), (sofar, digits) -> {product})"

    differences = (
        f"zip_with({multiply(left)}, {multiply(right)}, (own, other) -> own - other)"
    )
    next_carry = (
        f"CAST((carry + owed - pmod(carry + owed, {base})) / {base} AS DECIMAL(38, 0))"
    )
    return f"aggregate({differences}, {zero}, (carry, owed) -> {next_carry}) < 0"
