"""Null handling, ratios and type conversions for numeric columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(100.0 * part, total)


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return the ratio of two counts rounded half up, or 0 if the denominator is 0.

    Rounding uses integer arithmetic because a ratio such as 201/200 cannot be represented exactly as a double.
    """
    dividend = numerator.cast("decimal(24,0)")
    divisor = denominator.cast("decimal(24,0)")
    scaled_ratio = call_function(
        "div", dividend * (2 * 10**digits) + divisor, divisor * 2
    )
    return when(denominator == 0, 0.0).otherwise(scaled_ratio / float(10**digits))


def parse_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation as a double, returning null if it is malformed or not finite."""
    return finite_or_null(when(text.rlike(DECIMAL_PATTERN), text).cast("double"))


def truncate_to_long(value: Column) -> Column:
    """Truncate a double toward zero, returning null on 64-bit overflow."""
    return when((value >= -(2.0**63)) & (value < 2.0**63), value).cast("bigint")
