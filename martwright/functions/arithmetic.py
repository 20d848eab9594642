"""Decimal arithmetic that rounds the exact result once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martwright.functions.columns import ColumnOrName, as_column

Number = int | float | Decimal

MONEY_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(28, 2)
UNIT_PRICE_TYPE = DecimalType(22, 6)
FRACTION_TYPE = DecimalType(8, 4)
PERCENT_TYPE = DecimalType(8, 2)


def decimal_literal(number: Number) -> Column:
    """Return a decimal literal. A float literal would coerce comparisons to floating point."""
    return F.lit(Decimal(format(Decimal(str(number)), "f")))


def typed_decimal_literal(number: Number, base_type: DecimalType) -> Column:
    """Return a decimal literal of ``base_type``, widening precision and scale as needed."""
    _, digits, exponent = Decimal(format(Decimal(str(number)), "f")).as_tuple()
    scale = max(base_type.scale, -exponent)
    integer_digits = max(base_type.precision - base_type.scale, len(digits) + exponent)
    return decimal_literal(number).cast(DecimalType(integer_digits + scale, scale))


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, result_type: DecimalType
) -> Column:
    """Divide and round to ``result_type``, returning null on division by zero or overflow.

    Spark rounds a wide decimal quotient to as few as six places, and double rounding can be off
    by a cent. Subtracting the remainder first truncates the quotient to one extra decimal place.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    remainder = F.try_mod(numerator, denominator * _decimal_step(result_type.scale + 1))
    adjusted_numerator = F.try_subtract(numerator, remainder)
    return F.try_divide(adjusted_numerator, denominator).try_cast(result_type)


def fast_safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, result_type: DecimalType
) -> Column:
    """Compute the same result as :func:`safe_divide` about ten times faster, for row-level use.

    Floating-point error is well below 1% of the last decimal place here, so it is safe to round
    the float quotient. Only very large quotients and near ties fall back to decimal division.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    scaled_quotient = F.try_divide(numerator * 10.0**result_type.scale, denominator)
    nearest_int = F.rint(scaled_quotient)
    use_fast_path = (F.abs(scaled_quotient) < 1e12) & (
        F.abs(scaled_quotient - nearest_int) < 0.49
    )
    rounded = (
        nearest_int.try_cast("bigint") * _decimal_step(result_type.scale)
    ).try_cast(result_type)
    return F.when(use_fast_path, rounded).otherwise(
        safe_divide(numerator, denominator, result_type)
    )


def percent(
    part: ColumnOrName, total: ColumnOrName, result_type: DecimalType = TOTAL_TYPE
) -> Column:
    """Return ``part`` as a percentage of ``total``, normally between 0 and 100."""
    return safe_divide(F.try_multiply(part, decimal_literal(100)), total, result_type)


def growth_percent(current: ColumnOrName, previous: ColumnOrName) -> Column:
    return percent(as_column(current) - as_column(previous), previous)


def _decimal_step(scale: int) -> Column:
    return decimal_literal(Decimal(1).scaleb(-scale))
