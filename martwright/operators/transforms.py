"""Row-level cleaning transformations. All are shuffle-free and support streaming DataFrames."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from martwright.functions.arithmetic import (
    TOTAL_TYPE,
    UNIT_PRICE_TYPE,
    Number,
    decimal_literal,
    zero_if_null,
    fast_safe_divide,
)
from martwright.functions.columns import ColumnOrName, Names, as_names
from martwright.functions.dates import parse_date_range, day_literal, utc_timestamp
from martwright.functions.keys import KEY_DELIMITER, surrogate_key
from martwright.functions.parsing import parse
from martwright.settings import HIGH_DISCOUNT, HIGH_SHIPPING_SHARE


def with_load_ts(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add or replace ``load_ts`` with ``as_of`` in UTC, defaulting to the query timestamp."""
    return df.withColumn("load_ts", utc_timestamp(as_of))


def with_surrogate_key(
    df: DataFrame, name: str, columns: Names, delimiter: str = KEY_DELIMITER
) -> DataFrame:
    """Add a surrogate key derived from one or more columns."""
    return df.withColumn(name, surrogate_key(columns, delimiter))


def with_safe_ratio(
    df: DataFrame,
    name: str,
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    default: Number | None = None,
    result: DecimalType = UNIT_PRICE_TYPE,
) -> DataFrame:
    """Add a ratio column that falls back to ``default`` when the denominator is null or 0.

    A null numerator with a valid denominator still yields null.
    """
    quotient = fast_safe_divide(numerator, denominator, result)
    if default is not None:
        fallback = decimal_literal(default).cast(result)
        quotient = F.when(zero_if_null(denominator) == 0, fallback).otherwise(quotient)
    return df.withColumn(name, quotient)


def filter_date_range(
    df: DataFrame, column: str, start: date | str, end: date | str
) -> DataFrame:
    """Keep rows dated from ``start`` to ``end`` inclusive. Raise if the range is reversed."""
    start_date, end_date = parse_date_range(start, end)
    return df.filter(
        F.col(column)
        .cast("date")
        .between(day_literal(start_date), day_literal(end_date))
    )


def cast_lenient(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast string columns to the given types. Invalid values become null; no rows are dropped."""
    return df.withColumns(
        {name: parse(name, data_type) for name, data_type in types.items()}
    )


def normalize_text(df: DataFrame, trim: Names = (), lower: Names = ()) -> DataFrame:
    """Trim spaces from the ``trim`` columns; trim and lowercase the ``lower`` columns."""
    trimmed = {name: F.trim(name) for name in as_names(trim)}
    lowercased = {name: F.lower(F.trim(name)) for name in as_names(lower)}
    return df.withColumns(trimmed | lowercased)


def fill_with_indicator(
    df: DataFrame, column: str, default: object, flag: str
) -> DataFrame:
    """Fill nulls in ``column``, preserving its type, and add ``flag`` as a null indicator."""
    fill_value = F.lit(default).cast(df.schema[column].dataType)
    return df.withColumns(
        {flag: F.isnull(column), column: F.coalesce(column, fill_value)}
    )


def calendar_fields(date_column: str, prefix: str) -> dict[str, Column]:
    return {
        f"{prefix}_month": F.trunc(date_column, "month"),
        f"{prefix}_quarter": F.trunc(date_column, "quarter"),
        f"{prefix}_year": F.year(date_column),
        f"{prefix}_month_num": F.month(date_column),
        f"{prefix}_quarter_num": F.quarter(date_column),
        f"{prefix}_day_of_week": F.dayofweek(date_column) - 1,
        f"{prefix}_day_of_year": F.dayofyear(date_column),
    }


def with_calendar(df: DataFrame, date_column: str, prefix: str) -> DataFrame:
    """Add calendar fields. Month and quarter are truncated to their first day; Sunday is day 0."""
    return df.withColumns(calendar_fields(date_column, prefix))


def order_metrics() -> dict[str, Column]:
    amount = F.col("order_amount")
    discount = F.col("discount_applied")
    return {
        "net_order_amount": (amount * (1 - discount)).cast(TOTAL_TYPE),
        "discount_amount": (amount * discount).cast(TOTAL_TYPE),
        "unit_price": fast_safe_divide(amount, "order_quantity", UNIT_PRICE_TYPE),
    }


def with_order_economics(df: DataFrame) -> DataFrame:
    """Add the net order amount, discount amount and gross unit price.

    Net and discount amounts are rounded separately, so their sum may differ from gross by a cent.
    """
    return df.withColumns(order_metrics())


def is_high_discount(threshold: Number = HIGH_DISCOUNT) -> Column:
    return F.col("discount_applied") > decimal_literal(threshold)


def is_high_shipping(threshold: Number = HIGH_SHIPPING_SHARE) -> Column:
    """Flag high shipping. Null for a null amount; true for a negative one, even if shipping is 0."""
    return F.col("shipping_cost") > F.col("order_amount") * decimal_literal(threshold)


def with_review_flags(
    df: DataFrame,
    discount: Number = HIGH_DISCOUNT,
    shipping: Number = HIGH_SHIPPING_SHARE,
) -> DataFrame:
    """Flag orders with zero or null quantity, a high discount or a high shipping-to-amount ratio."""
    return df.withColumns(
        {
            "is_zero_quantity": zero_if_null("order_quantity") == 0,
            "is_high_discount": is_high_discount(discount),
            "is_high_shipping": is_high_shipping(shipping),
        }
    )
