"""Silver layer: typed tables with surrogate keys.

Only rows with a null id are dropped; duplicates are kept for the data quality checks to report.
Surrogate keys hash the raw id, while the stored id is trimmed. Columns outside the feed schema,
such as ``load_ts``, ``record_id`` or ``file_name``, pass through as trailing columns, so the same
functions work for initial loads, incremental deliveries and streams.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.arithmetic import TOTAL_TYPE
from martwright.functions.derived import Formulas
from martwright.functions.keys import expand_key, compact_key, surrogate_key
from martwright.operators.transforms import (
    calendar_fields,
    cast_lenient,
    fill_with_indicator,
    normalize_text,
    order_metrics,
    with_calendar,
    with_order_economics,
    with_review_flags,
)
from martwright.settings import Settings
from martwright.sources.feeds import CATEGORIES, CUSTOMERS, PRODUCTS, SALES, Feed

_CASE_INSENSITIVE_FIELDS = (
    "payment_method",
    "sales_channel",
    "customer_email",
    "status",
    "discontinued",
)


def trim_and_cast_fields(feed: Feed, rows: DataFrame) -> DataFrame:
    """Normalize text fields and cast the others to their declared types, keeping all rows."""
    lowercase_columns = [
        name for name in _CASE_INSENSITIVE_FIELDS if name in rows.columns
    ]
    return cast_fields(feed, normalize_text(rows, feed.text_fields, lowercase_columns))


def cast_fields(feed: Feed, rows: DataFrame) -> DataFrame:
    """Cast fields to their declared types, leaving text raw so it can be cleaned later."""
    types = feed.typed_fields.items()
    return cast_lenient(
        rows,
        {name: dtype for name, dtype in types if rows.schema[name].dataType != dtype},
    )


def layout_column_expressions(feed: Feed) -> dict[str, Column]:
    """Return expressions that derive the silver layout columns from :func:`cast_fields` output."""
    expressions = {
        name: (
            F.lower(F.trim(name)) if name in _CASE_INSENSITIVE_FIELDS else F.trim(name)
        )
        for name in feed.text_fields
    }
    if feed is SALES:
        expressions |= {"order_date": F.col("order_date")} | calendar_fields(
            "order_date", "order"
        )
    return expressions


def silver_sales(rows: DataFrame, settings: Settings) -> DataFrame:
    """Build silver sales with calendar fields, order metrics and review flags."""
    sales = (
        _add_keys_and_cast(SALES, rows, settings, CUSTOMERS, PRODUCTS)
        .transform(with_calendar, "order_date", "order")
        .transform(fill_with_indicator, "discount_applied", 0, "discount_was_null")
        .transform(fill_with_indicator, "shipping_cost", 0, "shipping_was_null")
        .transform(with_order_economics)
        .transform(
            with_review_flags,
            settings.flag_discount_threshold,
            settings.flag_shipping_pct,
        )
    )
    return sales.select(
        "order_sk",
        "customer_sk",
        "product_sk",
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        "order_month",
        "order_quarter",
        "order_year",
        "order_month_num",
        "order_quarter_num",
        "order_day_of_week",
        "order_day_of_year",
        "created_at",
        "order_amount",
        "order_quantity",
        "discount_applied",
        "shipping_cost",
        "discount_was_null",
        "shipping_was_null",
        "payment_method",
        "net_order_amount",
        "discount_amount",
        "unit_price",
        "is_zero_quantity",
        "is_high_discount",
        "is_high_shipping",
        *_passthrough_columns(SALES, rows),
    )


def sales_formulas(sales: DataFrame) -> Formulas:
    """Return the formulas that normally reproduce the keys and derived columns of ``sales``.

    ``order_month`` is excluded because stored sales are partitioned and filtered by it.
    """
    formulas_by_inputs = {
        ("order_date",): calendar_fields("order_date", "order"),
        ("order_amount", "order_quantity", "discount_applied"): order_metrics(),
    }
    for feed in (SALES, CUSTOMERS, PRODUCTS):
        formulas_by_inputs[(feed.id_field,)] = {feed.key: surrogate_key(feed.id_field)}
    available_columns = set(sales.columns) - {"order_month"}
    return {
        name: formula
        for inputs, formulas in formulas_by_inputs.items()
        for name, formula in formulas.items()
        if available_columns.issuperset([name, *inputs])
    }


def with_compact_keys(rows: DataFrame, *feeds: Feed) -> DataFrame:
    """Apply :func:`compact_key` to each feed's key in cleaned rows, skipping composite keys."""
    single_key_feeds = (feed for feed in feeds if len(feed.key_fields) == 1)
    return rows.withColumns(
        {feed.key: compact_key(feed.key, feed.id_field) for feed in single_key_feeds}
    )


def with_full_keys(rows: DataFrame, *feeds: Feed) -> DataFrame:
    """Expand the keys compacted by :func:`with_compact_keys`."""
    single_key_feeds = (feed for feed in feeds if len(feed.key_fields) == 1)
    return rows.withColumns(
        {feed.key: expand_key(feed.key) for feed in single_key_feeds}
    )


def silver_customers(rows: DataFrame, settings: Settings) -> DataFrame:
    """Build silver customers with membership dates and an active flag (null if status is null)."""
    return _add_keys_and_cast(CUSTOMERS, rows, settings).select(
        "customer_sk",
        "customer_id",
        "customer_name",
        "customer_email",
        "status",
        (F.col("status") == "active").alias("is_active"),
        F.col("start_date").alias("valid_from"),
        F.col("end_date").alias("valid_to"),
        *_passthrough_columns(CUSTOMERS, rows),
    )


def silver_products(rows: DataFrame, settings: Settings) -> DataFrame:
    """Build silver products with their surrogate key."""
    return _add_keys_and_cast(PRODUCTS, rows, settings).select(
        "product_sk",
        "product_id",
        "product_category_id",
        "product_name",
        *_passthrough_columns(PRODUCTS, rows),
    )


def silver_product_category(rows: DataFrame, settings: Settings) -> DataFrame:
    """Build silver category, price and stock data. Only the string ``true`` means discontinued."""
    return _add_keys_and_cast(CATEGORIES, rows, settings, PRODUCTS).select(
        "product_category_sk",
        "product_sk",
        "product_id",
        "category_id",
        "category_name",
        "subcategory",
        "brand",
        "supplier_id",
        "cost_price",
        "retail_price",
        "margin_percent",
        (F.col("retail_price") - F.col("cost_price"))
        .cast(TOTAL_TYPE)
        .alias("gross_margin_amount"),
        "stock_level",
        "reorder_point",
        (F.col("stock_level") <= F.col("reorder_point")).alias(
            "is_below_reorder_point"
        ),
        F.col("discontinued").eqNullSafe("true").alias("is_discontinued"),
        "launch_date",
        "last_updated",
        *_passthrough_columns(CATEGORIES, rows),
    )


def _add_keys_and_cast(
    feed: Feed, rows: DataFrame, settings: Settings, *parent_feeds: Feed
) -> DataFrame:
    keys = {
        key_feed.key: surrogate_key(key_feed.key_fields, settings.sk_delimiter)
        for key_feed in (feed, *parent_feeds)
    }
    return trim_and_cast_fields(
        feed, rows.filter(F.isnotnull(feed.id_field)).withColumns(keys)
    )


def _passthrough_columns(feed: Feed, rows: DataFrame) -> list[str]:
    return [name for name in rows.columns if name not in feed.fields]
