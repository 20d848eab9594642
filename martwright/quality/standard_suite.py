"""The standard suite of 153 data quality checks applied to every build."""

from datetime import datetime

from pyspark.sql import DataFrame

from martwright.models.marts import TIERS
from martwright.models.silver import trim_and_cast_fields
from martwright.quality.declare import TableChecks
from martwright.quality.suite import Check, Tables
from martwright.sources.feeds import (
    CATEGORY_NAMES,
    CUSTOMER_STATUSES,
    PAYMENT_METHODS,
    SALES,
)


def standard_suite(as_of: datetime | None = None) -> list[Check]:
    """Return the checks for all raw tables and models, with ``as_of`` as the current time."""
    all_table_checks = (
        *_raw_checks(),
        *_bronze_checks(),
        *_silver_checks(as_of),
        *_gold_checks(as_of),
    )
    return [check for table_checks in all_table_checks for check in table_checks]


def _raw_checks() -> list[TableChecks]:
    return [
        TableChecks("raw_sales_fact")
        .not_null("order_id", "product_id", "customer_id", "order_date", "order_amount")
        .not_null("payment_method")
        .unique("order_id")
        .accepted_values("payment_method", PAYMENT_METHODS),
        TableChecks("raw_customers")
        .not_null("customer_id", "customer_email")
        .unique("customer_id", "customer_email")
        .accepted_values("status", CUSTOMER_STATUSES),
        TableChecks("raw_products").not_null("product_id").unique("product_id"),
        TableChecks("raw_product_category")
        .not_null("product_id")
        .unique("product_id")
        .accepted_values("category_name", CATEGORY_NAMES),
    ]


def _bronze_checks() -> list[TableChecks]:
    return [
        TableChecks("bronze_sales")
        .not_null("order_id", "order_amount", "payment_method")
        .not_null("load_ts"),
        TableChecks("bronze_customers").not_null("customer_id", "load_ts"),
        TableChecks("bronze_products").not_null("product_id", "load_ts"),
        TableChecks("bronze_product_category").not_null("product_id", "load_ts"),
    ]


def _silver_checks(as_of: datetime | None) -> list[TableChecks]:
    return [
        TableChecks("silver_sales", as_of)
        .not_null(
            "order_sk", "customer_sk", "product_sk", "order_id", "order_date", "load_ts"
        )
        .not_null("order_amount", "order_quantity", "discount_applied", "shipping_cost")
        .not_null("payment_method", "net_order_amount")
        .not_null("is_zero_quantity", "is_high_discount", "is_high_shipping")
        .unique("order_sk", "order_id")
        .null_keys("order_sk")
        .duplicate_keys("order_sk", "order_id")
        .no_future_dates("order_date")
        .no_data_loss("order_date", _dated_raw_sales, "order_date")
        .row_counts("order_date", _dated_raw_sales, "order_date")
        .positive("order_amount")
        .group_sums("order_amount", "product_id", min_value=0, allow_zero=False)
        .fraction("discount_applied")
        .accepted_range("shipping_cost", min_value=0)
        .accepted_values("payment_method", PAYMENT_METHODS)
        .not_blank("payment_method")
        .metric_consistency("net_order_amount", "order_amount * (1 - discount_applied)")
        .freshness("load_ts"),
        TableChecks("silver_customers")
        .not_null("customer_sk", "customer_id", "customer_email")
        .not_null("status", "is_active", "valid_from", "load_ts")
        .unique("customer_sk", "customer_id", "customer_email")
        .accepted_values("status", CUSTOMER_STATUSES),
        TableChecks("silver_products")
        .not_null("product_sk", "product_id", "product_name", "load_ts")
        .unique("product_sk", "product_id"),
        TableChecks("silver_product_category")
        .not_null("product_category_sk", "product_sk", "product_id", "category_name")
        .not_null(
            "cost_price", "retail_price", "margin_percent", "is_discontinued", "load_ts"
        )
        .unique("product_category_sk", "product_id")
        .accepted_values("category_name", CATEGORY_NAMES)
        .positive("cost_price", "retail_price")
        .accepted_range("margin_percent", 0, 100),
        TableChecks("sales_enriched")
        .not_null(
            "order_sk", "order_id", "order_date", "category_name", "payment_method"
        )
        .not_null("order_amount", "discount_applied")
        .unique("order_sk", "order_id")
        .not_blank("category_name")
        .null_rate("category_name")
        .positive("order_amount")
        .fraction("discount_applied"),
    ]


def _gold_checks(as_of: datetime | None) -> list[TableChecks]:
    return [
        TableChecks("revenue_by_category_monthly", as_of)
        .not_null(
            "order_month", "category_name", "total_revenue", "total_orders", "load_ts"
        )
        .positive("total_revenue")
        .freshness("load_ts"),
        TableChecks("revenue_payment_mix")
        .not_null("order_month", "category_name", "payment_method", "load_ts")
        .accepted_range("pct_revenue_by_payment", 0, 100),
        TableChecks("customer_segments")
        .not_null("customer_id", "customer_name", "customer_tier")
        .not_null("total_orders", "total_purchase_amount", "load_ts")
        .unique("customer_id")
        .grain_unique("customer_id")
        .accepted_values("customer_tier", TIERS),
        TableChecks("payment_analysis")
        .not_null(
            "payment_method",
            "total_revenue",
            "avg_order_value",
            "total_orders",
            "load_ts",
        )
        .unique("payment_method")
        .positive("total_revenue")
        .accepted_range("pct_of_total_revenue", 0, 100),
        TableChecks("flagged_orders")
        .not_null("order_id", "order_date", "order_amount")
        .not_null("discount_applied", "shipping_cost", "load_ts")
        .unique("order_id")
        .positive("order_amount"),
        TableChecks("seasonal_patterns")
        .not_null(
            "category_name",
            "order_month",
            "monthly_revenue",
            "coefficient_of_variation",
        )
        .not_null("is_best_month", "is_worst_month", "load_ts")
        .grain_unique("category_name", "order_month"),
        TableChecks("daily_revenue")
        .not_null("order_date", "total_revenue", "total_orders", "load_ts")
        .unique("order_date"),
    ]


def _dated_raw_sales(tables: Tables) -> DataFrame:
    return trim_and_cast_fields(SALES, tables[SALES.raw])
