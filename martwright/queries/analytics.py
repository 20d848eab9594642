"""Revenue, customer and product analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from martwright.analytics import customers, products, revenue, sketches
from martwright.models.catalog import WEIGHTED
from martwright.plans.deliveries import preview_merge
from martwright.queries.context import (
    INITIAL_LOAD_TS,
    create_lazy_catalog,
    create_warehouse_catalog,
)
from martwright.queries.merges import category_price_history
from martwright.sources.feeds import CATEGORIES, CUSTOMERS, SALES


def quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter revenue growth by category."""
    return revenue.quarterly_growth(create_lazy_catalog(spark, data_dir)[WEIGHTED])


def top_products_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each month and category."""
    return revenue.top_products_monthly(create_lazy_catalog(spark, data_dir)[WEIGHTED])


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily revenue series per category for the reporting year."""
    catalog = create_lazy_catalog(spark, data_dir)
    return revenue.daily_revenue_trend(
        catalog[WEIGHTED], catalog.settings.end_date.year
    )


def customer_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customer value tiers before and after the deliveries are merged."""
    catalog = create_lazy_catalog(spark, data_dir)
    before = catalog[SALES.silver], catalog[CUSTOMERS.silver]
    after = (
        preview_merge(catalog, SALES, ["customer_id", "order_amount"]),
        preview_merge(catalog, CUSTOMERS, ["customer_id"]),
    )
    return customers.tier_migration(before, after, catalog.settings)


def tier_crossing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date each customer first reached each value tier."""
    catalog = create_lazy_catalog(spark, data_dir)
    return customers.tier_crossing_dates(catalog[SALES.silver], catalog.settings)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer accounts into identity groups by email, with each group's total spend."""
    catalog = create_lazy_catalog(spark, data_dir)
    return customers.identity_groups(catalog[CUSTOMERS.silver], catalog[SALES.silver])


def category_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net revenue, cost and margin by category."""
    catalog = create_lazy_catalog(spark, data_dir)
    return products.category_margins(catalog[SALES.silver], catalog[CATEGORIES.silver])


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products to reorder, with days of supply based on the last 90 days of demand."""
    catalog = create_lazy_catalog(spark, data_dir)
    sales = catalog[SALES.silver]
    categories = catalog[CATEGORIES.silver]
    return products.reorder_alerts(sales, categories, INITIAL_LOAD_TS.date())


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per month, quarter and year from monthly sketches."""
    catalog = create_warehouse_catalog(spark, data_dir)
    sketch_table = catalog.warehouse.table("gold", "monthly_sketches")
    sketch_table.replace(sketches.build_monthly_sketches(catalog[WEIGHTED]))
    return sketches.estimate_distinct_counts(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of order value per month and payment method."""
    return sketches.order_value_quantiles(
        create_lazy_catalog(spark, data_dir)[SALES.silver]
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot customer and product keys in the sales table."""
    return sketches.find_hot_keys(
        create_lazy_catalog(spark, data_dir)[SALES.silver],
        ["customer_id", "product_id"],
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    return customers.cohort_retention(
        create_lazy_catalog(spark, data_dir)[SALES.silver]
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sold product as A, B or C by revenue share."""
    return products.abc_classes(create_lazy_catalog(spark, data_dir)[SALES.silver])


def revenue_by_category_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue from merged sales by the category in effect at the time of sale."""
    columns = ["product_id", "order_month", "order_amount", "created_at", "load_ts"]
    sales = preview_merge(create_lazy_catalog(spark, data_dir), SALES, columns)
    return products.revenue_by_category_at_sale(
        sales, category_price_history(spark, data_dir)
    )
