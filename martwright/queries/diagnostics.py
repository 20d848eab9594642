"""Queries that profile the sales data and diagnose and repair data quality issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from martwright.models.catalog import WEIGHTED
from martwright.models.silver import trim_and_cast_fields, with_compact_keys
from martwright.operators.joins import union_all, union_labelled
from martwright.operators.merge import rows_after_watermark
from martwright.operators.transforms import (
    cast_lenient,
    with_safe_ratio,
    with_surrogate_key,
)
from martwright.plans.checked import quarantine_sales, quarantined_sales_table
from martwright.plans.deliveries import cleaned_deliveries, preview_merge
from martwright.quality import arrivals, diagnostics, profile
from martwright.queries.context import create_lazy_catalog, create_warehouse_catalog
from martwright.sources.feeds import CATEGORIES, CUSTOMERS, FEEDS, PRODUCTS, SALES


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and skew for every raw column."""
    catalog = create_lazy_catalog(spark, data_dir)
    profiles = {
        feed.raw: profile.profile_columns(catalog[feed.raw], list(feed.fields))
        for feed in FEEDS
    }
    return union_labelled("table_name", profiles)


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unparseable raw dates and numbers that become null during cleaning."""
    catalog = create_lazy_catalog(spark, data_dir)
    cast_failures = {
        feed.raw: profile.unreadable_values(feed, catalog[feed.raw])
        for feed in FEEDS
        if feed.typed_fields
    }
    return union_labelled("table_name", cast_failures)


def rekey_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each (order, product, date) surrogate key to a new key built with the ``~`` delimiter."""
    key_columns = ("order_id", "product_id", "order_date")
    raw = create_lazy_catalog(spark, data_dir)[SALES.raw]
    return (
        cast_lenient(raw.select(*key_columns), {"order_date": DateType()})
        .distinct()
        .transform(with_surrogate_key, "old_key", key_columns)
        .transform(with_surrogate_key, "new_key", key_columns, "~")
    )


def safe_unit_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's amount and shipping per unit (null and 0 if quantity is zero or null)."""
    sales = trim_and_cast_fields(
        SALES,
        create_lazy_catalog(spark, data_dir)[SALES.raw].filter(F.isnotnull("order_id")),
    )
    return (
        sales.select("order_id", "order_amount", "shipping_cost", "order_quantity")
        .transform(with_safe_ratio, "amount_per_unit", "order_amount", "order_quantity")
        .transform(
            with_safe_ratio, "shipping_per_unit", "shipping_cost", "order_quantity", 0
        )
    )


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and store valid sales, and return quarantined raw rows with their failing columns."""
    catalog = create_warehouse_catalog(spark, data_dir)
    quarantine_sales(catalog)
    return quarantined_sales_table(catalog.warehouse).read()


def latest_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales to the latest version of each order."""
    return diagnostics.latest_order_versions(
        create_lazy_catalog(spark, data_dir)[SALES.silver]
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and revenue across raw, silver and the mart input."""
    catalog = create_lazy_catalog(spark, data_dir)
    raw = trim_and_cast_fields(SALES, catalog[SALES.raw])
    return diagnostics.revenue_reconciliation(
        raw, catalog[SALES.silver], catalog[WEIGHTED]
    )


def recategorised_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with multiple categories after the merge, and their double-counted revenue."""
    catalog = create_lazy_catalog(spark, data_dir)
    return diagnostics.recategorised_products(
        preview_merge(catalog, SALES, ["product_sk", "order_amount"]),
        preview_merge(catalog, CATEGORIES, ["product_sk", "product_id"]),
    )


def padded_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that fail to match sales only because of padded join keys."""
    catalog = create_lazy_catalog(spark, data_dir)
    mismatches = {
        master.id_field: diagnostics.padded_key_mismatches(
            catalog[SALES.silver], catalog[master.silver], master
        )
        for master in (CUSTOMERS, PRODUCTS)
    }
    return union_labelled("column_name", mismatches)


def orders_outside_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders dated outside the customer's membership period."""
    catalog = create_lazy_catalog(spark, data_dir)
    return diagnostics.orders_outside_membership(
        catalog[SALES.silver], catalog[CUSTOMERS.silver]
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order amounts that are outliers for their product."""
    return diagnostics.amount_outliers(
        create_lazy_catalog(spark, data_dir)[SALES.silver]
    )


def delivery_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes to existing orders by sales delivery and column."""
    catalog = create_lazy_catalog(spark, data_dir)
    existing = catalog[SALES.silver]
    incoming = rows_after_watermark(
        cleaned_deliveries(catalog, SALES), existing, "load_ts"
    )
    fields = [name for name in SALES.fields if name != SALES.id_field]
    existing = with_compact_keys(existing, SALES)
    incoming = with_compact_keys(incoming, SALES)
    return arrivals.changed_columns(existing, incoming, SALES.key, fields)


def early_arriving_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that arrived before their customer or product record."""
    catalog = create_lazy_catalog(spark, data_dir)
    sales = cleaned_deliveries(catalog, SALES)
    early_arrivals = {
        master.id_field: arrivals.find_early_arriving_sales(
            sales,
            union_all([catalog[master.silver], cleaned_deliveries(catalog, master)]),
            master,
        )
        for master in (CUSTOMERS, PRODUCTS)
    }
    return union_labelled("column_name", early_arrivals)


def delivery_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each delivery's distribution shift in payment method, quantity and discount."""
    catalog = create_lazy_catalog(spark, data_dir)
    columns = ("payment_method", "order_quantity", "discount_applied")
    deliveries = cleaned_deliveries(catalog, SALES)
    return arrivals.distribution_shift(catalog[SALES.silver], deliveries, columns)
