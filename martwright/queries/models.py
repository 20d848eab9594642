"""Queries that build individual models or the full warehouse."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from martwright.models import marts
from martwright.models.catalog import WEIGHTED, Catalog
from martwright.plans.build import build_models, control_totals, select_models
from martwright.queries.context import (
    INITIAL_LOAD_SETTINGS,
    INITIAL_LOAD_TS,
    create_lazy_catalog,
    create_warehouse_catalog,
)


def bronze_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four bronze views and return ``bronze_sales``."""
    build_models(create_lazy_catalog(spark, data_dir), ["bronze"])
    return spark.table("bronze_sales")


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view of raw customers with a load timestamp."""
    return _publish_and_read(spark, data_dir, "bronze_customers")


def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view of raw products with a load timestamp."""
    return _publish_and_read(spark, data_dir, "bronze_products")


def bronze_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view of raw category, price and stock data with a load timestamp."""
    return _publish_and_read(spark, data_dir, "bronze_product_category")


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned sales table, partitioned by month and clustered by day and customer."""
    return _build_and_read(spark, data_dir, "silver_sales")


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned customers table, clustered by status."""
    return _build_and_read(spark, data_dir, "silver_customers")


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned products table."""
    return _build_and_read(spark, data_dir, "silver_products")


def silver_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned category, price and stock table, clustered by category."""
    return _build_and_read(spark, data_dir, "silver_product_category")


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the denormalized view of sales joined to master data."""
    return _publish_and_read(spark, data_dir, "sales_enriched")


def revenue_by_category_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of revenue, orders, units and average order value by month and category."""
    return _build_and_read(spark, data_dir, "revenue_by_category_monthly")


def revenue_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of payment method shares and zero-quantity orders by month and category."""
    return _build_and_read(spark, data_dir, "revenue_payment_mix")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build only the customer value tier mart and its upstream models."""
    return _build_and_read(spark, data_dir, "customer_segments", with_upstream=True)


def payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of revenue and orders by payment method."""
    return _build_and_read(spark, data_dir, "payment_analysis")


def flagged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of orders with a high discount or a high shipping cost."""
    return _build_and_read(spark, data_dir, "flagged_orders")


def seasonal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of monthly revenue by category with growth, extremes and volatility."""
    return _build_and_read(spark, data_dir, "seasonal_patterns")


def seasonal_patterns_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seasonal patterns with the same quarter-over-quarter growth on a quarter's months."""
    catalog = create_lazy_catalog(spark, data_dir)
    return marts.seasonal_patterns(catalog[WEIGHTED], catalog.settings, qoq="quarter")


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily revenue mart for the default reporting year."""
    return _build_and_read(spark, data_dir, "daily_revenue")


def daily_revenue_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart, then rerun only June a day later from the stored silver tables."""
    initial_catalog = create_warehouse_catalog(spark, data_dir)
    build_models(initial_catalog, select_models(["daily_revenue"], with_upstream=True))
    june_settings = replace(
        INITIAL_LOAD_SETTINGS,
        as_of=INITIAL_LOAD_TS + timedelta(days=1),
        start_date=date(2024, 6, 1),
        end_date=date(2024, 6, 30),
    )
    rerun_catalog = Catalog(
        spark, warehouse=initial_catalog.warehouse, settings=june_settings
    )
    build_models(rerun_catalog, ["daily_revenue"])
    return rerun_catalog["daily_revenue"]


def build_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all sixteen models from the raw tables and return their control totals."""
    catalog = create_warehouse_catalog(spark, data_dir)
    build_models(catalog, full_refresh=True)
    return control_totals(catalog)


def _publish_and_read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    build_models(create_lazy_catalog(spark, data_dir), [name])
    return spark.table(name)


def _build_and_read(
    spark: SparkSession, data_dir: str, name: str, with_upstream: bool = False
) -> DataFrame:
    catalog = create_warehouse_catalog(spark, data_dir)
    build_models(catalog, select_models([name], with_upstream))
    return catalog[name]
