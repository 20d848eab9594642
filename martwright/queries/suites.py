"""Queries that run the standard data quality suite on all tables or a subset."""

from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.arithmetic import percent
from martwright.models.catalog import ENRICHED, Catalog
from martwright.plans import checked
from martwright.plans.build import build_models
from martwright.quality.checks import FORMULA_RESULT
from martwright.quality.declare import TableChecks
from martwright.quality.ranking import ranked_violations
from martwright.quality.standard_suite import standard_suite
from martwright.queries.context import create_lazy_catalog, create_warehouse_catalog
from martwright.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    FEEDS,
    MASTER_FEEDS,
    PRODUCTS,
    SALES,
)

REVENUE_MARTS = (
    "revenue_by_category_monthly",
    "revenue_payment_mix",
    "seasonal_patterns",
    "daily_revenue",
)
ORDER_MARTS = ("customer_segments", "payment_analysis", "flagged_orders")


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality report for the raw tables and bronze views."""
    tables = [name for feed in FEEDS for name in (feed.raw, feed.bronze)]
    return _report(create_warehouse_catalog(spark, data_dir), tables)


def silver_sales_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality report for silver sales, including reconciliation with the raw table."""
    return _report(create_warehouse_catalog(spark, data_dir), [SALES.silver])


def silver_master_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality report for silver customers, products and categories."""
    return _report(
        create_warehouse_catalog(spark, data_dir),
        [feed.silver for feed in MASTER_FEEDS],
    )


def enriched_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched view's quality report. Duplicate master keys show as duplicate orders."""
    return _report(create_warehouse_catalog(spark, data_dir), [ENRICHED])


def gold_revenue_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four revenue marts and return their quality report."""
    catalog = create_warehouse_catalog(spark, data_dir)
    build_models(catalog, REVENUE_MARTS)
    return _report(catalog, REVENUE_MARTS)


def gold_order_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer tier, payment and flagged order marts and return their quality report."""
    catalog = create_warehouse_catalog(spark, data_dir)
    build_models(catalog, ORDER_MARTS)
    return _report(catalog, ORDER_MARTS)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the quality report for all layers."""
    catalog = create_warehouse_catalog(spark, data_dir)
    build_models(catalog, full_refresh=True)
    checked.run_checks(catalog)
    return checked.report_table(catalog.warehouse).read()


def build_with_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-table results of a build that stops if a table's violation rate exceeds 1.5%."""
    outcome = checked.build_with_checks(
        create_warehouse_catalog(spark, data_dir), tolerated_pct=Decimal("1.5")
    )
    return outcome.to_frame(spark)


def worst_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all violations of five checks, worst first, as of the evening of the initial load."""
    margin = percent(
        F.col("retail_price") - F.col("cost_price"), "retail_price", FORMULA_RESULT
    )
    category_checks = TableChecks(CATEGORIES.silver)
    category_checks.metric_consistency(
        "margin_percent", margin, label_column="product_id"
    )
    sales_checks = (
        TableChecks(SALES.silver, as_of=datetime(2025, 1, 6, 20))
        .grain_unique("customer_id", "product_id", "order_date")
        .orphan_keys("product_id", PRODUCTS.silver, "product_id")
        .orphan_keys("customer_id", CUSTOMERS.silver, "customer_id", allow_null=False)
        .freshness("created_at", warn_after_hours=12, include_warnings=True)
    )
    return ranked_violations(
        spark, create_lazy_catalog(spark, data_dir), [*category_checks, *sales_checks]
    )


def _report(catalog: Catalog, tables: Iterable[str]) -> DataFrame:
    suite = checked.filter_checks_by_table(
        standard_suite(catalog.settings.as_of), set(tables)
    )
    checked.run_checks(catalog, suite)
    return checked.report_table(catalog.warehouse).read()
