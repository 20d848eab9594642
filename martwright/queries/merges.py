"""Queries that merge deliveries, the incremental batches received after the initial load."""

from datetime import date, datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import utc_timestamp
from martwright.models.catalog import Catalog
from martwright.operators.incremental import incremental_load
from martwright.operators.joins import union_labelled
from martwright.operators.merge import high_water_mark, rows_after_watermark
from martwright.operators.transforms import cast_lenient
from martwright.plans.build import build_models, published_totals
from martwright.plans.deliveries import (
    SALES_BY_MONTH,
    audit_against_extract,
    audit_merge,
    read_deliveries,
    merge_deliveries,
    monthly_revenue_table,
    restate_monthly_revenue,
    scheduled_build,
    track_history,
    update_models,
)
from martwright.queries.context import (
    INITIAL_LOAD_SETTINGS,
    INITIAL_LOAD_TS,
    create_lazy_catalog,
    create_warehouse_catalog,
)
from martwright.settings import Settings
from martwright.sources.feeds import CATEGORIES, CUSTOMERS, FEEDS, PRODUCTS, SALES, Feed
from martwright.sources.warehouse import Warehouse

# The source system supplies sales_channel from this timestamp onward.
CHANNEL_INTRODUCED = datetime(2025, 1, 27)
# Sales before this date are archived and absent from the later source extract.
ARCHIVED_BEFORE = date(2024, 7, 1)

ORDER_COLUMNS = ("order_sk", *SALES.fields)

# Serialize publishing, because all sessions in an application share the published model names.
_PUBLISH_LOCK = Lock()


def merge_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late-arriving and corrected orders and return the silver sales table."""
    return _merge_and_read(spark, data_dir, SALES)


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all customer deliveries and return the silver customer table."""
    return _merge_and_read(spark, data_dir, CUSTOMERS)


def merge_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all product deliveries and return the silver product table."""
    return _merge_and_read(spark, data_dir, PRODUCTS)


def merge_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into the silver category table; recategorised products keep old rows."""
    return _merge_and_read(spark, data_dir, CATEGORIES)


def merge_by_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sales with ``created_at`` as the high-water mark, which drops late-arriving rows."""
    return _merge_and_read(spark, data_dir, SALES, "created_at").select(
        *ORDER_COLUMNS, "load_ts"
    )


def merge_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sales with schema evolution: later deliveries add the ``sales_channel`` column."""
    catalog = create_warehouse_catalog(spark, data_dir)
    has_channel = F.col("load_ts") >= utc_timestamp(CHANNEL_INTRODUCED)
    deliveries = read_deliveries(catalog, SALES, new_fields=["sales_channel"])
    merge_deliveries(
        catalog, SALES, deliveries.filter(~has_channel).drop("sales_channel")
    )
    merge_deliveries(catalog, SALES, deliveries.filter(has_channel))
    return catalog[SALES.silver].select(*ORDER_COLUMNS, "load_ts", "sales_channel")


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skipped, superseded, updated and inserted rows for each table and delivery."""
    catalog = create_lazy_catalog(spark, data_dir)
    return union_labelled(
        "table_name", {feed.silver: audit_merge(catalog, feed) for feed in FEEDS}
    )


def build_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled build over all deliveries and return monthly revenue by category."""
    catalog = create_warehouse_catalog(
        spark, data_dir, Settings(raw_loaded_at=INITIAL_LOAD_TS)
    )
    scheduled_build(catalog)
    return catalog["revenue_by_category_monthly"].drop("load_ts")


def published_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and update the models, then return their published totals as read by a new session."""
    warehouse = Warehouse.temporary(spark, publishes=True)
    with _PUBLISH_LOCK:
        build_models(Catalog(spark, data_dir, warehouse, INITIAL_LOAD_SETTINGS))
        update_models(
            Catalog(spark, data_dir, warehouse, Settings(raw_loaded_at=INITIAL_LOAD_TS))
        )
        return published_totals(spark)


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile with the source extract to find keys with missed inserts, deletes or updates."""
    catalog = create_lazy_catalog(spark, data_dir)
    audits = {
        feed.silver: audit_against_extract(catalog, feed, ARCHIVED_BEFORE)
        for feed in FEEDS
    }
    return union_labelled("table_name", audits)


def watermark_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming sales with ``created_at`` after the initial load's high-water mark."""
    catalog = create_lazy_catalog(spark, data_dir)
    existing = catalog[SALES.silver]
    deliveries = cast_lenient(catalog[SALES.deliveries], SALES.typed_fields)
    return rows_after_watermark(deliveries, existing, "created_at").select(
        "record_id",
        "order_id",
        "created_at",
        high_water_mark(existing, "created_at").alias("high_water_mark"),
    )


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months whose stored revenue or order count changes after merging deliveries."""
    catalog = create_warehouse_catalog(spark, data_dir)
    sales = catalog.warehouse.table("silver", "order_amounts", SALES_BY_MONTH)
    totals = monthly_revenue_table(catalog.warehouse)
    # Store order_id too, so shuffles can use it instead of the much larger surrogate key.
    columns = ("order_sk", "order_id", "order_month", "order_amount", "load_ts")

    def clean_sales(df: DataFrame) -> DataFrame:
        return catalog.cleaner(SALES)(df).select(*columns, "record_id")

    sales.replace(catalog[SALES.silver].select(*columns))
    restate_monthly_revenue(sales, totals)
    incremental_load(
        read_deliveries(catalog, SALES),
        sales,
        clean_sales,
        SALES.key,
        sequence="record_id",
    )
    return restate_monthly_revenue(sales, totals)


def customer_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer's status and email."""
    return track_history(
        create_warehouse_catalog(spark, data_dir),
        CUSTOMERS,
        ("status", "customer_email"),
    )


def category_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each product's category, cost price and retail price."""
    tracked_columns = ("category_name", "cost_price", "retail_price")
    return track_history(
        create_warehouse_catalog(spark, data_dir),
        CATEGORIES,
        tracked_columns,
        CATEGORIES.version_order,
    )


def _merge_and_read(
    spark: SparkSession, data_dir: str, feed: Feed, mark: str = "load_ts"
) -> DataFrame:
    catalog = create_warehouse_catalog(spark, data_dir)
    merge_deliveries(catalog, feed, read_deliveries(catalog, feed), mark)
    return catalog[feed.silver]
