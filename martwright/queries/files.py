"""Queries that ingest the staged CSV uploads."""

from pyspark.sql import DataFrame, SparkSession

from martwright.plans import files
from martwright.queries.context import STAGED_LINES, create_warehouse_catalog
from martwright.sources.csv import line_counts
from martwright.sources.feeds import MASTER_FEEDS, SALES


def load_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales files, quarantine malformed lines and return the raw sales table."""
    catalog = create_warehouse_catalog(spark, data_dir)
    files.load_files(catalog[STAGED_LINES], catalog.warehouse, [SALES])
    return files.raw_table(catalog.warehouse, SALES).read()


def load_master_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer, product and category files and return their combined raw records."""
    catalog = create_warehouse_catalog(spark, data_dir)
    files.load_files(catalog[STAGED_LINES], catalog.warehouse, MASTER_FEEDS)
    return files.loaded_records(catalog.warehouse, MASTER_FEEDS)


def load_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by load outcome, and quarantine rejected lines with a reason."""
    catalog = create_warehouse_catalog(spark, data_dir)
    files.quarantine_lines(catalog[STAGED_LINES], catalog.warehouse)
    return line_counts(catalog[STAGED_LINES])


def build_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all seven marts from the staged files and return monthly revenue by category."""
    catalog = create_warehouse_catalog(spark, data_dir)
    models = files.build_from_files(
        catalog[STAGED_LINES], catalog.warehouse, catalog.settings
    )
    return models["revenue_by_category_monthly"]
