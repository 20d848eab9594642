"""Catalog factories and shared settings for the predefined queries."""

from datetime import datetime

from pyspark.sql import SparkSession

from martwright.models.catalog import Catalog
from martwright.settings import Settings
from martwright.sources.warehouse import Warehouse

INITIAL_LOAD_TS = datetime(2025, 1, 6, 6)
INITIAL_LOAD_SETTINGS = Settings(as_of=INITIAL_LOAD_TS, raw_loaded_at=INITIAL_LOAD_TS)

STAGED_LINES = "staged_csv_lines"


def create_lazy_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Create a catalog of the source tables, with all models as lazy plans over them."""
    return Catalog(spark, data_dir, settings=INITIAL_LOAD_SETTINGS)


def create_warehouse_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = INITIAL_LOAD_SETTINGS
) -> Catalog:
    """Create a catalog like :func:`create_lazy_catalog`, with an empty temporary warehouse."""
    return Catalog(spark, data_dir, Warehouse.temporary(spark), settings)
