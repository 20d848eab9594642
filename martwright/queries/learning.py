"""Queries that train ML models on the initial load, persist them and generate predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.learning import anomalies, forecast
from martwright.models.catalog import WEIGHTED
from martwright.plans import training
from martwright.queries.context import create_lazy_catalog, create_warehouse_catalog
from martwright.sources.feeds import FEEDS


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return training.train_segments(create_warehouse_catalog(spark, data_dir))


def cancellation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's cancellation probability from order history alone."""
    return training.train_cancellation(create_warehouse_catalog(spark, data_dir))


def category_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name, and include the actual category if known."""
    return training.train_categories(create_warehouse_catalog(spark, data_dir))


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue by category for Q4 2024 from the preceding 21 months."""
    sales = create_lazy_catalog(spark, data_dir)[WEIGHTED]
    return forecast.forecast_daily_revenue(
        sales, date(2023, 1, 1), date(2024, 9, 30), date(2024, 12, 31)
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every order by its anomaly score relative to its product and customer."""
    catalog = create_lazy_catalog(spark, data_dir)
    return anomalies.score_order_anomalies(
        *catalog.several(*(feed.silver for feed in FEEDS))
    )
