"""Revenue time series. ``sales`` is the enriched view or its weighted form."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.arithmetic import (
    TOTAL_TYPE,
    growth_percent,
    percent,
    safe_divide,
)
from martwright.functions.dates import day_literal
from martwright.models.marts import order_count, revenue
from martwright.operators.series import fill_missing_days
from martwright.operators.transforms import filter_date_range

_DAYS_PER_WEEK = 7
# Lag by 52 weeks so year-over-year comparisons use the same weekday.
_YEAR_LAG_DAYS = 52 * _DAYS_PER_WEEK


def quarterly_growth(sales: DataFrame) -> DataFrame:
    """Compute each category's quarterly revenue growth over its previous quarter with sales."""
    quarter_window = Window.partitionBy("category_name").orderBy("order_quarter")
    return (
        sales.filter(F.isnotnull("order_date"))
        .groupBy(
            "category_name", F.trunc("order_date", "quarter").alias("order_quarter")
        )
        .agg(revenue(sales).alias("quarterly_revenue"))
        .withColumn("previous_revenue", F.lag("quarterly_revenue").over(quarter_window))
        .withColumn(
            "qoq_growth_pct", growth_percent("quarterly_revenue", "previous_revenue")
        )
    )


def top_products_monthly(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue per month and category, with their share of its total."""
    keys = ["order_month", "category_name"]
    product_revenue = (
        sales.groupBy(
            *keys, "product_id", F.isnotnull("order_amount").alias("is_priced")
        )
        .agg(revenue(sales).alias("revenue"), order_count().alias("total_orders"))
        .filter("is_priced AND order_month IS NOT NULL AND product_id IS NOT NULL")
    )
    # Add each group's subtotal as a row with a null product_id, ranked first. Spark applies the
    # rank limit per task before the shuffle, so no task processes all products in a category.
    with_totals = product_revenue.groupingSets(
        [[*keys, "product_id"], keys], *keys, "product_id"
    ).agg(
        F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
        F.sum("total_orders").alias("total_orders"),
    )
    rank_window = Window.partitionBy(*keys).orderBy(
        F.isnotnull("product_id"), F.desc("revenue"), "product_id"
    )
    return (
        with_totals.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n + 1)
        .select(
            *keys,
            (F.col("place") - 1).alias("revenue_rank"),
            "product_id",
            "revenue",
            "total_orders",
            percent("revenue", F.first("revenue").over(rank_window)).alias(
                "pct_of_category"
            ),
        )
        .filter(F.col("revenue_rank") > 0)
    )


def daily_category_revenue(sales: DataFrame, start: date, end: date) -> DataFrame:
    """Compute daily ``revenue`` per category in a date range, omitting days without sales."""
    return (
        filter_date_range(sales, "order_date", start, end)
        .groupBy("category_name", "order_date")
        .agg(revenue(sales).alias("revenue"))
    )


def daily_revenue_trend(sales: DataFrame, year: int) -> DataFrame:
    """Return gap-filled daily revenue for each category with sales in ``year``.

    Includes the 7-day moving average, the year-to-date total and revenue 52 weeks earlier.
    """
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    lookback_start = year_start - timedelta(days=_YEAR_LAG_DAYS)
    in_year = F.col("order_date") >= day_literal(year_start)
    category_window = Window.partitionBy("category_name")
    date_window = category_window.orderBy("order_date")

    daily_revenue = daily_category_revenue(sales, lookback_start, year_end).withColumn(
        "sold", F.bool_or(in_year).over(category_window)
    )
    series = fill_missing_days(
        daily_revenue.filter("sold"),
        "category_name",
        "order_date",
        "revenue",
        lookback_start,
        year_end,
    )
    rolling_7d_revenue = F.sum("revenue").over(
        date_window.rowsBetween(1 - _DAYS_PER_WEEK, 0)
    )
    return series.withColumns(
        {
            "avg_7_days": safe_divide(
                rolling_7d_revenue, F.lit(_DAYS_PER_WEEK), TOTAL_TYPE
            ),
            "year_to_date": F.sum(F.when(in_year, F.col("revenue")))
            .over(date_window)
            .cast(TOTAL_TYPE),
            "revenue_last_year": F.lag("revenue", _YEAR_LAG_DAYS).over(date_window),
        }
    ).filter(in_year)
