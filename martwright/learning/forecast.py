"""Forecast daily revenue per category as a linear trend times month and weekday factors.

After daily aggregation each category has only one row per day, so the model can be fitted with a
few window aggregates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.analytics.revenue import daily_category_revenue
from martwright.functions.arithmetic import zero_if_null
from martwright.functions.dates import parse_date_range, day_literal
from martwright.operators.series import fill_missing_days

# An amount with a missing decimal point can dominate a day's revenue, so daily training values
# are capped at this multiple of the month's 90th percentile.
_SPIKE_LIMIT = 1.5


def forecast_daily_revenue(
    sales: DataFrame, train_start: date, train_end: date, forecast_end: date
) -> DataFrame:
    """Fit on days through ``train_end`` and return actual and forecast revenue for later days."""
    parse_date_range(train_start, train_end)
    parse_date_range(train_end, forecast_end)
    by_category = Window.partitionBy("category_name")
    is_training = F.col("order_date") <= day_literal(train_end)

    daily = daily_category_revenue(sales, train_start, forecast_end)
    eligible = daily.withColumn(
        "is_known", F.bool_or(is_training).over(by_category)
    ).filter("is_known")
    series = fill_missing_days(
        eligible, "category_name", "order_date", "revenue", train_start, forecast_end
    )
    train_revenue = F.when(
        is_training, F.greatest(F.col("revenue").cast("double"), F.lit(0.0))
    )
    return (
        _with_forecast(series.withColumn("seen", train_revenue))
        .filter(~is_training)
        .select(
            "category_name",
            "order_date",
            F.col("revenue").alias("actual_revenue"),
            F.round("forecast_revenue", 2).alias("forecast_revenue"),
        )
    )


def _with_forecast(series: DataFrame) -> DataFrame:
    """Fit on rows with a non-null ``seen`` value and add ``forecast_revenue`` to every row."""
    by_category = Window.partitionBy("category_name")
    by_month = Window.partitionBy("category_name", F.trunc("order_date", "month"))
    by_month_of_year = Window.partitionBy("category_name", F.month("order_date"))
    by_weekday = Window.partitionBy("category_name", F.dayofweek("order_date"))

    cap = F.nullif(F.percentile("seen", 0.9).over(by_month) * _SPIKE_LIMIT, F.lit(0.0))
    day = F.unix_date("order_date")
    observed = F.col("observed")
    train_day = F.when(F.isnotnull("seen"), day)
    # Estimate the slope within each month of the year so seasonality is not mistaken for trend.
    offset = F.col("offset")
    relative = F.col("relative")
    slope = F.try_divide(
        F.sum(offset * relative).over(by_category), F.sum(offset**2).over(by_category)
    )
    return (
        series.withColumn("observed", F.when(F.isnotnull("seen"), F.least("seen", cap)))
        .withColumn("offset", train_day - F.avg(train_day).over(by_month_of_year))
        .withColumn(
            "relative", F.try_divide(observed, F.avg(observed).over(by_month_of_year))
        )
        .withColumn("elapsed", day - F.avg(train_day).over(by_category))
        .withColumn(
            "trend", F.greatest(1 + zero_if_null(slope) * F.col("elapsed"), F.lit(0.0))
        )
        .withColumn("level", _scale_to_observed("trend", by_category))
        .withColumn("seasonal", _scale_to_observed("level", by_month_of_year))
        .withColumn("forecast_revenue", _scale_to_observed("seasonal", by_weekday))
    )


def _scale_to_observed(estimate_column: str, window: WindowSpec) -> Column:
    """Rescale ``estimate_column`` so its training total matches the window's observed total."""
    expected = F.sum(F.when(F.isnotnull("observed"), F.col(estimate_column))).over(
        window
    )
    factor = F.try_divide(F.sum("observed").over(window), expected)
    return F.col(estimate_column) * F.coalesce(factor, F.lit(1.0))
