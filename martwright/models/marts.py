"""Gold layer: the seven data marts.

Each takes enriched sales, and all but :func:`flagged_orders` also accept weighted sales.
Revenue is the gross ``order_amount``. Duplicate rows are included in sums and means, whereas
orders are counted by distinct ``order_sk``.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.arithmetic import (
    PERCENT_TYPE,
    TOTAL_TYPE,
    decimal_literal,
    growth_percent,
    zero_if_null,
    percent,
    safe_divide,
)
from martwright.functions.columns import ColumnOrName, as_column
from martwright.functions.dates import parse_date_range
from martwright.operators.joins import lookup_join
from martwright.operators.transforms import (
    filter_date_range,
    is_high_discount,
    is_high_shipping,
    with_load_ts,
)
from martwright.operators.weights import weighted_mean, weighted_sum
from martwright.settings import Settings
from martwright.sources.scratch import materialize

# Customer value tiers, from highest to lowest.
HIGH_VALUE, MEDIUM_VALUE, LOW_VALUE = TIERS = (
    "High Value",
    "Medium Value",
    "Low Value",
)

REVIEW_COLUMNS = (
    "order_id",
    "order_date",
    "order_amount",
    "order_quantity",
    "discount_applied",
    "shipping_cost",
    "payment_method",
    "customer_name",
    "product_name",
    "category_name",
)


def revenue(sales: DataFrame) -> Column:
    return weighted_sum(sales, "order_amount")


def order_count() -> Column:
    """Count distinct orders, treating each row with a null ``order_sk`` as a separate order."""
    return F.count_distinct("order_sk") + F.count_if(F.isnull("order_sk"))


def value_tier(spend: ColumnOrName, settings: Settings) -> Column:
    spend = as_column(spend)
    return (
        F.when(spend >= decimal_literal(settings.tier_high_value), HIGH_VALUE)
        .when(spend >= decimal_literal(settings.tier_medium_value), MEDIUM_VALUE)
        .otherwise(LOW_VALUE)
    )


def needs_review(settings: Settings) -> Column:
    discount = settings.flag_discount_threshold
    shipping = settings.flag_shipping_pct
    return is_high_discount(discount) | is_high_shipping(shipping)


def revenue_by_category_monthly(sales: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate revenue, orders, units and average order value by month and category.

    Sales without a date are grouped under a null month.
    """
    # Sum units as decimals so that an extreme quantity cannot overflow and fail the job.
    units = weighted_sum(sales, F.col("order_quantity").cast("decimal(19,0)")).try_cast(
        "bigint"
    )
    totals = sales.groupBy("order_month", "category_name").agg(
        revenue(sales).alias("total_revenue"),
        order_count().alias("total_orders"),
        units.alias("total_units_sold"),
        weighted_mean(sales, "order_amount").alias("avg_order_value"),
    )
    return with_load_ts(totals, settings.as_of)


def revenue_payment_mix(sales: DataFrame, settings: Settings) -> DataFrame:
    """Compute each payment method's shares and zero-quantity order count by month and category."""
    grain = ("order_month", "category_name", "payment_method")
    # Pre-aggregate by order to get both distinct counts without expanding the rows.
    orders = sales.groupBy(*grain, "order_sk").agg(
        revenue(sales).alias("revenue"),
        F.count("*").alias("rows"),
        F.count_if(F.col("order_quantity") == 0).alias("rows_without_units"),
    )

    def count_orders(name: str) -> Column:
        return F.sum(
            F.when(F.isnull("order_sk"), F.col(name)).otherwise(F.least(name, F.lit(1)))
        )

    method_totals = (
        orders.filter(F.isnotnull("order_month"))
        .groupBy(*grain)
        .agg(
            count_orders("rows").alias("orders_by_method"),
            F.sum("revenue").cast(TOTAL_TYPE).alias("revenue_by_method"),
            count_orders("rows_without_units").alias("zero_quantity_orders"),
        )
    )
    month_category_window = Window.partitionBy("order_month", "category_name")
    total_orders = F.sum("orders_by_method").over(month_category_window)
    total_revenue = F.sum("revenue_by_method").over(month_category_window)
    shares = method_totals.withColumns(
        {
            "pct_orders_by_payment": percent(
                "orders_by_method", total_orders, PERCENT_TYPE
            ),
            "pct_revenue_by_payment": percent("revenue_by_method", total_revenue),
        }
    )
    return with_load_ts(shares, settings.as_of)


def customer_segments(
    sales: DataFrame, customers: DataFrame, settings: Settings
) -> DataFrame:
    """Return each customer row with lifetime orders, spend and value tier, joined on trimmed id."""
    totals = sales.groupBy("customer_id").agg(
        order_count().alias("orders"), revenue(sales).alias("spend")
    )
    segments = lookup_join(customers, totals, "customer_id").select(
        "customer_name",
        "customer_id",
        value_tier(zero_if_null("spend"), settings).alias("customer_tier"),
        zero_if_null("orders").alias("total_orders"),
        zero_if_null("spend").alias("total_purchase_amount"),
    )
    return with_load_ts(segments, settings.as_of)


def payment_analysis(sales: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate revenue, average order value, orders and shares of the totals by payment method.

    An order with two payment methods counts toward both but only once in the total, so order
    shares can add up to more than 100%.
    """
    # Compute per-method and grand totals in one pass, then read both from the small result.
    rollup = materialize(
        sales.rollup("payment_method").agg(
            revenue(sales).alias("total_revenue"),
            weighted_mean(sales, "order_amount").alias("avg_order_value"),
            order_count().alias("total_orders"),
            (F.grouping("payment_method") == 1).alias("is_overall"),
        )
    )
    grand_totals = rollup.filter("is_overall").select(
        F.struct("total_revenue", "total_orders")
    )
    method_totals = rollup.filter("NOT is_overall").withColumn(
        "overall", grand_totals.scalar()
    )
    shares = method_totals.withColumns(
        {
            "pct_of_total_revenue": percent("total_revenue", "overall.total_revenue"),
            "pct_of_total_orders": percent(
                "total_orders", "overall.total_orders", PERCENT_TYPE
            ),
        }
    )
    return with_load_ts(shares.drop("is_overall", "overall"), settings.as_of)


def flagged_orders(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return the orders that need review because of a high discount or shipping cost."""
    return with_load_ts(
        sales.filter(needs_review(settings)).select(*REVIEW_COLUMNS), settings.as_of
    )


def seasonal_patterns(
    sales: DataFrame, settings: Settings, qoq: Literal["row", "quarter"] = "row"
) -> DataFrame:
    """Compute monthly revenue by category with quarterly totals, growth, extremes and volatility.

    With ``qoq="row"``, growth compares a month's quarterly total with the previous row's, so only
    the first month of a quarter shows growth. With ``"quarter"``, every month shows growth over
    the previous quarter that had sales. Undated sales count as an extra month in the mean and
    volatility, but produce no output row. A month with null revenue ranks highest.
    """
    by_category = Window.partitionBy("category_name")
    earlier_quarters = by_category.orderBy(F.unix_date("quarter")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    baselines = {
        "row": F.lag("quarterly_revenue").over(by_category.orderBy("order_month")),
        "quarter": F.last("quarterly_revenue").over(earlier_quarters),
    }
    if qoq not in baselines:
        raise ValueError(f"qoq must be 'row' or 'quarter', not {qoq!r}")

    monthly = F.col("monthly_revenue")
    monthly_totals = sales.groupBy("category_name", "order_month").agg(
        revenue(sales).alias("monthly_revenue"), order_count().alias("total_orders")
    )
    with_statistics = monthly_totals.withColumns(
        {
            "quarter": F.trunc("order_month", "quarter"),
            "lifetime": F.sum(monthly).over(by_category),
            "months": F.count(monthly).over(by_category),
            "deviation": F.stddev_samp(monthly).over(by_category),
        }
    )
    with_quarterly_revenue = with_statistics.filter(
        F.isnotnull("order_month")
    ).withColumn(
        "quarterly_revenue",
        F.sum(monthly)
        .over(Window.partitionBy("category_name", "quarter"))
        .cast(TOTAL_TYPE),
    )
    variation = F.try_divide(100 * F.col("deviation") * F.col("months"), "lifetime")
    patterns = with_quarterly_revenue.select(
        "category_name",
        "order_month",
        F.year("order_month").alias("order_year"),
        "monthly_revenue",
        "total_orders",
        "quarterly_revenue",
        growth_percent("quarterly_revenue", baselines[qoq]).alias("qoq_growth_pct"),
        (F.rank().over(by_category.orderBy(monthly.desc_nulls_first())) == 1).alias(
            "is_best_month"
        ),
        (F.rank().over(by_category.orderBy(monthly.asc_nulls_last())) == 1).alias(
            "is_worst_month"
        ),
        safe_divide("lifetime", "months", TOTAL_TYPE).alias("avg_monthly_revenue"),
        F.round(variation, 2).alias("coefficient_of_variation"),
    )
    return with_load_ts(patterns, settings.as_of)


def daily_revenue(sales: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate revenue, orders and average order value by day within the configured date range.

    Days without sales are omitted.
    """
    start, end = parse_date_range(settings.start_date, settings.end_date)
    filtered_sales = filter_date_range(sales, "order_date", start, end)
    # Redundant with the date filter, but enables partition pruning on order_month.
    filtered_sales = filter_date_range(
        filtered_sales, "order_month", start.replace(day=1), end
    )
    totals = filtered_sales.groupBy("order_date").agg(
        revenue(sales).alias("total_revenue"),
        order_count().alias("total_orders"),
        weighted_mean(sales, "order_amount").alias("avg_order_value"),
    )
    return with_load_ts(totals, settings.as_of)
