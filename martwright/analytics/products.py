"""Product margin, inventory and ABC analysis. Each sale is counted once, by trimmed product id."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martwright.functions.arithmetic import (
    PERCENT_TYPE,
    TOTAL_TYPE,
    decimal_literal,
    zero_if_null,
    percent,
    safe_divide,
)
from martwright.models.enriched import UNKNOWN_CATEGORY
from martwright.operators.history import join_as_of
from martwright.operators.joins import lookup_join
from martwright.operators.merge import latest_per_key
from martwright.operators.series import with_total_above
from martwright.operators.transforms import filter_date_range
from martwright.sources.scratch import materialize

_WIDE_TOTAL_TYPE = DecimalType(38, 2)


def get_latest_product_rows(categories: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each product's latest row, breaking ties by the greatest values."""
    product_rows = categories.select("product_id", "last_updated", *columns)
    return latest_per_key(product_rows, "product_id", ["last_updated", *columns]).drop(
        "last_updated"
    )


def category_margins(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute monthly revenue per category, plus cost and margin for sales with a known cost."""
    latest_products = get_latest_product_rows(categories, "category_name", "cost_price")
    cost = F.when(
        F.isnotnull("order_amount"), F.col("order_quantity") * F.col("cost_price")
    )
    costed_revenue = F.sum(F.when(F.isnotnull("cost"), F.col("net_order_amount"))).cast(
        TOTAL_TYPE
    )
    margin = (costed_revenue - F.sum("cost")).cast(_WIDE_TOTAL_TYPE)
    return (
        lookup_join(sales, latest_products, "product_id")
        .fillna({"category_name": UNKNOWN_CATEGORY})
        .withColumn("cost", cost)
        .groupBy("order_month", "category_name")
        .agg(
            F.sum("order_amount").alias("gross_revenue"),
            F.sum("discount_amount").cast(TOTAL_TYPE).alias("discounts"),
            F.sum("net_order_amount").cast(TOTAL_TYPE).alias("net_revenue"),
            F.count("cost").alias("costed_rows"),
            F.sum("cost").alias("total_cost"),
            margin.alias("margin"),
            percent(margin, costed_revenue, _WIDE_TOTAL_TYPE).alias("margin_pct"),
        )
    )


def reorder_alerts(
    sales: DataFrame, categories: DataFrame, today: date, demand_days: int = 90
) -> DataFrame:
    """Return active products at or below reorder point, with recent demand and days of cover."""
    stock = get_latest_product_rows(
        categories, "stock_level", "reorder_point", "is_discontinued"
    )
    low_stock = stock.filter("NOT is_discontinued AND stock_level <= reorder_point")
    start = today - timedelta(days=demand_days)
    end = today - timedelta(days=1)
    demand = (
        filter_date_range(sales, "order_date", start, end)
        .groupBy("product_id")
        .agg(F.sum(F.greatest("order_quantity", decimal_literal(0))).alias("units"))
    )
    on_hand = F.greatest("stock_level", F.lit(0))
    return low_stock.join(demand, "product_id", "left").select(
        "product_id",
        "stock_level",
        "reorder_point",
        zero_if_null("units").try_cast("bigint").alias("units_sold"),
        safe_divide(on_hand * decimal_literal(demand_days), "units", TOTAL_TYPE).alias(
            "days_of_cover"
        ),
    )


def abc_classes(
    sales: DataFrame, a_cutoff_pct: int = 80, b_cutoff_pct: int = 95
) -> DataFrame:
    """Assign each product an ABC class by the cumulative revenue share of higher-ranked products.

    Class A covers shares below ``a_cutoff_pct``, B those below ``b_cutoff_pct``, and C the rest.
    Ties share a class. Products without positive revenue count as zero and are in class C.
    """
    sales_by_product = sales.filter(F.isnotnull("product_id")).groupBy("product_id")
    product_revenue = materialize(
        sales_by_product.agg(zero_if_null(F.sum("order_amount")).alias("revenue"))
    )
    clamped_revenue = F.greatest("revenue", F.lit(0))
    revenue_above = F.col("revenue_above").cast(TOTAL_TYPE)
    total_revenue = F.col("overall").cast(TOTAL_TYPE)
    abc_class = (
        F.when(revenue_above * 100 < total_revenue * a_cutoff_pct, "A")
        .when(revenue_above * 100 < total_revenue * b_cutoff_pct, "B")
        .otherwise("C")
    )
    return (
        with_total_above(product_revenue, "revenue", clamped_revenue, "revenue_above")
        .withColumn("overall", product_revenue.agg(F.sum(clamped_revenue)).scalar())
        .select(
            "product_id",
            "revenue",
            percent(revenue_above, total_revenue, PERCENT_TYPE).alias(
                "pct_revenue_above"
            ),
            abc_class.alias("abc_class"),
        )
    )


def revenue_by_category_at_sale(
    sales: DataFrame, category_versions: DataFrame
) -> DataFrame:
    """Compute monthly revenue by each product's category as of the time the sale was recorded.

    Unlike in the marts, recategorizing a product neither double-counts sales nor restates history.
    """
    versions = category_versions.select("product_id", "effective_from", "category_name")
    return (
        join_as_of(sales, versions, "product_id", F.coalesce("created_at", "load_ts"))
        .fillna({"category_name": UNKNOWN_CATEGORY})
        .groupBy("order_month", "category_name")
        .agg(
            F.sum("order_amount").alias("total_revenue"),
            F.count("*").alias("sales_rows"),
        )
    )
