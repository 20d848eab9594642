"""Diagnose check failures and the revenue impact of duplicates, padded keys and suspect rows."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.arithmetic import TOTAL_TYPE, zero_if_null
from martwright.functions.dates import day_literal
from martwright.models.marts import revenue
from martwright.operators.clipping import find_sigma_outliers
from martwright.operators.joins import lookup_join, union_all
from martwright.operators.merge import latest_per_key
from martwright.operators.weights import weighted_count
from martwright.sources.feeds import SALES, Feed


def latest_order_versions(sales: DataFrame) -> DataFrame:
    """Return the latest version and the version count for each trimmed order ID."""
    versions = sales.select(*SALES.fields)
    return latest_per_key(versions, "order_id", SALES.version_order, "version_count")


def revenue_reconciliation(
    raw: DataFrame, silver: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Reconcile monthly row counts and revenue across the raw, silver and enriched layers.

    Reports the revenue dropped by cleaning and inflated by joins. ``raw`` holds all raw sales with
    typed fields. Each layer is aggregated independently.
    """
    layers = {"raw": raw, "silver": silver, "enriched": enriched}
    layer_totals = union_all(
        df.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
            weighted_count(df).alias(f"{layer}_rows"),
            revenue(df).alias(f"{layer}_revenue"),
        )
        for layer, df in layers.items()
    )
    monthly_totals = layer_totals.groupBy("order_month").agg(
        *(
            zero_if_null(F.sum(f"{layer}_rows")).alias(f"{layer}_rows")
            for layer in layers
        ),
        *(
            zero_if_null(F.sum(f"{layer}_revenue"))
            .cast(TOTAL_TYPE)
            .alias(f"{layer}_revenue")
            for layer in layers
        ),
    )
    return monthly_totals.withColumns(
        {
            "dropped_revenue": (F.col("raw_revenue") - F.col("silver_revenue")).cast(
                TOTAL_TYPE
            ),
            "inflated_revenue": (
                F.col("enriched_revenue") - F.col("silver_revenue")
            ).cast(TOTAL_TYPE),
        }
    )


def recategorised_products(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Return products with multiple categories and the revenue that marts overcount as a result.

    Categories are upserted by product and category but joined by product alone, so a recategorised
    product keeps its old row and the join fans out.
    """
    multi_category_products = (
        categories.groupBy("product_sk", "product_id")
        .agg(
            F.count_distinct("product_category_sk").alias("category_count"),
            F.count("*").alias("category_rows"),
        )
        .filter(F.col("category_count") > 1)
    )
    product_sales = sales.groupBy("product_sk").agg(
        F.count("*").alias("rows"), revenue(sales).alias("sum")
    )
    return multi_category_products.join(product_sales, "product_sk", "left").select(
        *multi_category_products.columns,
        zero_if_null("rows").alias("sales_rows"),
        zero_if_null("sum").alias("revenue"),
        (zero_if_null("sum") * (F.col("category_rows") - 1))
        .cast(TOTAL_TYPE)
        .alias("excess_revenue"),
    )


def padded_key_mismatches(
    sales: DataFrame, dimension: DataFrame, feed: Feed
) -> DataFrame:
    """Return IDs whose sales fail to join to the dimension only due to leading or trailing spaces."""
    sales_by_key = sales.groupBy(feed.id_field, feed.key).agg(
        F.count("*").alias("rows"), revenue(sales).alias("revenue")
    )
    unmatched = sales_by_key.join(
        dimension.select(feed.key).distinct(), feed.key, "left_anti"
    )
    return (
        unmatched.groupBy(feed.id_field)
        .agg(
            F.sum("rows").alias("affected_rows"),
            F.sum("revenue").cast(TOTAL_TYPE).alias("affected_revenue"),
        )
        .join(dimension.select(feed.id_field).distinct(), feed.id_field, "left_semi")
        .withColumnRenamed(feed.id_field, "key_value")
    )


def orders_outside_membership(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return sales dated outside all of the customer's validity intervals.

    Sales with a null date or an unknown customer are excluded.
    """
    order_date = F.col("order_date")
    is_covered = F.exists(
        "spans",
        lambda interval: order_date.between(interval["starts"], interval["ends"]),
    )
    reason = F.when(order_date < F.col("first_start"), "before_start").otherwise(
        "after_end"
    )
    return (
        lookup_join(sales, _memberships(customers), "customer_sk", "inner")
        .filter(~is_covered)
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "order_amount",
            reason.alias("reason"),
        )
    )


def amount_outliers(sales: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Return order amount outliers per product, including those masked by larger outliers."""
    amounts = sales.select("order_id", "product_id", "order_amount")
    return find_sigma_outliers(amounts, "product_id", "order_amount", num_stddevs)


def _memberships(customers: DataFrame) -> DataFrame:
    """Collect the validity intervals for each customer key, dropping any contained in another.

    Only the longest interval per start date is kept, so the number of dates bounds the array size.
    """
    start_date = F.coalesce("valid_from", day_literal(date.min)).alias("starts")
    end_date = F.max(F.coalesce("valid_to", day_literal(date.max))).alias("ends")
    preceding_window = (
        Window.partitionBy("customer_sk")
        .orderBy("starts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        customers.groupBy("customer_sk", start_date)
        .agg(end_date)
        .withColumn("covered_until", F.max("ends").over(preceding_window))
        .filter("covered_until IS NULL OR ends > covered_until")
        .groupBy("customer_sk")
        .agg(
            F.min("starts").alias("first_start"),
            F.collect_list(F.struct("starts", "ends")).alias("spans"),
        )
    )
