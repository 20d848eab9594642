"""Customer spend analytics, keyed by trimmed id. Duplicate master rows never fan out sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.arithmetic import (
    PERCENT_TYPE,
    TOTAL_TYPE,
    Number,
    decimal_literal,
    zero_if_null,
    percent,
)
from martwright.models.marts import revenue, value_tier
from martwright.operators.components import connected_components, link_by_shared_value
from martwright.operators.joins import lookup_join, union_all
from martwright.settings import Settings

NEW_CUSTOMER_TIER = "New"


def tier_migration(
    before: tuple[DataFrame, DataFrame],
    after: tuple[DataFrame, DataFrame],
    settings: Settings,
) -> DataFrame:
    """Count customers by tier transition between two (sales, customers) snapshots."""
    snapshot_dfs = []
    for snapshot, (sales, customers) in {"before": before, "after": after}.items():
        snapshot_dfs.append(
            sales.select(
                "customer_id", F.col("order_amount").alias(f"spend_{snapshot}")
            )
        )
        snapshot_dfs.append(
            customers.select("customer_id", F.lit(True).alias(f"known_{snapshot}"))
        )
    customer_spend = (
        union_all(snapshot_dfs)
        .groupBy("customer_id")
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("spend_before", "spend_after")
            ),
            *(F.bool_or(name).alias(name) for name in ("known_before", "known_after")),
        )
    )
    old_tier = F.when(F.col("known_before"), value_tier("spend_before", settings))
    old_spend = F.when(F.col("known_before"), F.col("spend_before")).otherwise(0)
    return (
        customer_spend.filter("known_after")
        .groupBy(
            old_tier.otherwise(NEW_CUSTOMER_TIER).alias("tier_before"),
            value_tier("spend_after", settings).alias("tier_after"),
        )
        .agg(
            F.count("*").alias("customer_count"),
            F.sum(F.col("spend_after") - old_spend)
            .cast(TOTAL_TYPE)
            .alias("spend_change"),
        )
    )


def tier_crossing_dates(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return the first date each customer's cumulative spend reached each tier threshold.

    Sales are pre-aggregated by day, so even a hot key like the guest account has at most one
    row per date in its window partition.
    """
    daily_spend = (
        sales.groupBy("customer_id", "order_date")
        .agg(revenue(sales).alias("spend"))
        .dropna()
    )
    running_spend = F.sum("spend").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )

    def first_crossing_date(threshold: Number) -> Column:
        return F.min(
            F.when(
                F.col("running_spend") >= decimal_literal(threshold),
                F.col("order_date"),
            )
        )

    return (
        daily_spend.withColumn("running_spend", running_spend)
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            first_crossing_date(settings.tier_medium_value).alias("medium_date"),
            first_crossing_date(settings.tier_high_value).alias("high_date"),
            F.sum("spend").cast(TOTAL_TYPE).alias("total_spend"),
        )
    )


def identity_groups(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Link accounts by shared email and return each with its group's id, size and total spend."""
    customers_with_email = customers.filter(F.col("customer_email").contains("@"))
    edges = link_by_shared_value(customers_with_email, "customer_id", "customer_email")
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    customer_spend = sales.groupBy("customer_id").agg(revenue(sales).alias("spend"))
    accounts = (
        customers.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .select("customer_id", F.coalesce("root", "customer_id").alias("group_id"))
    )
    group_totals = (
        accounts.join(customer_spend, "customer_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_size"),
            zero_if_null(F.sum("spend")).cast(TOTAL_TYPE).alias("group_spend"),
        )
    )
    return lookup_join(accounts, group_totals, "group_id").select(
        "customer_id", *group_totals.columns
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first order month."""
    monthly_spend = (
        sales.groupBy("customer_id", "order_month")
        .agg(revenue(sales).alias("spend"))
        .dropna(subset=["customer_id", "order_month"])
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_age = (
        F.months_between("order_month", "cohort_month")
        .cast("int")
        .alias("months_since")
    )
    cohorts = monthly_spend.groupBy("cohort_month", cohort_age).agg(
        F.count("*").alias("active_customers"),
        F.sum("spend").cast(TOTAL_TYPE).alias("revenue"),
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn(
        "retention_pct", percent("active_customers", cohort_size, PERCENT_TYPE)
    )
