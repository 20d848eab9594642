"""Approximate aggregations using mergeable, bounded-size sketches. Sales rows are not shuffled.

Each task sketches its own partition. Large tables produce many partial sketches per group,
so they are merged in a two-stage aggregation rather than by a single task.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from martwright.functions.arithmetic import MONEY_TYPE, TOTAL_TYPE, decimal_literal
from martwright.models.marts import revenue

_MERGE_SHARDS = 256

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
# A KLL sketch of this size has a normalized rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
# A frequent-items sketch of this size has a count error below 0.1% of the total row count.
_MAX_TRACKED_ITEMS = 3000

GRAINS = ("month", "quarter", "year")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_monthly_sketches(sales: DataFrame) -> DataFrame:
    """Compute exact revenue and HLL sketches of orders and customers per category and month."""
    keys = ("category_name", "order_month")
    # HLL sketches ignore empty strings, which are valid ids here, so add a prefix.
    prefixed_customer_id = F.concat(F.lit("#"), "customer_id")
    partial_sketches = _group_by_shard(
        sales.filter(F.isnotnull("order_month")), keys
    ).agg(
        revenue(sales).alias("revenue"),
        F.hll_sketch_agg("order_sk", _HLL_LG_CONFIG_K).alias("orders"),
        F.hll_sketch_agg(prefixed_customer_id, _HLL_LG_CONFIG_K).alias("customers"),
    )
    return _merge_sketches(partial_sketches, keys)


def estimate_distinct_counts(
    sketches: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Estimate distinct orders and customers at each time grain by rolling up monthly sketches."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("order_month", grain).alias("period")
        )
        for grain in grains
    ]
    keys = ("category_name", "grain", "period")
    return _merge_sketches(
        sketches.select("*", F.inline(F.array(*periods))), keys
    ).select(
        *keys,
        F.col("revenue").alias("total_revenue"),
        F.hll_sketch_estimate("orders").alias("approx_orders"),
        F.hll_sketch_estimate("customers").alias("approx_customers"),
    )


def order_value_quantiles(
    sales: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate order amount quantiles per month and payment method.

    Amounts are sketched as integer cents, so every estimate is a value present in the data.
    """
    keys = ("order_month", "payment_method")
    cents = (F.col("order_amount") * 100).cast("bigint")
    partial_sketches = _group_by_shard(sales, keys).agg(
        F.count("order_amount").alias("rows"),
        F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged_sketches = (
        partial_sketches.filter(F.col("rows") > 0)
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("row_count"),
            F.kll_merge_agg_bigint("sketch").alias("sketch"),
        )
    )
    estimates = (
        (
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
            * decimal_literal(Decimal("0.01"))
        )
        .cast(MONEY_TYPE)
        .alias(name)
        for name, rank in quantiles.items()
    )
    return merged_sketches.select(*keys, "row_count", *estimates)


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0075
) -> DataFrame:
    """Find string column values with an estimated row share of at least ``min_share`` in one pass."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    partial_sketches = _group_by_shard(unpivoted, ["column_name"]).agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_ITEMS})").alias("sketch"),
    )
    combine_sql = f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS})"
    frequent_items = partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        F.expr(f"approx_top_k_estimate({combine_sql}, {_MAX_TRACKED_ITEMS})").alias(
            "top"
        ),
    )
    return (
        frequent_items.select(
            "column_name", "rows", F.inline("top").alias("key_value", "approx_rows")
        )
        .filter(
            F.isnotnull("key_value")
            & (F.col("approx_rows") >= F.col("rows") * min_share)
        )
        .drop("rows")
    )


def _group_by_shard(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return df.withColumn("_shard", F.spark_partition_id() % _MERGE_SHARDS).groupBy(
        *keys, "_shard"
    )


def _merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
        F.hll_union_agg("orders").alias("orders"),
        F.hll_union_agg("customers").alias("customers"),
    )
