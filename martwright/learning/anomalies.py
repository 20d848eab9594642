"""Score order anomalies relative to other orders for the same product and the same customer.

Peer statistics are leave-one-out, so an outlier cannot mask itself by shifting the group mean.
Estimates for small groups are noisy, so their mean and variance are shrunk towards the global
values. Only each group's count, mean and variance are needed, so its rows are never collected.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from martwright.analytics.products import get_latest_product_rows
from martwright.functions.arithmetic import zero_if_null
from martwright.operators.joins import lookup_join
from martwright.operators.series import with_total_above
from martwright.session import parallel_map
from martwright.sources.scratch import materialize, materialized

MEASURES = ("price", "quantity", "discount", "shipping")
PEER_DIMENSIONS = ("product", "customer")

_ORDER_COLUMNS = (
    "order_id",
    "product_id",
    "customer_id",
    "order_date",
    "order_amount",
    "order_quantity",
    "discount_applied",
    "shipping_cost",
)
_CONTEXT_COLUMNS = ("customer_name", "product_name", "category_name", "retail_price")

# Weight of the global variance prior, as an equivalent number of peer orders.
_PRIOR_SAMPLE_SIZE = 10
# Variance floor, so a tiny deviation in a constant measure does not get an infinite z-score.
_MIN_VARIANCE = 1e-4
# An order this many standard deviations from its peers scores 50 out of 100.
_HALF_SCORE_DISTANCE = 10


def score_order_anomalies(
    sales: DataFrame, customers: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each sale with its rank, anomaly score (0 to 100), main reason and context columns.

    A reason names a measure and a peer dimension, such as ``price_for_product``. Sales with a null
    customer id form one peer group, as do sales with a null product id.
    """
    prices = get_latest_product_rows(categories, "category_name", "retail_price")
    context = {
        "product": _build_name_lookup(products, "product").join(
            prices, "product_id", "full"
        ),
        "customer": _build_name_lookup(customers, "customer"),
    }
    with materialized(sales.select(*_ORDER_COLUMNS)) as orders:
        baselines = parallel_map(
            sales.sparkSession,
            lambda dim: _compute_peer_baselines(orders, dim, context[dim]),
            PEER_DIMENSIONS,
        )
        z_scores = orders
        for dim, dim_baselines in zip(PEER_DIMENSIONS, baselines, strict=True):
            z_scores = _with_squared_z_scores(z_scores, dim, dim_baselines)
        scored = materialize(
            z_scores.select(*_score_columns(), *_ORDER_COLUMNS, *_CONTEXT_COLUMNS)
        )
    ranked = with_total_above(scored, "anomaly_score", F.lit(1), "orders_above")
    return ranked.select(
        (F.col("orders_above") + 1).alias("review_rank"), *scored.columns
    )


def _build_name_lookup(dim_df: DataFrame, dim: str) -> DataFrame:
    return dim_df.groupBy(f"{dim}_id").agg(F.min(f"{dim}_name").alias(f"{dim}_name"))


def _with_measures(orders: DataFrame) -> DataFrame:
    """Add the measures, scaled by asinh, which is log-like but accepts zero and negative values."""
    amount = F.col("order_amount").cast("double")
    quantity = F.col("order_quantity").cast("double")
    values = (
        amount / F.greatest(F.abs(quantity), F.lit(1.0)),
        quantity,
        F.col("discount_applied").cast("double"),
        F.try_divide("shipping_cost", F.abs(amount)),
    )
    # Apply the sign separately because Spark's asinh loses all precision on large negative values.
    scaled = (F.signum(value) * F.asinh(F.abs(value)) for value in values)
    return orders.withColumns(dict(zip(MEASURES, scaled, strict=True)))


def _peer_group_key(dim: str) -> Column:
    return F.coalesce(f"{dim}_id", F.lit("")).alias("peer_group")


def _compute_peer_baselines(
    orders: DataFrame, dim: str, context: DataFrame
) -> DataFrame:
    """Return one row per peer group with its context columns and a baseline for each measure."""
    moments = (
        F.struct(
            F.count(name).alias("rows"),
            F.avg(name).alias("mean"),
            (F.var_pop(name) * F.count(name)).alias("scatter"),
        ).alias(name)
        for name in MEASURES
    )
    group_stats = _with_measures(orders).groupBy(_peer_group_key(dim)).agg(*moments)
    group_stats = materialize(
        group_stats.join(
            context.withColumnRenamed(f"{dim}_id", "peer_group"), "peer_group", "left"
        )
    )
    priors = group_stats.agg(
        *(_global_stats(F.col(name)).alias(name) for name in MEASURES)
    ).first()
    baselines = {
        f"{name}_norm": _peer_baseline(F.col(name), priors[name]) for name in MEASURES
    }
    return group_stats.withColumns(baselines).drop(*MEASURES)


def _global_stats(stats: Column) -> Column:
    """Aggregate group statistics into the global mean and between- and within-group variances."""
    n, group_mean = stats["rows"], stats["mean"]
    mean = F.try_divide(F.sum(n * group_mean), F.sum(n))
    between_var = (
        F.try_divide(F.sum(n * group_mean * group_mean), F.sum(n)) - mean * mean
    )
    within_var = F.try_divide(F.sum(stats["scatter"]), F.sum(n) - F.count(group_mean))
    return F.struct(
        zero_if_null(mean).alias("mean"),
        F.greatest(between_var, F.lit(_MIN_VARIANCE)).alias("between"),
        F.greatest(F.coalesce(within_var, between_var), F.lit(_MIN_VARIANCE)).alias(
            "within"
        ),
    )


def _peer_baseline(stats: Column, prior: Row) -> Column:
    # Lower between-group variance means stronger shrinkage towards the global mean.
    prior_n = prior.within / prior.between
    n = F.greatest(stats["rows"], F.lit(1))
    degrees_of_freedom = F.greatest(n - 2, F.lit(0)) + _PRIOR_SAMPLE_SIZE
    return F.struct(
        stats["mean"].alias("mean"),
        ((n * stats["mean"] + prior_n * prior.mean) / (n + prior_n)).alias("centre"),
        (stats["scatter"] + _PRIOR_SAMPLE_SIZE * prior.within).alias("scatter"),
        (n / F.greatest(n - 1, F.lit(1))).alias("leverage"),
        (degrees_of_freedom * (n + prior_n) / (n - 1 + prior_n)).alias("certainty"),
    )


def _with_squared_z_scores(
    orders: DataFrame, dim: str, baselines: DataFrame
) -> DataFrame:
    """Add ``<measure>_for_<dim>``, the squared leave-one-out z-score within the peer group."""

    def squared_z_score(name: str) -> Column:
        value = F.col(name)
        baseline = F.col(f"{name}_norm")
        centre_diff = value - baseline["centre"]
        mean_diff = value - baseline["mean"]
        peer_sum_squares = (
            baseline["scatter"] - baseline["leverage"] * mean_diff * mean_diff
        )
        return zero_if_null(
            baseline["certainty"] * centre_diff * centre_diff / peer_sum_squares
        )

    joined = lookup_join(
        orders.select("*", _peer_group_key(dim)), baselines, "peer_group"
    )
    z_score_columns = {f"{name}_for_{dim}": squared_z_score(name) for name in MEASURES}
    # Recomputing the measures after each join is cheaper than shuffling them.
    scored = _with_measures(joined).withColumns(z_score_columns)
    return scored.drop("peer_group", *MEASURES, *(f"{name}_norm" for name in MEASURES))


def _score_columns() -> list[Column]:
    reasons = [f"{name}_for_{dim}" for dim in PEER_DIMENSIONS for name in MEASURES]
    distance = F.sqrt(sum(map(F.col, reasons)) / len(PEER_DIMENSIONS))
    score_thousandths = F.rint(100_000 * distance / (distance + _HALF_SCORE_DISTANCE))
    max_position = F.array_position(F.array(*reasons), F.greatest(*reasons)).cast("int")
    return [
        (score_thousandths / 1000).alias("anomaly_score"),
        F.element_at(F.lit(reasons), max_position).alias("main_reason"),
    ]
