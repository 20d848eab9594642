"""Iterative per-group outlier removal (sigma clipping) using exact arithmetic.

Rows are first aggregated into a histogram of distinct values. No group is ever collected in one
place: each iteration aggregates its moments, derives clip bounds from them and filters the group.
A group with no outliers has converged and is excluded from later iterations.
"""

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martwright.operators.joins import lookup_join, union_all
from martwright.sources.scratch import materialize, materialized

# A square needs 36 digits, so values are split into high and low halves to avoid overflowing sums.
_SPLIT_BASE = 10**9
_WIDE_INTEGER_TYPE = DecimalType(38, 0)


def find_sigma_outliers(
    df: DataFrame, group_column: str, value_column: str, sigma: int = 3
) -> DataFrame:
    """Return the rows removed by sigma clipping, with a 1-based ``removed_in_round``.

    Each iteration removes values more than ``sigma`` sample standard deviations from the mean of
    their group's remaining values, until no outliers remain. Rows with a null group or value are
    ignored. ``value_column`` must be a decimal column with a precision of at most 18.
    """
    value_type = df.schema[value_column].dataType
    if not isinstance(value_type, DecimalType) or value_type.precision > 18:
        raise ValueError(f"{value_column} must be a decimal of at most 18 digits")
    units = (F.col(value_column) * 10**value_type.scale).cast("bigint")
    counts = (
        df.groupBy(F.col(group_column).alias("group"), units.alias("units"))
        .count()
        .dropna()
    )
    with materialized(counts) as histogram:
        bounds_df = _compute_all_clip_bounds(histogram, sigma)
    outlier_flags = F.transform(
        "cuts", lambda bounds: ~units.between(bounds["low"], bounds["high"])
    )
    return (
        lookup_join(
            df,
            bounds_df.withColumnRenamed("group", group_column),
            group_column,
            "inner",
        )
        .select(
            *df.columns,
            F.array_position(outlier_flags, True).cast("int").alias("removed_in_round"),
        )
        .filter(F.col("removed_in_round") > 0)
    )


def _compute_all_clip_bounds(histogram: DataFrame, sigma: int) -> DataFrame:
    """Return the clip bounds of every iteration, in order, for each group with outliers."""
    iteration_bounds = [materialize(_compute_clip_bounds(histogram, sigma))]
    while not iteration_bounds[-1].isEmpty():
        unconverged = lookup_join(histogram, iteration_bounds[-1], "group", "inner")
        remaining = unconverged.filter("units BETWEEN low AND high")
        iteration_bounds.append(materialize(_compute_clip_bounds(remaining, sigma)))
    all_bounds = union_all(
        df.withColumn("step", F.lit(step)) for step, df in enumerate(iteration_bounds)
    )
    sorted_bounds = F.sort_array(F.collect_list(F.struct("step", "low", "high")))
    return materialize(all_bounds.groupBy("group").agg(sorted_bounds.alias("cuts")))


def _compute_clip_bounds(histogram: DataFrame, sigma: int) -> DataFrame:
    """Return one iteration's inclusive clip bounds for each group with outliers."""

    # Products need up to 80 digits, so use Python. The UDF gets five sums per group, not raw values.
    @F.udf("struct<low: bigint, high: bigint>", useArrow=True)
    def compute_bounds(moments: list) -> dict[str, int]:
        count, total, upper_squares, cross_products, lower_squares = map(int, moments)
        sum_squares = (
            upper_squares * _SPLIT_BASE + 2 * cross_products
        ) * _SPLIT_BASE + lower_squares
        scaled_variance = sigma**2 * count * (count * sum_squares - total**2)
        scaled_margin = isqrt(scaled_variance // max(count - 1, 1))
        low = -((scaled_margin - total) // count)
        high = (total + scaled_margin) // count
        return {"low": max(low, -(_SPLIT_BASE**2)), "high": min(high, _SPLIT_BASE**2)}

    frequency = F.col("count").cast(_WIDE_INTEGER_TYPE)
    units = F.col("units")
    upper = F.expr(f"units DIV {_SPLIT_BASE}")
    lower = units % _SPLIT_BASE
    terms = (F.lit(1), units, upper * upper, upper * lower, lower * lower)
    group_stats = histogram.groupBy("group").agg(
        F.array(*(F.sum(frequency * term) for term in terms)).alias("moments"),
        F.min("units").alias("smallest"),
        F.max("units").alias("largest"),
    )
    return (
        group_stats.select("*", F.inline(F.array(compute_bounds("moments"))))
        .filter("smallest < low OR largest > high")
        .selectExpr(
            "group", "greatest(low, smallest) AS low", "least(high, largest) AS high"
        )
    )
