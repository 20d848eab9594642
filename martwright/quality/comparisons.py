"""Cross-table checks. Each lazily returns its violations; an empty result means it passed.

These checks avoid joins. Both tables are counted by key in a single aggregation, so skewed keys
and many-to-many matches cost no more than any other key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martwright.functions.arithmetic import (
    FRACTION_TYPE,
    PERCENT_TYPE,
    Number,
    typed_decimal_literal,
    zero_if_null,
    percent,
    safe_divide,
)
from martwright.functions.dates import period_start
from martwright.operators.weights import weight
from martwright.quality.checks import failure_reason

_MULTIPLIER = DecimalType(22, 4)


def check_orphan_keys(
    df: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str,
    allow_null: bool = True,
) -> DataFrame:
    """Return foreign keys with no matching parent key, including null unless ``allow_null``."""
    counts = _count_rows_by_key(df, F.col(column), parent, F.col(parent_column))
    orphans = counts.filter("own_rows > 0 AND other_rows = 0")
    if allow_null:
        orphans = orphans.filter(F.isnotnull("key"))
    return orphans.select(
        F.col("key").alias("orphaned_fk"),
        F.col("own_rows").alias("affected_rows"),
        failure_reason(
            "%s rows point to the unknown %s %s", "own_rows", F.lit(column), "key"
        ),
    )


def check_no_overlap(
    df: DataFrame, column: str, other: DataFrame, other_column: str | None = None
) -> DataFrame:
    """Return the non-null keys shared by two tables that should be disjoint."""
    counts = _count_rows_by_key(df, F.col(column), other, F.col(other_column or column))
    return counts.filter("own_rows > 0 AND other_rows > 0").select(
        F.col("key").alias("key_value"), failure_reason("%s is in both tables", "key")
    )


def check_join_fanout(
    df: DataFrame,
    column: str,
    other: DataFrame,
    other_column: str,
    max_multiplier: Number = 1,
) -> DataFrame:
    """Return one row if an inner join would fan out ``df`` by more than ``max_multiplier``.

    Only total row counts are compared, so unmatched rows can mask fan-out.
    """
    row_counts = _count_rows_by_key(df, F.col(column), other, F.col(other_column)).agg(
        zero_if_null(F.sum("own_rows")).alias("total_rows"),
        zero_if_null(F.sum(F.col("own_rows") * F.col("other_rows"))).alias(
            "joined_rows"
        ),
    )
    threshold = typed_decimal_literal(max_multiplier, FRACTION_TYPE)
    return (
        row_counts.withColumn(
            "row_multiplier",
            zero_if_null(safe_divide("joined_rows", "total_rows", _MULTIPLIER)),
        )
        .filter(F.col("row_multiplier") > threshold)
        .select(
            "*",
            threshold.alias("max_allowed_multiplier"),
            failure_reason(
                "the join turns %s rows into %s", "total_rows", "joined_rows"
            ),
        )
    )


def check_no_data_loss(
    df: DataFrame,
    column: str,
    source: DataFrame,
    source_column: str,
    period: str = "day",
    tolerance_pct: Number = 0,
    null_safe: bool = False,
) -> DataFrame:
    """Return the periods in which ``df`` has fewer rows than its source. Extra rows are allowed.

    The loss percentage is rounded to two decimal places before comparison with the tolerance.
    Source rows with a null date count as lost, unless ``null_safe`` matches them to those in ``df``.
    """
    period_counts = _count_rows_by_key(
        df,
        period_start(column, period),
        source,
        period_start(source_column, period),
        null_safe,
    )
    rows_lost = F.col("other_rows") - F.col("own_rows")
    threshold = typed_decimal_literal(tolerance_pct, PERCENT_TYPE)
    losses = period_counts.filter(rows_lost > 0).select(
        F.col("key").alias("period"),
        F.col("other_rows").alias("source_rows"),
        F.col("own_rows").alias("target_rows"),
        rows_lost.alias("rows_lost"),
        percent(rows_lost, "other_rows", PERCENT_TYPE).alias("pct_lost"),
        threshold.alias("tolerance_pct"),
        failure_reason(
            "only %s of %s source rows were loaded", "own_rows", "other_rows"
        ),
    )
    return losses.filter(F.col("pct_lost") > threshold)


def check_row_counts(
    df: DataFrame,
    column: str,
    other: DataFrame,
    other_column: str,
    period: str = "day",
    threshold_pct: Number = 0,
    null_safe: bool = False,
) -> DataFrame:
    """Return the periods missing from either table or whose row counts differ beyond the threshold.

    The difference is compared unrounded, as a percentage of ``other``. Rows with a null date are
    reported separately for each table, unless ``null_safe`` compares them with each other.
    """
    period_counts = _count_rows_by_key(
        df,
        period_start(column, period),
        other,
        period_start(other_column, period),
        null_safe,
    )
    own_rows = F.col("own_rows")
    other_rows = F.col("other_rows")
    threshold = typed_decimal_literal(threshold_pct, PERCENT_TYPE)
    abs_diff = F.abs(own_rows - other_rows)
    return period_counts.filter(
        (own_rows == 0) | (abs_diff * 100 > other_rows * threshold)
    ).select(
        F.col("key").alias("period"),
        own_rows.alias("source_rows"),
        other_rows.alias("compare_rows"),
        (own_rows - other_rows).alias("row_diff"),
        percent(abs_diff, other_rows).alias("pct_diff"),
        threshold.alias("allowed_threshold_pct"),
    )


def _count_rows_by_key(
    df: DataFrame,
    key: Column,
    other: DataFrame,
    other_key: Column,
    null_safe: bool = False,
) -> DataFrame:
    """Return ``own_rows`` and ``other_rows`` per ``key``. Null keys match only if ``null_safe``."""

    def tag_side(side_df: DataFrame, row_key: Column, is_own: bool) -> DataFrame:
        return side_df.select(row_key, F.lit(is_own), weight(side_df)).toDF(
            "key", "is_own", "rows"
        )

    is_own, row_count = F.col("is_own"), F.col("rows")
    null_group_keys = [] if null_safe else [F.when(F.isnull("key"), is_own)]
    return (
        tag_side(df, key, True)
        .union(tag_side(other, other_key, False))
        .groupBy("key", *null_group_keys)
        .agg(
            F.sum(F.when(is_own, row_count).otherwise(0)).alias("own_rows"),
            F.sum(F.when(is_own, 0).otherwise(row_count)).alias("other_rows"),
        )
        .select("key", "own_rows", "other_rows")
    )
