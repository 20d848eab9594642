"""Single-table checks. Each returns a lazy DataFrame of violations, which is empty on success.

The underlying predicates are also public so that a suite can evaluate many checks in one pass.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martwright.functions.arithmetic import (
    FRACTION_TYPE,
    PERCENT_TYPE,
    Number,
    decimal_literal,
    typed_decimal_literal,
    percent,
)
from martwright.functions.columns import Names, as_names
from martwright.functions.dates import count_hour_boundaries, utc_timestamp
from martwright.operators.joins import lookup_join
from martwright.operators.weights import weighted_count

# Placeholder strings that source systems use for missing values. Matched exactly.
PLACEHOLDERS = (
    "NULL",
    "null",
    "N/A",
    "na",
    "none",
    "None",
    "unknown",
    "UNKNOWN",
    "undefined",
    "-",
)

FORMULA_RESULT = DecimalType(38, 10)


def failure_reason(template: str, *values: str | Column) -> Column:
    """Format a human-readable message with one ``%s`` per value. The result is never null."""
    return F.format_string(template, *values).alias("failure_reason")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where a required column is null."""
    return df.filter(F.isnull(column))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their row counts."""
    counts_df = _value_counts(
        df.filter(F.isnotnull(column)), column, "repeated_value", "n_records"
    )
    return counts_df.filter(F.col("n_records") > 1)


def is_unaccepted(column: str, values: Sequence[object]) -> Column:
    return F.isnotnull(column) & ~F.col(column).isin(*values)


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[object]
) -> DataFrame:
    """Return non-null values that are not in ``values``, with their row counts."""
    rejected_df = df.filter(is_unaccepted(column, values))
    return _value_counts(rejected_df, column, "rejected_value", "n_records")


def is_outside(
    column: str, min_value: Number | None, max_value: Number | None
) -> Column:
    conditions = []
    if min_value is not None:
        conditions.append(F.col(column) < decimal_literal(min_value))
    if max_value is not None:
        conditions.append(F.col(column) > decimal_literal(max_value))
    if not conditions:
        raise ValueError("a range needs a minimum, a maximum or both")
    return reduce(or_, conditions)


def distance_outside(
    column: str, min_value: Number | None, max_value: Number | None
) -> Column:
    bounds = [
        decimal_literal(bound) for bound in (min_value, max_value) if bound is not None
    ]
    return F.array_min(F.array(*(F.abs(F.col(column) - bound) for bound in bounds)))


def check_accepted_range(
    df: DataFrame,
    column: str,
    min_value: Number | None = None,
    max_value: Number | None = None,
) -> DataFrame:
    """Return rows whose value is outside the inclusive bounds. Nulls pass."""
    return df.filter(is_outside(column, min_value, max_value))


def check_fraction(df: DataFrame, column: str) -> DataFrame:
    """Return values below 0 or above 1, one per failing row."""
    return check_accepted_range(df, column, 0, 1).select(column)


def is_not_positive(column: str) -> Column:
    return F.col(column) <= 0


def check_positive(df: DataFrame, column: str) -> DataFrame:
    """Return zero and negative values with their row counts. Nulls pass."""
    return _value_counts(
        df.filter(is_not_positive(column)), column, column, "failing_rows"
    )


def is_blank(column: str, extra_placeholders: Sequence[str] = ()) -> Column:
    is_placeholder = (
        F.col(column).cast("string").isin(*PLACEHOLDERS, *extra_placeholders)
    )
    return F.isnull(column) | (F.trim(column) == "") | is_placeholder


def check_not_blank(
    df: DataFrame, column: str, extra_placeholders: Sequence[str] = ()
) -> DataFrame:
    """Return null, empty, space-only and placeholder values with their row counts."""
    blank_df = df.filter(is_blank(column, extra_placeholders))
    return _value_counts(blank_df, column, "blank_value", "affected_rows").select(
        "*",
        failure_reason(
            "%s has no real value in %s rows", F.lit(column), "affected_rows"
        ),
    )


def is_in_future(column: str, grace_days: int, as_of: datetime | None) -> Column:
    return F.col(column).cast("date") > F.date_add(
        utc_timestamp(as_of).cast("date"), grace_days
    )


def days_ahead(column: str, as_of: datetime | None) -> Column:
    return F.datediff(F.col(column).cast("date"), utc_timestamp(as_of).cast("date"))


def check_no_future_dates(
    df: DataFrame, column: str, grace_days: int = 0, as_of: datetime | None = None
) -> DataFrame:
    """Return dates more than ``grace_days`` after the ``as_of`` date, one per failing row."""
    return df.filter(is_in_future(column, grace_days, as_of)).select(column)


def check_null_rate(
    df: DataFrame, columns: Names, max_null_pct: Number = 0, min_row_threshold: int = 1
) -> DataFrame:
    """Return the columns whose null rate exceeds ``max_null_pct``, computed in a single pass.

    The percentage is first rounded to two decimal places, so a rate below 1 in 20,000 passes even
    with a threshold of 0. Tables with fewer than ``min_row_threshold`` rows pass.
    """
    null_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count(column).alias("non_null_rows"),
            F.count_if(F.isnull(column)).alias("null_rows"),
            percent(F.count_if(F.isnull(column)), F.count("*"), PERCENT_TYPE).alias(
                "null_pct"
            ),
        )
        for column in as_names(columns)
    ]
    threshold = typed_decimal_literal(max_null_pct, PERCENT_TYPE)
    return (
        df.agg(F.array(*null_stats).alias("rates"))
        .select(F.inline("rates"))
        .filter(
            (F.col("total_rows") >= min_row_threshold) & (F.col("null_pct") > threshold)
        )
        .select(
            "*",
            threshold.alias("max_allowed_null_pct"),
            failure_reason("%s is null in %s%% of the rows", "column_name", "null_pct"),
        )
    )


def metric_deviation(column: str, formula: Column | str) -> Column:
    return F.abs(
        _cast_for_subtraction(F.col(column)) - _cast_for_subtraction(_expected(formula))
    )


def check_metric_consistency(
    df: DataFrame,
    column: str,
    formula: Column | str,
    tolerance: Number = 0.01,
    label_column: str | None = None,
) -> DataFrame:
    """Return rows where the stored metric differs from ``formula`` by more than ``tolerance``.

    ``formula`` is a Column or SQL expression whose result is rounded to ten decimal places. Rows
    pass if either value is null.
    """
    label_exprs = [F.col(label_column).alias("group_value")] if label_column else []
    comparison_df = df.select(
        *label_exprs,
        F.col(column).alias("actual_value"),
        _expected(formula).alias("expected_value"),
        metric_deviation(column, formula).alias("absolute_diff"),
    )
    return comparison_df.filter(
        F.col("absolute_diff") > decimal_literal(tolerance)
    ).select(
        "*",
        typed_decimal_literal(tolerance, FRACTION_TYPE).alias("allowed_tolerance"),
        failure_reason(
            "%s is stored, but the formula gives %s", "actual_value", "expected_value"
        ),
    )


def check_freshness(
    df: DataFrame,
    column: str,
    warn_after_hours: int = 24,
    error_after_hours: int = 48,
    as_of: datetime | None = None,
    include_warnings: bool = False,
) -> DataFrame:
    """Return one row if the latest timestamp is older than the freshness threshold.

    Age is measured in hour boundaries crossed. A table with no timestamps passes.
    """
    age_hours = F.col("hours_since_latest")
    status = F.when(age_hours > error_after_hours, "ERROR")
    if include_warnings:
        status = status.when(age_hours > warn_after_hours, "WARN")
    metrics_df = df.agg(
        utc_timestamp(as_of).alias("current_ts_utc"),
        F.max(column).alias("latest_record_ts"),
        count_hour_boundaries(F.max(column), utc_timestamp(as_of)).alias(
            "hours_since_latest"
        ),
        F.lit(error_after_hours).alias("error_threshold_hours"),
        F.lit(warn_after_hours).alias("warn_threshold_hours"),
    )
    return metrics_df.withColumn("freshness_status", status).filter(
        F.isnotnull("freshness_status")
    )


def check_grain_unique(df: DataFrame, grain: Names) -> DataFrame:
    """Return duplicate combinations of the grain columns. Nulls are treated as equal."""
    columns = as_names(grain)
    reason = failure_reason(
        "%s rows share their %s", "occurrence_count", F.lit(", ".join(columns))
    )
    counts_df = df.groupBy(*columns).agg(weighted_count(df).alias("occurrence_count"))
    return counts_df.filter(F.col("occurrence_count") > 1).select("*", reason)


def check_duplicate_keys(df: DataFrame, column: str, natural_key: str) -> DataFrame:
    """Return duplicate (surrogate key, natural key) pairs with their first and last load times."""
    counts_df = df.groupBy(
        F.col(column).alias("surrogate_key"),
        F.col(natural_key).alias("natural_key_value"),
    ).agg(
        F.count("*").alias("occurrence_count"),
        F.min("load_ts").alias("first_seen"),
        F.max("load_ts").alias("last_seen"),
    )
    return counts_df.filter(F.col("occurrence_count") > 1).select(
        "*",
        failure_reason(
            "%s was loaded %s times", "natural_key_value", "occurrence_count"
        ),
    )


def check_null_keys(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the count and load time range of null surrogate keys, if any exist."""
    summary_df = check_not_null(df, column).agg(
        F.lit(None).cast(df.schema[column].dataType).alias("null_surrogate_key"),
        F.count("*").alias("affected_rows"),
        F.min("load_ts").alias("earliest_affected_load"),
        F.max("load_ts").alias("latest_affected_load"),
    )
    return summary_df.filter(F.col("affected_rows") > 0).select(
        "*", failure_reason("%s rows have no %s", "affected_rows", F.lit(column))
    )


def check_dependency(df: DataFrame, column: str, determinant: str) -> DataFrame:
    """Return violations of the functional dependency ``determinant`` -> ``column``.

    A value is a violation if it differs from the mode for its determinant. Ties for the mode
    resolve to the smallest value. Nulls pass.
    """
    grouped = df.groupBy(
        F.col(determinant).alias("key_value"), F.col(column).alias("actual_value")
    )
    counts_df = grouped.agg(weighted_count(df).alias("affected_rows")).dropna()
    mode_value = F.min(F.struct(-F.col("affected_rows"), "actual_value"))[
        "actual_value"
    ]
    modes_df = counts_df.groupBy("key_value").agg(mode_value.alias("usual_value"))
    return lookup_join(counts_df, modes_df, "key_value").filter(
        "actual_value != usual_value"
    )


def _value_counts(
    df: DataFrame, column: str, value_alias: str, count_alias: str
) -> DataFrame:
    return df.groupBy(F.col(column).alias(value_alias)).agg(
        weighted_count(df).alias(count_alias)
    )


def _expected(formula: Column | str) -> Column:
    return (F.expr(formula) if isinstance(formula, str) else formula).cast(
        FORMULA_RESULT
    )


def _cast_for_subtraction(value: Column) -> Column:
    # Decimal subtraction needs one extra digit of precision, or Spark reduces the result's scale.
    return value.cast(DecimalType(FORMULA_RESULT.precision - 1, FORMULA_RESULT.scale))
