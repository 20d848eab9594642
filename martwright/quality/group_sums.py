"""Check group totals against fixed bounds and each group's historical average."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.arithmetic import (
    PERCENT_TYPE,
    TOTAL_TYPE,
    Number,
    decimal_literal,
    typed_decimal_literal,
    percent,
    safe_divide,
)
from martwright.functions.dates import period_start


def check_group_sums(
    df: DataFrame,
    column: str,
    group_column: str,
    min_value: Number | None = None,
    max_value: Number | None = None,
    allow_zero: bool = True,
    date_column: str | None = None,
    period: str = "month",
) -> DataFrame:
    """Return groups whose total is out of bounds, or zero when disallowed. Null totals pass.

    If ``date_column`` is set, totals are computed per group and period.
    """
    rules = _bound_rules(min_value, max_value, allow_zero)
    if not rules:
        raise ValueError(
            "set a minimum or a maximum, or forbid zero: there is nothing to check"
        )
    return _filter_violations(
        _totals(df, column, group_column, date_column, period), rules
    )


def check_group_sum_drift(
    df: DataFrame,
    column: str,
    group_column: str,
    date_column: str,
    max_pct_deviation: Number,
    lookback_periods: int = 30,
    period: str = "month",
    min_value: Number | None = None,
    max_value: Number | None = None,
    allow_zero: bool = True,
) -> DataFrame:
    """Return groups whose latest total violates a bound or drifts too far from the historical mean.

    A group's latest period and lookback use only periods in which it has rows; null dates are
    ignored. A group with no history, or with a mean of 0, is never flagged for drift.
    """
    totals = _totals(df, column, group_column, date_column, period).filter(
        F.isnotnull("period")
    )
    recency_window = Window.partitionBy("group_value").orderBy(F.desc("period"))
    period_offset = F.col("age")
    total = F.col("total_sum")
    lookback_total = F.when(period_offset.between(1, lookback_periods), total)
    group_stats = (
        totals.withColumn("age", F.row_number().over(recency_window) - 1)
        .groupBy("group_value")
        .agg(
            F.sum(F.when(period_offset == 0, total)).alias("total_sum"),
            F.sum(lookback_total).alias("history_sum"),
            F.count(lookback_total).alias("periods"),
        )
    )
    # Scale the total by the number of periods to avoid comparing against a rounded mean.
    scaled_deviation = total * F.col("periods") - F.col("history_sum")
    threshold = typed_decimal_literal(max_pct_deviation, PERCENT_TYPE)
    drift_metrics = group_stats.select(
        "group_value",
        total.cast(totals.schema["total_sum"].dataType).alias("total_sum"),
        safe_divide("history_sum", "periods", TOTAL_TYPE).alias("historical_avg_sum"),
        F.abs(percent(scaled_deviation, "history_sum")).alias("pct_deviation"),
        threshold.alias("max_allowed_pct_deviation"),
    )
    rules = _bound_rules(min_value, max_value, allow_zero)
    return _filter_violations(
        drift_metrics, rules | {"drift": F.col("pct_deviation") > threshold}
    )


def _totals(
    df: DataFrame, column: str, group_column: str, date_column: str | None, period: str
) -> DataFrame:
    group_keys = [F.col(group_column).alias("group_value")]
    if date_column:
        group_keys.append(period_start(date_column, period).alias("period"))
    return df.groupBy(*group_keys).agg(F.sum(column).alias("total_sum"))


def _bound_rules(
    min_value: Number | None, max_value: Number | None, allow_zero: bool
) -> dict[str, Column]:
    total, rules = F.col("total_sum"), {}
    if not allow_zero:
        rules["zero_sum"] = total == 0
    if min_value is not None:
        rules["below_min"] = total < decimal_literal(min_value)
    if max_value is not None:
        rules["above_max"] = total > decimal_literal(max_value)
    return rules


def _filter_violations(totals: DataFrame, rules: dict[str, Column]) -> DataFrame:
    first_violation = F.coalesce(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return totals.withColumn("violation_reason", first_violation).dropna(
        subset="violation_reason"
    )
