"""Time series and running totals."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.arithmetic import zero_if_null
from martwright.functions.columns import ColumnOrName, Names, as_names
from martwright.functions.dates import day_literal
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import materialize


def fill_missing_days(
    df: DataFrame,
    group_column: str,
    date_column: str,
    value_column: str,
    start: date,
    end: date,
) -> DataFrame:
    """Return one row per group and day from ``start`` to ``end``, filling gaps with 0.

    ``df`` must have at most one row per group and day in that range. Each row is exploded over the
    gap after it, and a group's first row also over the gap before it, avoiding a calendar join.
    """
    window = Window.partitionBy(group_column).orderBy(date_column)
    first_day = F.when(F.row_number().over(window) == 1, day_literal(start)).otherwise(
        F.col(date_column)
    )
    last_day = F.coalesce(
        F.date_sub(F.lead(date_column).over(window), 1), day_literal(end)
    )
    exploded = df.withColumn("_days", F.sequence(first_day, last_day)).withColumn(
        "_day", F.explode("_days")
    )
    observed_value = F.when(F.col("_day") == F.col(date_column), F.col(value_column))
    return exploded.select(
        group_column,
        F.col("_day").alias(date_column),
        zero_if_null(observed_value).alias(value_column),
    )


def with_total_above(
    df: DataFrame,
    value_column: str,
    amount: ColumnOrName,
    output_column: str,
    within: Names = (),
) -> DataFrame:
    """Add the sum of ``amount`` over rows with a greater ``value_column``, without a global sort.

    Values are grouped into logarithmic buckets about 1% wide. Running totals are computed within
    each bucket, so only the bucket totals (a few thousand at most) pass through a single task.
    Totals are partitioned by ``within``. ``df`` is read twice, and neither ``value_column`` nor
    the ``within`` columns may contain nulls.
    """
    keys = as_names(within)
    signed_log = F.signum(value_column) * F.log1p(F.abs(value_column))
    value_totals = df.groupBy(*keys, value_column).agg(F.sum(amount).alias("_sum"))
    value_totals = materialize(
        value_totals.withColumn("_band", F.floor(signed_log * 100))
    )
    bucket_totals = value_totals.groupBy(*keys, "_band").agg(
        F.sum("_sum").alias("_sum")
    )

    def sum_above(order_by: str, *partition_by: str) -> Column:
        window = Window.partitionBy(*keys, *partition_by).orderBy(F.desc(order_by))
        return zero_if_null(
            F.sum("_sum").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    offsets = bucket_totals.select(*keys, "_band", sum_above("_band").alias("_offset"))
    running_total = (F.col("_offset") + sum_above(value_column, "_band")).alias(
        output_column
    )
    totals = materialize(
        value_totals.join(offsets, [*keys, "_band"]).select(
            *keys, value_column, running_total
        )
    )
    return lookup_join(df, totals, [*keys, value_column])
