"""Weighted aggregates, where each row represents several identical rows.

Joining on duplicate keys causes fan-out. Storing the multiplicity in a ``row_weight`` column gives
the same counts and sums without materializing the duplicates. If the column is absent, every row
has a weight of 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.arithmetic import MONEY_TYPE, TOTAL_TYPE, safe_divide
from martwright.functions.columns import ColumnOrName, as_column

WEIGHT_COLUMN = "row_weight"


def weight(df: DataFrame) -> Column:
    return F.col(WEIGHT_COLUMN) if WEIGHT_COLUMN in df.columns else F.lit(1)


def weighted_count(df: DataFrame) -> Column:
    return F.sum(weight(df))


def weighted_sum(df: DataFrame, amount: ColumnOrName) -> Column:
    return F.sum(as_column(amount) * weight(df)).cast(TOTAL_TYPE)


def weighted_mean(df: DataFrame, amount: str) -> Column:
    """Return the weighted mean of the non-null amounts, rounded to the cent."""
    return safe_divide(
        weighted_sum(df, amount),
        F.sum(F.when(F.isnotnull(amount), weight(df))),
        MONEY_TYPE,
    )
