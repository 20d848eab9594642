"""Skew-tolerant joins and union helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import Names, as_names
from martwright.session import warn_if_skew_handling_disabled
from martwright.sources.scratch import materialize
from martwright.sources.sizes import fits_broadcast

_KEY_FLAG = "_key_mark"


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: Names, how: str = "left"
) -> DataFrame:
    """Equi-join ``df`` to ``lookup``, spreading skewed keys of ``df`` across tasks.

    Spark broadcasts ``lookup`` if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only for shuffles used solely by the join: aggregating by the
    join key just before or after it silently disables the optimization.
    Adding a derived join key forces dedicated shuffles. Its value is the same for nearly all
    keys, so it adds negligible size to the compressed shuffle.
    """
    warn_if_skew_handling_disabled(df.sparkSession)
    keys = as_names(key)
    for name in keys:
        if df.schema[name].dataType != lookup.schema[name].dataType:
            raise ValueError(
                f"the key {name} has different types on the two sides of the join"
            )
    key_flag = F.xxhash64(*keys) == 0
    return (
        df.withColumn(_KEY_FLAG, key_flag)
        .join(lookup.withColumn(_KEY_FLAG, key_flag), [_KEY_FLAG, *keys], how)
        .drop(_KEY_FLAG)
    )


def fanout_join(
    df: DataFrame, lookup: DataFrame, key: str, crowded_above: int = 100_000
) -> DataFrame:
    """Run a left :func:`lookup_join` that also handles skewed keys in ``lookup``.

    AQE splits only the left side of a left join, but both sides of an inner join. Keys with more
    than ``crowded_above`` rows in ``lookup`` always match, so they use a separate inner join.
    """
    if fits_broadcast(lookup):
        return lookup_join(df, lookup, key)
    key_counts = lookup.groupBy(key).count()
    skewed_keys = materialize(
        key_counts.filter(F.col("count") > crowded_above).select(key)
    )
    if skewed_keys.isEmpty():
        return lookup_join(df, lookup, key)
    unskewed_dfs = [
        lookup_join(side, skewed_keys, key, "left_anti") for side in (df, lookup)
    ]
    skewed_dfs = [
        lookup_join(side, skewed_keys, key, "left_semi") for side in (df, lookup)
    ]
    return union_all(
        [lookup_join(*unskewed_dfs, key), lookup_join(*skewed_dfs, key, "inner")]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union like :func:`union_all`, prepending a ``label_column`` that names each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
