"""High-water marks and upserts as pure functions of DataFrames."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.columns import Names, as_names
from martwright.functions.dates import utc_timestamp
from martwright.operators.joins import lookup_join, union_all
from martwright.operators.screening import needs_bloom_filter, split_by_bloom_filter
from martwright.sources.sizes import with_size_stats

# Used when the table has no non-null timestamps yet.
DEFAULT_HIGH_WATER_MARK = datetime(1900, 1, 1)


def high_water_mark(target: DataFrame, column: str) -> Column:
    """Return the maximum timestamp in ``target`` as a scalar subquery."""
    return target.agg(
        F.coalesce(F.max(column), utc_timestamp(DEFAULT_HIGH_WATER_MARK))
    ).scalar()


def rows_after_watermark(
    source: DataFrame,
    target: DataFrame | None,
    column: str,
    target_column: str | None = None,
) -> DataFrame:
    """Return source rows strictly after the target's high-water mark, or all rows if no target."""
    if target is None:
        return source
    return source.filter(
        F.col(column) > high_water_mark(target, target_column or column)
    )


def filter_by_running_watermark(
    df: DataFrame, column: str, delivery_column: str
) -> DataFrame:
    """Keep rows whose ``column`` exceeds its maximum over all earlier deliveries.

    This matches loading deliveries sequentially and advancing the high-water mark after each.
    The mark never decreases, so it is computed as a running maximum over one row per delivery,
    which lets a backlog be loaded in a single merge.
    """
    delivery_maxima = df.groupBy(delivery_column).agg(F.max(column).alias("_peak"))
    window = Window.orderBy(delivery_column).rowsBetween(Window.unboundedPreceding, -1)
    watermarks = delivery_maxima.select(
        delivery_column, F.max("_peak").over(window).alias("_mark")
    )
    is_newer = F.isnull("_mark") | (F.col(column) > F.col("_mark"))
    return (
        lookup_join(df, with_size_stats(watermarks), delivery_column)
        .filter(is_newer)
        .select(*df.columns)
    )


def latest_per_key(
    df: DataFrame, key: Names, order_by: Names, count_as: str | None = None
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key, with nulls ranked lowest.

    The remaining columns break ties, so the result is deterministic across task retries. Using
    an aggregate instead of a window means each task shuffles only one row per key.
    ``count_as`` names an optional column for each key's row count before deduplication.
    """
    keys, sort_columns = as_names(key), as_names(order_by)
    sort_columns += [name for name in df.columns if name not in keys + sort_columns]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*sort_columns)).alias("_winner"), F.count("*").alias("_rows")
    )
    columns = [name if name in keys else f"_winner.{name}" for name in df.columns]
    return latest.select(
        *columns, *([F.col("_rows").alias(count_as)] if count_as else [])
    )


def deduplicate_updates(
    updates: DataFrame, key: Names, order_by: Names = (), count_as: str | None = None
) -> DataFrame:
    """Keep the latest update per key by ``order_by``; without it, duplicate keys fail the job.

    Null keys never match, so all rows with a null key are kept. ``count_as`` names an optional
    column for each key's row count before deduplication.
    """
    keys = as_names(key)
    has_null_key = reduce(or_, map(F.isnull, keys))
    latest = latest_per_key(
        updates.filter(~has_null_key), keys, order_by, count_as="_versions"
    )
    if not order_by:
        error_message = F.concat(
            F.lit("repeated key in updates: "), F.to_json(F.struct(*keys))
        )
        latest = latest.filter(
            F.isnull(F.assert_true(F.col("_versions") == 1, error_message))
        )
    deduped = latest.unionByName(
        updates.filter(has_null_key).withColumn("_versions", F.lit(1))
    )
    return (
        deduped.withColumnRenamed("_versions", count_as)
        if count_as
        else deduped.drop("_versions")
    )


def filter_newer_versions(
    existing: DataFrame, incoming: DataFrame, key: Names, order_by: Names
) -> DataFrame:
    """Return the latest incoming row per key, unless ``existing`` has an equal or newer version.

    Merging only these rows is idempotent and independent of arrival order. An existing row with
    a missing ``order_by`` value is treated as unversioned and superseded by any incoming row.
    """
    keys = as_names(key)
    sort_columns = as_names(order_by)
    if _difference(sort_columns, existing.columns):
        return latest_per_key(incoming, key, sort_columns)
    versions = (
        existing.select(*keys, *sort_columns)
        .dropna()
        .withColumn("_is_stored", F.lit(True))
    )
    latest = latest_per_key(
        union_all([incoming, versions]), key, [*sort_columns, "_is_stored"]
    )
    return latest.filter(F.isnull("_is_stored")).drop("_is_stored")


def semi_join(df: DataFrame, lookup: DataFrame, key: Names) -> DataFrame:
    """Keep rows of ``df`` whose key appears in ``lookup``, which should have few rows per key."""
    keys_df = lookup.select(*as_names(key))
    if needs_bloom_filter(df, keys_df):
        df = split_by_bloom_filter(df, keys_df, key).candidates
    return lookup_join(df, keys_df, key, "left_semi")


def upsert(
    target: DataFrame, updates: DataFrame, key: Names, order_by: Names = ()
) -> DataFrame:
    """Replace all rows of each updated key and insert new keys, preserving the target schema."""
    return upsert_new_columns(target, updates, key, order_by).select(*target.columns)


def upsert_new_columns(
    target: DataFrame, updates: DataFrame, key: Names, order_by: Names = ()
) -> DataFrame:
    """Merge like :func:`upsert`, evolving the schema to append new columns from ``updates``."""
    changes = conform_to_target(
        deduplicate_updates(updates, key, order_by), target, key
    )
    return apply_changes(target, changes, key)


def conform_to_target(changes: DataFrame, target: DataFrame, key: Names) -> DataFrame:
    """Cast ``changes`` to the target's types and fill missing columns from matching target rows."""
    keys = as_names(key)
    target_types = dict(target.dtypes)
    changes = changes.withColumns(
        {
            name: F.col(name).cast(target_types[name])
            for name, data_type in changes.dtypes
            if target_types.get(name, data_type) != data_type
        }
    )
    missing_columns = _difference(target.columns, changes.columns)
    if not missing_columns:
        return changes
    existing = semi_join(target.select(*keys, *missing_columns), changes, keys)
    return lookup_join(changes, latest_per_key(existing, keys, missing_columns), keys)


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    key: Names,
    changed_keys: DataFrame | None = None,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Upsert conformed ``changes``, replacing all target rows with a matching key.

    ``changed_keys`` is an optional DataFrame with the same keys as ``changes`` but cheaper to read.
    ``regroup`` repartitions the changes, along with any Bloom filter false positives.
    """
    keys_df = (changes if changed_keys is None else changed_keys).select(*as_names(key))
    if needs_bloom_filter(target, keys_df):
        split = split_by_bloom_filter(target, keys_df, key)
        false_positives = lookup_join(split.candidates, keys_df, key, "left_anti")
        unchanged = split.clear
        to_append = union_all([false_positives, changes])
    else:
        unchanged = lookup_join(target, keys_df, key, "left_anti")
        to_append = changes
    new_columns = _difference(changes.columns, target.columns)
    to_append = regroup(to_append) if regroup else to_append
    return union_all([unchanged, to_append]).select(*target.columns, *new_columns)


def _difference(names: Sequence[str], excluded: Sequence[str]) -> list[str]:
    return [name for name in names if name not in excluded]
