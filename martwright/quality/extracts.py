"""Reconcile a silver table against a later full extract of the source.

Incremental loads never include deletes and may miss updates. Only a full comparison detects either.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.models.silver import with_full_keys, with_compact_keys
from martwright.operators.joins import union_all
from martwright.sources.feeds import Feed

# Fields renamed during cleaning.
_RENAMED_FIELDS = ("valid_from", "valid_to", "is_discontinued")


def source_columns(feed: Feed, silver: DataFrame) -> list[str]:
    """Return the silver columns that hold the feed's fields, excluding derived columns."""
    return [
        name
        for name in silver.columns
        if name in feed.fields or name in _RENAMED_FIELDS
    ]


def reconcile(
    feed: Feed,
    silver: DataFrame,
    extract: DataFrame,
    columns: Sequence[str],
    is_archived: Column | None = None,
) -> DataFrame:
    """Return keys that are ``missing`` from silver, ``stale`` there, or ``changed`` in ``columns``.

    Both inputs must be cleaned. The latest row per key on each side is compared, using the feed's
    version order. A key found only in silver is not reported if its row ``is_archived``. Both sides
    are unioned and aggregated once, so a skewed key costs no more than any other.
    """
    struct_fields = list(dict.fromkeys([*feed.version_order, *columns]))
    archived_flag = (F.lit(False) if is_archived is None else is_archived).eqNullSafe(
        True
    )
    silver = with_compact_keys(silver, feed)
    extract = with_compact_keys(extract, feed)
    sides = [
        silver.select(
            feed.key,
            F.struct(*struct_fields, archived_flag.alias("is_archived")).alias("ours"),
        ),
        extract.select(feed.key, F.struct(*struct_fields).alias("theirs")),
    ]
    latest_versions = (F.max(side).alias(side) for side in ("ours", "theirs"))
    column_diffs = (
        F.when(~F.equal_null(f"ours.{name}", f"theirs.{name}"), name)
        for name in columns
    )
    changed_columns = F.when(
        F.isnotnull("ours") & F.isnotnull("theirs"), F.concat_ws(",", *column_diffs)
    )
    diff_type = (
        F.when(F.isnull("ours"), "missing")
        .when(F.isnull("theirs") & ~F.col("ours.is_archived"), "stale")
        .when(F.col("changed_columns") != "", "changed")
    )
    return (
        union_all(sides)
        .groupBy(feed.key)
        .agg(*latest_versions)
        .transform(with_full_keys, feed)
        .withColumn("changed_columns", changed_columns)
        .select(
            F.col(feed.key).alias("row_key"),
            F.coalesce(f"theirs.{feed.id_field}", f"ours.{feed.id_field}").alias(
                "natural_id"
            ),
            diff_type.alias("difference"),
            "changed_columns",
        )
        .filter(F.isnotnull("difference"))
    )
