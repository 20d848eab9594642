"""Slowly changing dimension (SCD Type 2) history for values that a merge overwrites.

A history table stores every observation and flags those that start a version, so a late-arriving
observation can still be inserted between two existing ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join, union_all
from martwright.operators.merge import apply_changes, latest_per_key, semi_join
from martwright.sources.scratch import materialized
from martwright.sources.tables import Table

# Initial-load rows have no sequence number, so they rank below any delivered row that has one.
_MISSING_SEQUENCE_NUMBER = -(2**63)


def append_history(
    history: Table, df: DataFrame, key: str, tracked_columns: Sequence[str]
) -> None:
    """Record the rows of ``df`` as observations at their ``load_ts``, ignoring any already stored.

    For rows with the same key and timestamp, the highest ``record_id`` is kept. Versions are
    recomputed only for keys with a new observation.
    """
    record_id = (
        F.col("record_id")
        if "record_id" in df.columns
        else F.lit(_MISSING_SEQUENCE_NUMBER)
    )
    observations = df.select(
        key, "load_ts", record_id.alias("record_id"), *tracked_columns
    )
    if not history.exists():
        history.replace(_mark_versions(observations, key, tracked_columns))
        return
    stored = history.read()
    join_keys = [key, "load_ts", "record_id"]
    latest = latest_per_key(observations, [key, "load_ts"], "record_id")
    existing_keys = semi_join(stored.select(*join_keys), latest, join_keys)
    with materialized(
        lookup_join(latest, existing_keys, join_keys, "left_anti")
    ) as new_rows:
        if new_rows.isEmpty():
            return
        existing_rows = semi_join(stored.select(*observations.columns), new_rows, key)
        versions = _mark_versions(
            union_all([existing_rows, new_rows]), key, tracked_columns
        )
        history.replace(apply_changes(stored, versions, key, changed_keys=new_rows))


def read_versions(
    history: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return one row per version, valid from ``effective_from`` to ``effective_to`` (exclusive)."""
    return history.filter("starts_version").select(
        key,
        F.col("load_ts").alias("effective_from"),
        "effective_to",
        *tracked_columns,
        F.isnull("effective_to").alias("is_current"),
    )


def join_as_of(
    df: DataFrame, versions: DataFrame, key: str, as_of: Column
) -> DataFrame:
    """Join each row to the version of its key in effect at ``as_of`` (a point-in-time join).

    ``versions`` holds the key, ``effective_from`` and the value columns. A key's first version
    also applies to all earlier timestamps. Each key's versions (at most one per delivery) are
    collected into an array before the join to avoid fan-out.
    """
    value_columns = [
        name for name in versions.columns if name not in (key, "effective_from")
    ]
    sorted_versions = F.sort_array(
        F.collect_list(F.struct("effective_from", *value_columns))
    )
    timelines = versions.groupBy(key).agg(sorted_versions.alias("_timeline"))
    started_count = F.size(
        F.filter("_timeline", lambda version: version["effective_from"] <= as_of)
    )
    effective_version = F.get("_timeline", F.greatest(started_count - 1, F.lit(0)))
    matched = lookup_join(df, timelines, key).withColumn("_version", effective_version)
    return matched.select(*df.columns, *(f"_version.{name}" for name in value_columns))


def _mark_versions(
    observations: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    # Deduplicate to at most one row per key and delivery, which bounds the window partitions below.
    observations = latest_per_key(
        observations, [key, "load_ts"], ["record_id", *tracked_columns]
    )
    key_window = Window.partitionBy(key).orderBy("load_ts")
    later_rows_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("load_ts"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    values = F.struct(*tracked_columns)
    next_start = F.min(F.when(F.col("starts_version"), F.col("load_ts"))).over(
        later_rows_window
    )
    return observations.withColumn(
        "starts_version", ~values.eqNullSafe(F.lag(values).over(key_window))
    ).withColumn("effective_to", next_start)
