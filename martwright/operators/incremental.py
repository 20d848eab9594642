"""Incremental table loads that rewrite as little data as possible.

Batch and streaming jobs both write through :func:`merge_into` and store each merged row's sequence
numbers, which break timestamp ties. Either can therefore resume where the other left off.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import Names, as_names
from martwright.operators.merge import (
    apply_changes,
    conform_to_target,
    high_water_mark,
    filter_newer_versions,
    deduplicate_updates,
    filter_by_running_watermark,
    semi_join,
)
from martwright.sources.scratch import materialized
from martwright.sources.tables import Table

Transform = Callable[[DataFrame], DataFrame]

# Hidden column holding a merged row's sequence numbers. Null for rows from the initial load.
_SEQUENCE = "_sequence"


def incremental_load(
    source: DataFrame,
    table: Table,
    transform: Transform,
    key: Names,
    mark_column: str = "load_ts",
    *,
    delivery_column: str | None = None,
    sequence: Names = (),
    version_order: Names = (),
    full_refresh: bool = False,
) -> int:
    """Transform ``source`` and merge the rows newer than the table's high-water mark.

    An initial load or full refresh writes every transformed row, including duplicates. Later runs
    keep the row with the latest ``mark_column`` per key, and fail on timestamp ties if no
    tiebreaker is given. Reloading the same rows is idempotent.

    Args:
        source: Raw input rows.
        table: The target table.
        transform: Cleans ``source``. The arguments below refer to columns of its output.
        key: The merge key column or columns.
        mark_column: The timestamp column whose maximum stored value is the high-water mark.
        delivery_column: If ``source`` is a backlog of deliveries, the column that orders them.
            The high-water mark then advances after each, as if they were loaded sequentially.
        sequence: Sequence number columns. The highest values break timestamp ties.
        version_order: Tiebreaker columns for rows without sequence numbers. The highest is kept.
        full_refresh: Whether to overwrite the existing data.

    Returns:
        The number of rows newer than the high-water mark that deduplication dropped.
    """
    df = transform(source)
    if full_refresh or not table.exists():
        table.replace(df.drop(*as_names(sequence)))
        return 0
    df = _with_sequence(
        df.filter(F.col(mark_column) > _get_high_water_mark(table, mark_column)),
        sequence,
    )
    if delivery_column not in (None, mark_column):
        df = filter_by_running_watermark(df, mark_column, delivery_column)
    if not sequence and not version_order:
        df = deduplicate_updates(df, [*as_names(key), mark_column])
    order_by = dict.fromkeys([mark_column, _SEQUENCE, *as_names(version_order)])
    with materialized(
        deduplicate_updates(df, key, list(order_by), count_as="_rows")
    ) as latest:
        summary = latest.agg(
            F.sum(F.col("_rows") - 1), F.max(mark_column).cast("string")
        )
        (duplicate_count, watermark), changes = summary.first(), latest.drop("_rows")
        if watermark or set(changes.columns) - {_SEQUENCE, *table.read().columns}:
            metadata = {
                "marks": {mark_column: watermark},
                "holds_deliveries": bool(sequence) or has_merged_deliveries(table),
            }
            merge_into(table, changes, key, metadata)
    return duplicate_count or 0


def has_merged_deliveries(table: Table) -> bool:
    """Return whether deliveries have been merged into the table since it was last replaced."""
    return table.notes().get("holds_deliveries", False)


def merge_versions(
    table: Table, arrivals: DataFrame, key: Names, mark_column: str, *sequence: str
) -> None:
    """Upsert the latest full rows by timestamp and sequence, tolerating late data and replays."""
    with merging_versions(table, arrivals, key, mark_column, *sequence, needed=()):
        pass


@contextmanager
def merging_versions(
    table: Table,
    arrivals: DataFrame,
    key: Names,
    mark_column: str,
    *sequence: str,
    needed: Names,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Merge like :func:`merge_versions`, but only after the ``with`` block succeeds.

    Yields the rows to upsert and the ``needed`` columns of the rows they replace.
    The table is scanned once to find existing rows for the incoming keys.
    """
    arrivals = _with_sequence(arrivals, sequence)
    keys = as_names(key)
    order_by = [mark_column, _SEQUENCE]
    stored = table.read(with_hidden=True) if table.exists() else arrivals.limit(0)
    required_columns = {*keys, *order_by, table.layout.partition_by, *as_names(needed)}
    stored = stored.select(
        *(name for name in stored.columns if name in required_columns)
    )
    with (
        materialized(
            semi_join(stored, arrivals.select(*keys).distinct(), keys)
        ) as existing,
        materialized(
            filter_newer_versions(existing, arrivals, keys, order_by)
        ) as changes,
    ):
        replaced_rows = semi_join(existing, changes, keys)
        yield changes, replaced_rows
        if not changes.isEmpty():
            merge_into(table, changes, keys, {"holds_deliveries": True}, replaced_rows)


def merge_into(
    table: Table,
    changes: DataFrame,
    key: Names,
    metadata: dict | None = None,
    replaced_rows: DataFrame | None = None,
) -> None:
    """Upsert ``changes`` (one row per key), evolving the schema to include any new columns.

    For a partitioned table, only the old and new partitions of changed rows are rewritten.
    Finding them scans the key column unless the caller supplies ``replaced_rows``.
    ``changes`` is read several times, so it should already be materialized.
    """
    if not table.exists():
        table.replace(changes, notes=metadata)
        return
    affected_partitions = None
    if partition_by := table.layout.partition_by:
        replaced_rows = (
            semi_join(table.read(), changes, key)
            if replaced_rows is None
            else replaced_rows
        )
        affected_partitions = table.partitions_of(
            replaced_rows.select(partition_by).union(changes.select(partition_by))
        )
    stored = table.read(affected_partitions, with_hidden=True)
    # Without clustering within partitions, unchanged rows do not need repartitioning.
    regroup = (
        table.layout.group if partition_by and not table.layout.cluster_by else None
    )
    merged = apply_changes(
        stored, conform_to_target(changes, stored, key), key, regroup=regroup
    )
    table.replace(merged, affected_partitions, metadata, is_grouped=regroup is not None)


def refresh_summary(summary: Table, source: Table, summarize: Transform) -> set[str]:
    """Recompute the ``summary`` partitions whose ``source`` partitions have changed.

    Both tables must be partitioned by the same column. The summary's metadata records the source
    directories it was built from, so a refresh covers any number of merges and is idempotent.
    Returns the names of the refreshed partitions.
    """
    current = source.partitions()
    processed = summary.notes().get("reflects", {})
    stale = {
        name for name in current | processed if current.get(name) != processed.get(name)
    }
    if stale or not summary.exists():
        summary.replace(
            summarize(source.read(stale)), stale, notes={"reflects": current}
        )
    return stale


def _with_sequence(df: DataFrame, sequence: Names) -> DataFrame:
    columns = as_names(sequence)
    return df.withColumn(_SEQUENCE, F.array(*columns).cast("array<bigint>")).drop(
        *columns
    )


def _get_high_water_mark(table: Table, column: str) -> Column:
    """Read the high-water mark from metadata if the last write recorded it, else compute it."""
    stored = table.read()
    saved_watermark = table.notes().get("marks", {}).get(column)
    if saved_watermark is None:
        return high_water_mark(stored, column)
    return F.lit(saved_watermark).cast(stored.schema[column].dataType)
