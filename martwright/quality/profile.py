"""Profile raw tables to inform cleaning rules and check thresholds."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.arithmetic import zero_if_null
from martwright.functions.parsing import parse
from martwright.operators.joins import union_all
from martwright.sources.feeds import Feed
from martwright.sources.literal import literal_frame

# Each task holds its distinct values in memory, so the partition count scales with the value count.
_VALUES_PER_TASK = 2_000_000


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, blank and exact distinct counts, max length and mode for each string column.

    All metrics come from a single row count by column and value. An empty table still returns
    one row per column.
    """
    counts = _value_counts(df, list(columns))
    zero_counts = literal_frame(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, rows bigint",
    )
    row_count = F.col("rows")
    most_frequent = F.min(
        F.when(F.isnotnull("value"), F.struct((-row_count).alias("rarity"), "value"))
    )
    return (
        union_all([counts, zero_counts])
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(F.when(F.isnull("value"), row_count)).alias("null_rows"),
            zero_if_null(F.sum(F.when(F.trim("value") == "", row_count))).alias(
                "blank_rows"
            ),
            F.count("value").alias("distinct_values"),
            F.max(F.length("value")).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            zero_if_null(-most_frequent["rarity"]).alias("top_rows"),
        )
    )


def unreadable_values(feed: Feed, raw: DataFrame) -> DataFrame:
    """Return the unparseable values that cleaning silently converts to null, with row counts."""
    unparseable = [
        F.when(F.isnull(parse(name, data_type)), F.col(name)).alias(name)
        for name, data_type in feed.typed_fields.items()
    ]
    return (
        raw.select(*unparseable)
        .unpivot([], list(feed.typed_fields), "column_name", "raw_value")
        .filter(F.isnotnull("raw_value"))
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("affected_rows"))
    )


def _value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count ``rows`` by ``column_name`` and ``value`` using bounded memory.

    Values are pre-aggregated within each Arrow batch, which collapses frequent values. Spark's own
    partial aggregate would hold every distinct value of an entire input split at once.
    """

    def count_values_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, column in zip(columns, batch.columns, strict=True):
                values, counts = column.value_counts().flatten()
                names = pa.repeat(name, len(counts))
                yield pa.record_batch(
                    {"column_name": names, "value": values, "rows": counts}
                )

    _, value_type = df.unpivot([], columns, "column_name", "value").dtypes[1]
    min_partitions = df.count() * len(columns) // _VALUES_PER_TASK + 1
    num_partitions = max(
        min_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.select(*(F.col(name).cast(value_type) for name in columns))
        .mapInArrow(
            count_values_per_batch,
            f"column_name string, value {value_type}, rows bigint",
        )
        .repartition(num_partitions, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.sum("rows").alias("rows"))
    )
