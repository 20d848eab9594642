"""Split a corpus into contiguous shards of similar byte size, using only built-in functions.

Documents are ordered by id and bucketed into key ranges. A running sum of the range totals gives
each range's byte offset, and a running sum within each range gives each document's offset. The
total bytes are divided evenly among the shards, and a document is assigned to the shard that
contains its midpoint. This avoids a global sort and shuffles the documents only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from martwright.llm.corpus import pack_row, unpack_row_with_results
from martwright.sources.scratch import materialize

_RANGES_PER_PARTITION = 16


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add ``size``, ``shard`` (zero-based) and ``slot`` (zero-based row number within the shard).

    The size is the text's UTF-8 length plus one separator byte; null text counts as empty. A shard
    deviates from its target size by at most the size of the largest document, and may be empty if
    that document is very large or there are few documents. Null ids sort first, and ties on id are
    broken by text hash. Duplicate rows each get their own slot. Existing columns with these three
    names are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = docs.select(
        pack_row(),
        F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias("key"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
    )
    sizes = materialize(rows.drop("row"))
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 1
    range_index = _key_range_index(sizes, total_bytes)
    sizes, rows = (df.withColumn("range", range_index) for df in (sizes, rows))
    range_offsets = materialize(_compute_range_offsets(sizes))

    def add_rank_and_shard(df: DataFrame) -> DataFrame:
        window = Window.partitionBy("range").orderBy("key", "size")
        running_bytes = F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        doubled_midpoint = 2 * (F.col("bytes_before") + running_bytes) - F.col("size")
        return (
            df.join(F.broadcast(range_offsets), "range", "left")
            .withColumns(
                {
                    "rank": F.col("rows_before") + F.row_number().over(window),
                    "scaled_middle": doubled_midpoint.cast("decimal(20,0)")
                    * num_shards,
                }
            )
            .withColumn(
                "shard", F.expr(f"CAST(scaled_middle DIV {2 * total_bytes} AS INT)")
            )
        )

    first_ranks = (
        add_rank_and_shard(sizes)
        .groupBy("shard")
        .agg(F.min("rank").alias("first_rank"))
    )
    sharded = add_rank_and_shard(rows).join(F.broadcast(first_ranks), "shard", "left")
    sharded = sharded.withColumn("slot", F.col("rank") - F.col("first_rank"))
    return unpack_row_with_results(sharded, "size", "shard", "slot")


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write the result of :func:`assign_shards` as a new Parquet dataset partitioned by shard."""
    sorted_docs = assign_shards(docs, num_shards).sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path)


def _key_range_index(sizes: DataFrame, total_bytes: int) -> Column:
    """Return each key's range index by binary search over a size-weighted sample of keys.

    The sampled bounds only affect load balancing. They are fixed before the shuffle, so a retried
    task assigns every row to the same range.
    """
    num_partitions = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_ranges = _RANGES_PER_PARTITION * num_partitions
    is_sampled = (
        F.pmod(F.xxhash64("key"), F.lit(total_bytes)) < F.col("size") * target_ranges
    )
    sampled_keys = (
        sizes.filter(is_sampled).select("key").distinct().limit(2 * target_ranges)
    )
    bounds_json = sampled_keys.agg(
        F.to_json(F.sort_array(F.collect_list("key")))
    ).first()[0]
    bounds = F.from_json(F.lit(bounds_json), ArrayType(sizes.schema["key"].dataType))

    def advance_search(index: Column, step: Column) -> Column:
        can_advance = F.get(bounds, index + step - 1) <= F.col("key")
        return F.when(can_advance, index + step).otherwise(index)

    steps = [2**power for power in reversed(range((2 * target_ranges).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance_search)


def _compute_range_offsets(sizes: DataFrame) -> DataFrame:
    """Compute each range's byte and row offsets. There are at most 32 ranges per partition."""
    totals = sizes.groupBy("range").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    cumulative_window = Window.orderBy("range")
    return totals.select(
        "range",
        (F.sum("bytes").over(cumulative_window) - F.col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(cumulative_window) - F.col("rows")).alias("rows_before"),
    )
