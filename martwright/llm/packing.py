"""Best-fit bin packing of documents into training sequences with mixed sources.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). No sequence contains two chunks from the same source or duplicate cluster.

Chunks are hash-partitioned into batches, which spreads a dominant source or cluster evenly, and
each batch is packed independently, largest chunk first. That order can leave the small chunks of a
dominant source or cluster alone in their sequences, so each batch is also packed with that group
first, and the result with fewer sequences is kept. Either way, each chunk in that group needs a
separate sequence.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.sources.scratch import materialize

_BINS_PER_BATCH = 2**32


class _Bin(NamedTuple):
    """A bin, ordered by free space, with bitmasks of the sources and clusters it contains."""

    free: int
    number: int
    sources: int
    clusters: int


def pack_documents(
    docs: DataFrame,
    capacity: int,
    size: Column,
    source: Column,
    cluster: Column,
    batch_pieces: int = 4096,
) -> DataFrame:
    """Return one row per document chunk, with its assigned bin.

    A chunk covers units ``start`` to ``start + size`` of ``doc_id``, and is placed at ``position``
    in bin ``bin_id``. Rows also include ``source`` and ``cluster``. Units are those of ``size``.

    A null source or cluster never conflicts. A document with a null or non-positive size becomes
    one empty chunk. Every row is packed, including duplicates and rows with a null id. Ties between
    equal-sized chunks go to the smaller id, and ties between equally full bins to the older bin.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    doc_sizes = docs.select(
        "doc_id",
        F.greatest(size.cast("long"), F.lit(0)).alias("total"),
        source.alias("source"),
        cluster.alias("cluster"),
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(capacity)
    )
    chunk_size = F.least(F.col("total") - F.col("start"), F.lit(capacity)).alias("size")
    exploded = doc_sizes.withColumn("start", F.explode_outer(starts))
    chunks = materialize(
        exploded.select("doc_id", "start", chunk_size, "source", "cluster")
    )
    num_batches = max(1, -(-chunks.count() // batch_pieces))

    def pack_batch(key: tuple[pa.Scalar, ...], batch: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in ("doc_id", "start", "draw")]
        batch = batch.sort_by([("size", "descending"), *tie_breakers]).drop_columns(
            ["draw", "batch"]
        )
        is_dominant = max(
            _is_most_frequent(batch["source"]),
            _is_most_frequent(batch["cluster"]),
            key=np.sum,
        )
        orderings = (batch, batch.take(np.argsort(~is_dominant, kind="stable")))
        packings = (
            _pack_batch(ordering, capacity, key[0].as_py() * _BINS_PER_BATCH)
            for ordering in orderings
        )
        return min(packings, key=lambda packing: np.max(packing["bin_id"]))

    output_schema = chunks.withColumns(
        {name: F.col("size") for name in ("bin_id", "position")}
    ).schema
    return (
        chunks.withColumn("draw", F.xxhash64("*"))
        .withColumn("batch", F.pmod("draw", F.lit(num_batches)))
        .groupBy("batch")
        .applyInArrow(pack_batch, output_schema)
        .select("doc_id", "start", "size", "bin_id", "position", "source", "cluster")
    )


def pack_best_fit(
    capacity: int, sizes: Sequence[int], sources: Sequence[int], clusters: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield each item's bin number and position. Sources and clusters are single-bit masks."""
    bins: list[_Bin] = []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        for i in range(bisect_left(bins, (size,)), len(bins)):
            if not (bins[i].sources & source or bins[i].clusters & cluster):
                target = bins.pop(i)
                break
        else:
            target = _Bin(capacity, len(bins), 0, 0)
        updated = _Bin(
            target.free - size,
            target.number,
            target.sources | source,
            target.clusters | cluster,
        )
        insort(bins, updated)
        yield target.number, capacity - target.free


def _pack_batch(chunks: pa.Table, capacity: int, first_bin_id: int) -> pa.Table:
    bitmasks = _to_bitmasks(chunks["source"]), _to_bitmasks(chunks["cluster"])
    bin_numbers, positions = np.array(
        list(pack_best_fit(capacity, chunks["size"].to_pylist(), *bitmasks))
    ).T
    chunks = chunks.append_column("bin_id", [first_bin_id + bin_numbers])
    return chunks.append_column("position", [positions])


def _dictionary_encode(values: pa.ChunkedArray) -> np.ndarray:
    """Encode a batch's distinct values as integers starting at 1, with 0 for null."""
    return (
        values.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )


def _to_bitmasks(values: pa.ChunkedArray) -> list[int]:
    return [1 << code if code else 0 for code in _dictionary_encode(values).tolist()]


def _is_most_frequent(values: pa.ChunkedArray) -> np.ndarray:
    codes = _dictionary_encode(values)
    return (codes > 0) & (codes == np.bincount(codes, codes > 0).argmax())
