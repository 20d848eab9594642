"""Shared utilities for vector search over DataFrames of ``vec_id`` and an ``embedding`` array.

A search assigns each vector to one cell, and each query probes a set of cells. Neither side is
broadcast: they are cogrouped into tiles of bounded size, which spreads a skewed cell across tasks.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_VALUES_PER_STEP = 2**16


def is_finite(vector: Column) -> Column:
    """Check that all components are finite. As a filter, also rejects null vectors and elements."""
    return F.forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))


@dataclass(frozen=True)
class SearchInput:
    """Validated search input: ``size`` vectors of length ``dimension``, and the queries.

    A row is dropped if its id is null, or if its vector is null, empty, has a null or non-finite
    component, or differs from the most common length. Duplicate vectors remain separate
    candidates. Queries are deduplicated by id, keeping the lexicographically smallest vector.
    """

    vectors: DataFrame
    queries: DataFrame
    size: int
    dimension: int

    @classmethod
    def of(
        cls, vectors: DataFrame, queries: DataFrame, element_type: str
    ) -> "SearchInput":
        embedding = F.col("embedding").cast(f"array<{element_type}>")
        length = F.size("embedding")
        vectors, queries = (
            df.select(F.col("vec_id").cast("long"), embedding).filter(
                F.col("vec_id").isNotNull()
                & is_finite(F.col("embedding"))
                & (length > 0)
            )
            for df in (vectors, queries)
        )
        length_counts = vectors.groupBy(length.alias("length")).count()
        dimension, size = length_counts.orderBy(F.desc("count"), "length").first() or (
            1,
            0,
        )
        queries = queries.filter(length == dimension).groupBy(
            F.col("vec_id").alias("query_id")
        )
        queries = queries.agg(F.min("embedding").alias("embedding"))
        return cls(vectors.filter(length == dimension), queries, size, dimension)

    def sample(self, max_rows: int) -> np.ndarray:
        """Return a deterministic sample of up to ``max_rows`` vectors, ordered by hash."""
        hashed = self.vectors.withColumn("draw", F.xxhash64("vec_id", "embedding"))
        hashed = hashed.filter(F.pmod("draw", F.lit(max(self.size, 1))) < max_rows)
        sampled = hashed.orderBy("draw").limit(max_rows).toArrow()
        return as_matrix(sampled["embedding"], self.dimension)


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    return embeddings.flatten().to_numpy().reshape(-1, dimension)


def compute_for_pairs(
    metric: Callable[[np.ndarray, np.ndarray], np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    pairs: np.ndarray,
) -> np.ndarray:
    """Apply ``metric`` to the rows ``left[pairs[0]]`` and ``right[pairs[1]]`` in chunks."""
    num_chunks = 1 + pairs.shape[1] * left.shape[1] // _VALUES_PER_STEP
    chunks = np.array_split(pairs, num_chunks, axis=1)
    return np.concatenate([metric(left[i], right[j]) for i, j in chunks])


class TopKCandidates:
    """Tracks the ``k`` lowest-cost candidates for each query, breaking ties by smallest id.

    ``bounds`` holds each query's cost threshold, above which candidates are pruned.
    """

    def __init__(self, k: int, bounds: np.ndarray, cost_type: np.dtype) -> None:
        self.k, self.bounds = k, bounds.astype(np.float64)
        self._held = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, cost_type),
        )

    def offer(self, queries: np.ndarray, ids: np.ndarray, costs: np.ndarray) -> None:
        within_bounds = costs <= self.bounds[queries]
        queries, ids, costs = (
            np.concatenate([existing, incoming[within_bounds]])
            for existing, incoming in zip(
                self._held, (queries, ids, costs), strict=True
            )
        )
        order = np.lexsort((ids, costs, queries))
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        top_k = order[ranks < self.k]
        kth = order[ranks == self.k - 1]
        self._held = queries[top_k], ids[top_k], costs[top_k]
        self.bounds[queries[kth]] = costs[kth]

    def as_table(self, query_ids: np.ndarray) -> pa.Table:
        queries, ids, costs = self._held
        return pa.table({"query_id": query_ids[queries], "vec_id": ids, "cost": costs})


def scan_cells(
    members: DataFrame,
    probes: DataFrame,
    scan: Callable[[pa.Table, pa.Table], TopKCandidates],
    tile_rows: int,
) -> DataFrame:
    """Return the ``query_id``, ``vec_id`` and ``cost`` of the top-k candidates in each tile.

    Both DataFrames must have a ``cell`` column of bounded cardinality. A cell's members are
    hash-partitioned into slices and its probes into batches of about ``tile_rows`` rows, and
    ``scan`` is called for each (slice, batch) pair. Cells without probes are not shuffled.
    """

    def count_buckets(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).alias(name))

    grid = F.broadcast(
        count_buckets(members, "slice").join(count_buckets(probes, "batch"), "cell")
    )

    def assign_tiles(df: DataFrame, id_col: str, salt: str, replica: str) -> DataFrame:
        salted = df.join(grid, "cell").withColumn(
            salt, F.pmod(F.xxhash64(id_col), F.col(salt))
        )
        return salted.withColumn(
            replica, F.explode(F.sequence(F.lit(0), F.col(replica) - 1))
        )

    def scan_tile(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        return scan(vectors, queries).as_table(queries["query_id"].to_numpy())

    tile_key = ["cell", "slice", "batch"]
    cost_type = members.schema["embedding"].dataType.elementType.simpleString()
    return (
        assign_tiles(members, "vec_id", salt="slice", replica="batch")
        .groupBy(*tile_key)
        .cogroup(
            assign_tiles(probes, "query_id", salt="batch", replica="slice").groupBy(
                *tile_key
            )
        )
        .applyInArrow(scan_tile, f"query_id long, vec_id long, cost {cost_type}")
    )


def rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``cost`` of each query's ``k`` lowest costs."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("cost", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "cost").filter(
        f"rank <= {k}"
    )
