"""Approximate Euclidean nearest neighbours using an inverted file (IVF) index and adaptive scans.

Each vector is assigned to the list of its nearest k-means centroid, and a query probes its nearest
lists. Within a list, vectors are randomly rotated and split into column blocks. After a random
rotation the distance over the first columns estimates the full distance, so a hypothesis test
after each block prunes candidates that are very likely farther than the query's k-th best (Gao and
Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient Distance
Comparison Operations", 2023). The remaining candidates are scored exactly on the original vectors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import as_lists, lengths_to_offsets
from martwright.llm.vectors import (
    TopKCandidates,
    SearchInput,
    as_matrix,
    compute_for_pairs,
    rank_top_k,
    scan_cells,
)
from martwright.sources.scratch import materialize

_SAMPLE_ROWS_PER_LIST = 32
_KMEANS_STEPS = 10
_TRIAL_QUERIES = 256
_ROWS_PER_STEP = 256
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class InvertedLists:
    """The centroids of an IVF index and the number of lists to probe per query."""

    centres: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_vectors: int, k: int, recall: float
    ) -> "InvertedLists":
        """Train about ``sqrt(num_vectors)`` centroids on half the sample and tune the probe count.

        A brute-force search on the other half finds how many lists are needed to reach ``recall``.
        Neighbours are closer in the full dataset, so this estimate is conservative.
        """
        training, holdout = sample[::2], sample[1::2]
        num_lists = min(math.isqrt(num_vectors), len(training) // _SAMPLE_ROWS_PER_LIST)
        if num_lists < 2:
            return cls(np.zeros((1, sample.shape[1])), probes=1)
        centroids = np.unique(training[:num_lists], axis=0)
        for _ in range(_KMEANS_STEPS):
            cells = _find_nearest_indices(training, centroids, 1)[:, 0]
            centroids = np.stack(
                [training[cells == cell].mean(axis=0) for cell in np.unique(cells)]
            )
        queries, vectors = np.split(holdout, [min(_TRIAL_QUERIES, len(holdout) // 2)])
        cells = _find_nearest_indices(vectors, centroids, 1)[:, 0][
            _find_nearest_indices(queries, vectors, k)
        ]
        cell_ranks = _find_nearest_indices(queries, centroids, len(centroids)).argsort(
            axis=1
        )
        cutoff_rank = np.quantile(
            np.take_along_axis(cell_ranks, cells, axis=1), recall, method="higher"
        )
        return cls(centroids, int(cutoff_rank) + 1)

    def homes(self, embeddings: pa.Array) -> pa.Array:
        vectors = as_matrix(embeddings, self.centres.shape[1])
        return pa.array(_find_nearest_indices(vectors, self.centres, 1)[:, 0])

    def routes(self, embeddings: pa.Array, sizes: np.ndarray, k: int) -> pa.Array:
        """Return each query's lists to probe, nearest first, adding more if they are too small."""
        queries = as_matrix(embeddings, self.centres.shape[1])
        order = _find_nearest_indices(queries, self.centres, len(self.centres))
        preceding_rows = np.cumsum(sizes[order], axis=1) - sizes[order]
        probe_mask = (np.arange(len(self.centres)) < self.probes) | (
            preceding_rows <= k
        )
        return as_lists(order[probe_mask], lengths_to_offsets(probe_mask.sum(axis=1)))


@dataclass(frozen=True)
class AdaptiveScan:
    """Scans one list for a batch of queries. A higher ``caution`` prunes less aggressively."""

    k: int
    rotation: np.ndarray
    block_columns: int
    caution: float

    def __call__(self, members: pa.Table, probes: pa.Table) -> TopKCandidates:
        members, dimension = members.sort_by("vec_id"), len(self.rotation)
        vectors, queries = (
            as_matrix(table["embedding"], dimension) for table in (members, probes)
        )
        ids = members["vec_id"].to_numpy()
        query_ids = probes["query_id"].to_numpy()
        blocks = self.column_blocks(vectors)
        query_blocks = self.column_blocks(queries)
        margin = _TOLERANCE * (queries**2).sum(axis=1)
        top_k = TopKCandidates(self.k, probes["radius"].to_numpy(), vectors.dtype)
        for start in range(0, len(ids), _ROWS_PER_STEP):
            rows = slice(start, start + _ROWS_PER_STEP)
            limits = top_k.bounds**2 * (1 + _TOLERANCE) + margin
            pairs = self.survivors(
                query_blocks, [block[rows] for block in blocks], limits
            )
            pairs = pairs[:, query_ids[pairs[0]] != ids[rows][pairs[1]]]
            distances = np.sqrt(
                compute_for_pairs(
                    _rowwise_squared_distances, queries, vectors[rows], pairs
                )
            )
            top_k.offer(pairs[0], ids[rows][pairs[1]], distances)
        return top_k

    def column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        starts = range(0, len(self.rotation), self.block_columns)
        return [
            vectors @ self.rotation[:, start : start + self.block_columns]
            for start in starts
        ]

    def survivors(
        self,
        query_blocks: list[np.ndarray],
        blocks: list[np.ndarray],
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return (query, vector) pairs whose squared distance may be within the query's limit."""
        num_columns = blocks[0].shape[1]
        partial_distances = _pairwise_squared_distances(query_blocks[0], blocks[0])
        within_limit = partial_distances <= limits[:, None] * self._plausible_share(
            num_columns
        )
        pairs = np.argwhere(within_limit).T
        partial_distances = partial_distances[within_limit]
        for query_block, block in zip(query_blocks[1:], blocks[1:], strict=True):
            num_columns += block.shape[1]
            partial_distances += compute_for_pairs(
                _rowwise_squared_distances, query_block, block, pairs
            )
            within_limit = partial_distances <= limits[
                pairs[0]
            ] * self._plausible_share(num_columns)
            pairs = pairs[:, within_limit]
            partial_distances = partial_distances[within_limit]
        return pairs

    def _plausible_share(self, num_columns: int) -> float:
        """Return the largest likely fraction of a squared distance in ``num_columns`` columns."""
        return min(
            1.0,
            num_columns
            / len(self.rotation)
            * (1 + self.caution / num_columns**0.5) ** 2,
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    sample_rows: int = 32_768,
    block_columns: int = 16,
    caution: float = 2.1,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and distance ``score`` of approximate neighbours.

    A query never matches its own id, and matches all vectors if there are fewer than ``k``. Ties
    go to the smaller id. See :class:`SearchInput` for which rows are included. The index is trained
    and tuned for ``recall`` on at most ``sample_rows`` vectors; then every vector is indexed.
    """
    inputs = SearchInput.of(vectors, queries, "double")
    index = InvertedLists.fit(inputs.sample(sample_rows), inputs.size, k, recall)
    cell_udf = F.arrow_udf(lambda embeddings: index.homes(embeddings), "long")
    members = materialize(inputs.vectors.withColumn("cell", cell_udf("embedding")))
    sizes = np.zeros(len(index.centres), np.int64)
    for cell, size in members.groupBy("cell").count().collect():
        sizes[cell] = size
    route_udf = F.arrow_udf(
        lambda embeddings: index.routes(embeddings, sizes, k), "array<long>"
    )
    routed_queries = materialize(
        inputs.queries.withColumn("route", route_udf("embedding"))
    )

    gaussian = np.random.default_rng(0).normal(
        size=(inputs.dimension, inputs.dimension)
    )
    scan = AdaptiveScan(k, np.linalg.qr(gaussian).Q, block_columns, caution)

    def probe_cells(query_df: DataFrame, cells_expr: str) -> DataFrame:
        probes = query_df.withColumn("cell", F.explode(F.expr(cells_expr))).drop(
            "route"
        )
        return scan_cells(members, probes, scan, tile_rows)

    # Probe each query's nearest list first to get an initial search radius for its other lists.
    unbounded_queries = routed_queries.withColumn("radius", F.lit(math.inf))
    initial_top_k = materialize(
        rank_top_k(probe_cells(unbounded_queries, "slice(route, 1, 1)"), k)
    )
    radii = initial_top_k.filter(F.col("rank") == k).select(
        "query_id", F.col("cost").alias("radius")
    )
    bounded_queries = routed_queries.join(radii, "query_id", "left").fillna(
        math.inf, "radius"
    )
    candidates = initial_top_k.drop("rank").unionByName(
        probe_cells(bounded_queries, "slice(route, 2, size(route))")
    )
    return rank_top_k(candidates, k).withColumnRenamed("cost", "score")


def _rowwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left - right) ** 2).sum(axis=1)


def _pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def _find_nearest_indices(
    points: np.ndarray, targets: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each point's ``count`` nearest targets, nearest first."""
    indices = []
    for chunk in np.array_split(points, 1 + len(points) * len(targets) // 2**19):
        distances = _pairwise_squared_distances(chunk, targets)
        order = (
            distances.argmin(axis=1, keepdims=True)
            if count == 1
            else distances.argsort(axis=1)
        )
        indices.append(order[:, :count].copy())
    return np.concatenate(indices)
