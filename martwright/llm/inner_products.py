"""Exact top-k maximum inner product search, with pruning by norm and by partial inner product.

Vectors are scanned in descending norm order, so a query terminates as soon as no remaining vector
can beat its k-th best score. In the SVD basis the leading dimensions account for most of an inner
product, and the Cauchy-Schwarz inequality bounds the rest; the full product is computed only for
pairs that pass this bound (Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval in
Recommender Systems", 2017).

To prune across tasks, every query is first scored against the highest-norm vectors. This gives a
lower bound on its k-th best score, which determines the norm bands it still has to probe.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from martwright.llm.arrays import as_lists, as_structs, lengths_to_offsets
from martwright.llm.vectors import (
    TopKCandidates,
    SearchInput,
    as_matrix,
    compute_for_pairs,
    rank_top_k,
    scan_cells,
)
from martwright.sources.scratch import materialize

_BANDS_PER_DOUBLING = 4
_ROWS_PER_STEP = 256
# Bounds are widened by this fraction of the product of the norms, well above any rounding error.
_TOLERANCE = 1e-9
_MAX_SCORE = 2**63 - 1


@dataclass(frozen=True)
class NormSortedScan:
    """A top-k scan over vectors in descending norm order.

    ``basis`` is orthonormal, and partial inner products use its first ``leading`` columns.
    """

    k: int
    basis: np.ndarray
    leading: int

    @classmethod
    def fit(cls, sample: np.ndarray, k: int, energy: float) -> "NormSortedScan":
        """Find the sample's right singular vectors and how many capture the ``energy`` fraction."""
        scaled = sample / (np.abs(sample).max(initial=0) or 1)
        basis, energies, _ = np.linalg.svd(scaled.T @ scaled)
        return cls(
            k,
            basis,
            1 + int(np.searchsorted(energies.cumsum(), energy * energies.sum())),
        )

    def __call__(self, members: pa.Table, probes: pa.Table) -> TopKCandidates:
        members = members.sort_by([("length", "descending"), ("vec_id", "ascending")])
        vectors, queries = (
            as_matrix(table["embedding"], len(self.basis))
            for table in (members, probes)
        )
        ids = members["vec_id"].to_numpy()
        query_ids = probes["query_id"].to_numpy()
        norms = members["length"].to_numpy()
        query_norms = np.linalg.norm(queries, axis=1)
        reduced_vectors = self.outlines(vectors)
        reduced_queries = self.outlines(queries)
        top_k = TopKCandidates(self.k, -probes["sure_of"].to_numpy(), vectors.dtype)
        for start in range(0, len(ids), _ROWS_PER_STEP):
            active = np.flatnonzero(
                _may_reach_score(query_norms * norms[start], -top_k.bounds)
            )
            if not len(active):
                break
            upper_bounds = (
                reduced_queries[active]
                @ reduced_vectors[start : start + _ROWS_PER_STEP].T
            )
            query_rows, vector_rows = np.nonzero(
                upper_bounds >= -top_k.bounds[active, None]
            )
            pairs = np.stack([active[query_rows], start + vector_rows])
            pairs = pairs[:, query_ids[pairs[0]] != ids[pairs[1]]]
            top_k.offer(
                pairs[0],
                ids[pairs[1]],
                -compute_for_pairs(_saturating_inner_product, queries, vectors, pairs),
            )
        return top_k

    def outlines(self, vectors: np.ndarray) -> np.ndarray:
        """Return reduced vectors whose inner products are upper bounds on the true ones.

        Each holds the leading dimensions, the norm of the remainder and a rounding margin.
        """
        rotated = vectors @ self.basis
        residual_norms = np.linalg.norm(rotated[:, self.leading :], axis=1)
        margin = _TOLERANCE**0.5 * np.linalg.norm(rotated, axis=1)
        return np.column_stack([rotated[:, : self.leading], residual_norms, margin])


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    energy: float = 0.9,
    sample_rows: int = 8192,
    longest_rows: int = 1024,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top inner products.

    A query never matches its own id, and matches all vectors if there are fewer than ``k``. Ties
    go to the smaller id. See :class:`SearchInput` for which rows are included. If both inputs hold
    integers, scores are exact longs that saturate on overflow; otherwise they are doubles.

    The basis is fitted on at most ``sample_rows`` vectors, and the initial bounds come from the
    ``longest_rows`` highest-norm vectors. Both affect only pruning, never the result.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (vectors, queries)
    )
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    inputs = SearchInput.of(vectors, queries, "long" if is_integral else "double")
    dimension = inputs.dimension
    scan = NormSortedScan.fit(inputs.sample(sample_rows), k, energy)

    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x**2))
    band = F.floor(F.nvl(F.log2("length"), F.lit(-np.inf)) * _BANDS_PER_DOUBLING)
    members = materialize(
        inputs.vectors.withColumn("length", norm).withColumn("cell", band)
    )
    bands = members.groupBy("cell").agg(
        F.max("length").alias("reach"), F.count("*").alias("size")
    )
    bands = bands.toArrow().sort_by([("cell", "descending")])
    cells, max_norms, sizes = (column.to_numpy() for column in bands.columns)
    top_cells = cells[sizes.cumsum() - sizes < longest_rows].tolist()
    top_bands = members.filter(F.col("cell").isin(top_cells))
    seed_vectors = (
        top_bands.orderBy(F.desc("length"), "vec_id").limit(longest_rows).toArrow()
    )

    @F.arrow_udf("struct<sure_of:double, cells:array<long>>")
    def plan_probes(ids: pa.Array, embeddings: pa.Array) -> pa.Array:
        query_batch = {
            "query_id": ids,
            "embedding": embeddings,
            "sure_of": np.full(len(ids), -np.inf),
        }
        lower_bounds = -scan(seed_vectors, pa.table(query_batch)).bounds
        query_norms = np.linalg.norm(as_matrix(embeddings, dimension), axis=1)
        probe_mask = _may_reach_score(
            np.outer(query_norms, max_norms), lower_bounds[:, None]
        )
        probed_cells = as_lists(
            cells[np.nonzero(probe_mask)[1]], lengths_to_offsets(probe_mask.sum(axis=1))
        )
        return as_structs(sure_of=lower_bounds, cells=probed_cells)

    planned = materialize(
        inputs.queries.withColumn("plan", plan_probes("query_id", "embedding"))
    )
    probes = planned.select(
        "*", "plan.sure_of", F.explode("plan.cells").alias("cell")
    ).drop("plan")
    top_k = rank_top_k(scan_cells(members, probes, scan, tile_rows), k)
    return top_k.select("query_id", "rank", "vec_id", (-F.col("cost")).alias("score"))


def _may_reach_score(norm_products: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return norm_products * (1 + _TOLERANCE) >= scores


def _saturating_inner_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = (left * right).sum(axis=1)
    if products.dtype.kind == "f":
        return products
    # Integer sums wrap, but are correct if the true sum fits. A float estimate detects overflow.
    estimates = (left.astype(np.float64) * right).sum(axis=1)
    saturated = np.where(estimates > 0, _MAX_SCORE, -_MAX_SCORE)
    in_range = np.abs(estimates - products) < 2.0**63
    return np.where(in_range, np.maximum(products, -_MAX_SCORE), saturated)
