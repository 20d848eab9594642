import math

import numpy as np
import pytest

from martwright.llm import queries
from martwright.llm.expected import HIGHEST_INNER_PRODUCTS_SQL
from martwright.llm.inner_products import NormSortedScan, top_inner_products
from martwright.llm.nearest_neighbours import AdaptiveScan, nearest_neighbours
from tests.support import assert_matches_sql, assert_rows, row_multiset

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (0, [1.0, 0.0]),
    (1, [4.0, 4.0]),
    (1, [4.0, 4.0]),
    (2, [4.0, -4.0]),
    (3, [0.0, 0.0]),
    (4, None),
    (5, [None, 1.0]),
    (6, [math.nan, 1.0]),
    (7, [math.inf, 1.0]),
    (8, []),
    (9, [1.0, 0.0, 0.0]),
    (None, [1.0, 0.0]),
]


@pytest.fixture(scope="module")
def search(frame):
    def run_search(operator, matrix, element_type="double", **options):
        vectors = frame(
            f"vec_id long, embedding array<{element_type}>", *enumerate(matrix.tolist())
        )
        return operator(vectors, vectors.filter("vec_id % 20 = 0"), **options)

    return run_search


def brute_force(matrix, cost_fn, sign=1, every=20):
    for query in range(0, len(matrix), every):
        costs = cost_fn(matrix, matrix[query])
        ranked_ids = [
            vec_id for vec_id in np.argsort(costs, kind="stable") if vec_id != query
        ]
        for rank, vec_id in enumerate(ranked_ids[:10], 1):
            yield query, rank, vec_id, sign * costs[vec_id]


def distances(matrix, query):
    return np.sqrt(((matrix - query) ** 2).sum(axis=1))


def recall(results, matrix, every=20):
    ground_truth = {
        (row[0], row[2]) for row in brute_force(matrix, distances, every=every)
    }
    return len(ground_truth & {(row[0], row[2]) for row in results}) / len(ground_truth)


@pytest.mark.parametrize("spread", [0, 3], ids=["uniform", "clustered"])
def test_neighbours_meet_recall_target_with_exact_distances(search, spread):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 48)) + np.tile(
        spread * rng.normal(size=(30, 48)), (100, 1)
    )
    results = sorted(row_multiset(search(nearest_neighbours, matrix)))
    assert recall(results, matrix) >= 0.9
    assert all(
        score == distances(matrix[[vec_id]], matrix[query])[0]
        for query, _, vec_id, score in results
    )
    assert results == sorted(results, key=lambda row: (row[0], row[3], row[2]))


def test_duplicate_vectors_split_across_tiles_break_ties_by_lowest_id(search):
    matrix = np.random.default_rng(1).normal(size=(900, 20))
    matrix[::3] = matrix[0]
    results = search(nearest_neighbours, matrix, tile_rows=16).filter(
        "query_id % 3 = 0"
    )
    assert_rows(
        results, [row for row in brute_force(matrix, distances) if row[0] % 3 == 0]
    )


def test_distant_candidates_are_pruned_after_first_block():
    rng = np.random.default_rng(2)
    scan = AdaptiveScan(
        10, np.linalg.qr(rng.normal(size=(256, 256))).Q, 32, caution=2.1
    )
    vectors = rng.normal(size=(1000, 256)) / 16 * np.repeat([[0.8], [2.4]], 500, axis=0)
    first_blocks = (
        scan.column_blocks(matrix)[:1] for matrix in (np.zeros((1, 256)), vectors)
    )
    _, candidate_indices = scan.survivors(*first_blocks, limits=np.ones(1))
    assert (candidate_indices < 500).sum() == 500 and (
        candidate_indices >= 500
    ).sum() < 5


def test_nearest_embeddings_query_meets_recall_target(spark, medium_dir):
    rows = (
        queries.read_table(spark, medium_dir, "embeddings").orderBy("vec_id").collect()
    )
    matrix = np.array([row.embedding for row in rows])
    assert (
        recall(
            row_multiset(queries.nearest_embeddings(spark, medium_dir)),
            matrix,
            every=100,
        )
        >= 0.9
    )


def test_inner_products_match_brute_force_with_varied_norms_ties_and_zeros(search):
    rng = np.random.default_rng(3)
    scales = rng.lognormal(2, 1, size=(1500, 1)) * np.linspace(1, 0.05, 24)
    matrix = np.floor(rng.normal(size=scales.shape) * scales).astype(np.int64)
    matrix[::3], matrix[40] = matrix[0], 0
    results = search(top_inner_products, matrix, "long", longest_rows=32, tile_rows=50)
    assert_rows(
        results, brute_force(matrix, lambda vectors, query: -(vectors @ query), sign=-1)
    )


def test_inner_products_are_exact_beyond_double_precision_and_saturate_on_overflow(
    search,
):
    big = 2**31
    matrix = np.array(
        [[big, 1], [big, 1], [big, 2], [-big, 0], [big * 4, 0], [-big * 4, 0]]
    )
    scores = [
        (4, 2**63 - 1),
        (2, 2**62 + 2),
        (1, 2**62 + 1),
        (3, -(2**62)),
        (5, 1 - 2**63),
    ]
    expected = [(0, rank, *id_and_score) for rank, id_and_score in enumerate(scores, 1)]
    assert_rows(search(top_inner_products, matrix, "long"), expected)


def test_low_dimensional_sketches_give_tight_upper_bounds_on_inner_products():
    rng = np.random.default_rng(4)
    matrix = (
        rng.normal(size=(500, 4)) @ rng.normal(size=(4, 64))
        + rng.normal(size=(500, 64)) / 20
    )
    sketches = NormSortedScan.fit(matrix, k=10, energy=0.99).outlines(matrix)
    slack = sketches @ sketches.T - matrix @ matrix.T
    assert sketches.shape[1] == 6 and 0 <= slack.min() and slack.max() < 1


def test_highest_inner_products_query_matches_reference_sql(spark, medium_dir):
    results = queries.highest_inner_products(spark, medium_dir)
    assert_matches_sql(results, HIGHEST_INNER_PRODUCTS_SQL, medium_dir)


@pytest.mark.parametrize(
    "operator, expected",
    [
        (nearest_neighbours, [(3, 1.0), (1, 5.0), (1, 5.0), (2, 5.0)]),
        (top_inner_products, [(1, 4.0), (1, 4.0), (2, 4.0), (3, 0.0)]),
    ],
)
def test_handles_edge_case_vectors_and_empty_input(
    frame, with_clashing_columns, operator, expected
):
    vectors = with_clashing_columns(
        frame("vec_id long, embedding array<float>", *EDGE_CASE_VECTORS)
    )
    results = operator(
        vectors, vectors.filter("vec_id IS NULL OR vec_id NOT IN (1, 2, 3)")
    )
    assert_rows(
        results,
        [(0, rank, *id_and_score) for rank, id_and_score in enumerate(expected, 1)],
    )
    assert operator(vectors.limit(0), vectors.limit(0)).isEmpty()
