"""Test the iterative operators against brute-force reference implementations."""

import random
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise
from statistics import mean, variance

from martwright.operators.clipping import find_sigma_outliers
from martwright.operators.components import connected_components, link_by_shared_value
from tests.support import assert_rows


def reference_component_roots(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


def reference_clip(values):
    remaining, removed = list(values), []
    for iteration in range(1, len(values)):
        exact_values = [Fraction(value) for value in remaining]
        sample_mean, squared_threshold = mean(exact_values), 9 * variance(exact_values)
        outliers = {
            value
            for value in remaining
            if (Fraction(value) - sample_mean) ** 2 > squared_threshold
        }
        if not outliers:
            break
        removed += [(value, iteration) for value in remaining if value in outliers]
        remaining = [value for value in remaining if value not in outliers]
    return removed


def test_connected_components_match_reference_on_long_chains_and_random_graph(frame):
    rng = random.Random(3)
    edges = [
        *pairwise(range(200)),
        *pairwise(rng.sample(range(1000, 1200), 200)),
        *((rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)),
        (5000, 5000),
    ]
    assert_rows(
        connected_components(frame("a int, b int", *edges)),
        reference_component_roots(edges),
    )


def test_link_by_shared_value_emits_one_edge_per_node_for_hot_key(spark):
    nodes_df = spark.range(50_000).selectExpr("id", "'placeholder' AS address")
    assert link_by_shared_value(nodes_df, "id", "address").count() == 50_000


def test_sigma_clipping_matches_exact_reference(frame):
    rng = random.Random(5)
    cents = {
        "masked": [*range(1000, 1040), 10**4, 10**6, 10**6, 10**9, -(10**12)],
        "exactly on the limit": [0] * 17 + [300, -300],
        "just past the limit": [0] * 18 + [300, -300],
        "smallest with an outlier": [0] * 10 + [1],
        "huge": [10**18 - 1 - rng.randrange(3) for _ in range(30)]
        + [10**18 - 50, 1 - 10**18],
        "equal": [500] * 20,
        "single": [1],
    }
    groups = {
        name: [Decimal(value).scaleb(-2) for value in cents[name]] for name in cents
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    rows_with_nulls = [("equal", None), *((None, value) for value in groups["masked"])]
    amounts_df = frame("item string, amount decimal(18,2)", *rows, *rows_with_nulls)
    assert_rows(
        find_sigma_outliers(amounts_df, "item", "amount"),
        [
            (name, *outlier)
            for name, values in groups.items()
            for outlier in reference_clip(values)
        ],
    )
