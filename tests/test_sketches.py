"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from martwright.analytics import sketches
from martwright.queries import analytics
from martwright.queries.expected import expected_sql
from tests.support import run_sql

DATA_DIR_FIXTURES = ["medium_dir", "awkward_dir", "empty_dir"]


def query_exact_rows(sql_template, query_name, data_dir):
    table = run_sql(sql_template.format(rows=f"({expected_sql(query_name)})"), data_dir)
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_quantiles_within_rank_error(row, sorted_values):
    assert row.row_count == len(sorted_values)
    tolerance = 0.002 * len(sorted_values) + 1
    for name, quantile in sketches.QUANTILES.items():
        min_rank = bisect_left(sorted_values, row[name]) + 1
        max_rank = bisect_right(sorted_values, row[name])
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_distinct_counts_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql_template = """
        SELECT category_name, grain, date_trunc(grain, order_date)::DATE, sum(order_amount),
            count(DISTINCT order_sk), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM {rows})
        WHERE order_date IS NOT NULL GROUP BY ALL"""
    exact_counts = {
        row[:4]: row[4:]
        for row in query_exact_rows(sql_template, "sales_enriched", data_dir)
    }
    estimates = analytics.approx_distinct_orders(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row[4:] == pytest.approx(exact_counts[row[:4]], rel=0.05, abs=2)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_quantiles_are_observed_values_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql_template = """
        SELECT order_month, payment_method, list(order_amount ORDER BY order_amount)
        FROM {rows} WHERE order_amount IS NOT NULL GROUP BY ALL"""
    amounts = {
        row[:2]: row[2]
        for row in query_exact_rows(sql_template, "silver_sales", data_dir)
    }
    estimates = analytics.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(amounts)
    for row in estimates:
        assert_quantiles_within_rank_error(row, amounts[row[:2]])


def test_quantiles_stay_within_rank_error_when_group_exceeds_sketch_size(spark):
    amounts = range(10**15, 10**15 + 1_000_000)
    sales = spark.range(amounts.start, amounts.stop, numPartitions=20).selectExpr(
        "DATE '2024-01-01' AS order_month",
        "'paypal' AS payment_method",
        "CAST(id AS DECIMAL(18, 2)) AS order_amount",
    )
    assert_quantiles_within_rank_error(
        sketches.order_value_quantiles(sales).first(), amounts
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_hot_keys_include_all_heavy_hitters_and_no_rare_values(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql_template = """
        SELECT name, id, count(*)
        FROM {rows} UNPIVOT INCLUDE NULLS (id FOR name IN (customer_id, product_id)) GROUP BY ALL"""
    exact_counts = {
        row[:2]: row[2]
        for row in query_exact_rows(sql_template, "silver_sales", data_dir)
    }
    total_rows = sum(exact_counts.values()) / 2
    estimates = {
        row[:2]: row[2] for row in analytics.approx_hot_keys(spark, data_dir).collect()
    }

    heavy_hitters = {
        key
        for key, count in exact_counts.items()
        if key[1] is not None and count >= 0.01 * total_rows
    }
    assert heavy_hitters <= estimates.keys()
    for key, estimate in estimates.items():
        assert key[1] is not None and exact_counts[key] >= 0.005 * total_rows
        assert estimate == pytest.approx(exact_counts[key], abs=0.002 * total_rows + 1)


def test_finds_hot_key_when_cardinality_exceeds_sketch_size(spark):
    ids = spark.range(0, 500_000, numPartitions=20).selectExpr(
        "IF(id % 100 = 0, 'hot', string(id)) AS key"
    )
    (hot_key,) = sketches.find_hot_keys(ids, ["key"]).collect()
    assert hot_key.key_value == "hot"
    assert hot_key.approx_rows == pytest.approx(5000, abs=1000)
