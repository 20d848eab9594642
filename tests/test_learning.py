"""Tests for the ML models: holdout performance, data leakage and edge cases."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal
from hashlib import md5

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.learning import cancellation, categories, forecast, segments
from martwright.models.catalog import Catalog
from martwright.plans import training
from martwright.queries import learning
from martwright.queries.context import (
    INITIAL_LOAD_SETTINGS,
    INITIAL_LOAD_TS,
    create_lazy_catalog,
)
from martwright.queries.expected import expected_sql
from martwright.sources.feeds import CATEGORY_NAMES
from martwright.sources.scratch import materialize
from tests.made_up import make_sale, write_tables
from tests.support import assert_matches_sql, assert_rows, row_multiset, run_sql

CUSTOMERS_SCHEMA = "recency_days int, total_orders bigint, total_spend decimal(28,2)"
IS_HOLDOUT = "md5({})[1] IN ('0', '1', '2', '3') AS is_holdout"


@pytest.mark.parametrize(
    "run",
    [
        learning.customer_clusters,
        learning.cancellation_scores,
        learning.category_from_name,
        learning.daily_revenue_forecast,
        learning.order_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, run):
    assert run(spark, empty_dir).collect() == []


def test_segments_explain_most_of_the_variance(spark, medium_dir):
    customers = learning.customer_clusters(spark, medium_dir).toPandas()
    features = np.log1p(customers[list(segments.FEATURES)].astype(float))
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(customers.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.35 * (features**2).to_numpy().sum()
    mean_spend = customers.total_spend.astype(float).groupby(customers.segment).mean()
    assert list(mean_spend.sort_values().index) == [0, 1, 2, 3, 4]


def test_segment_features_on_edge_case_data(spark, awkward_dir):
    features_sql = f"""
        SELECT customer_id, (DATE '2025-01-06' - max(order_date))::INT AS recency_days,
            count(DISTINCT order_sk) AS total_orders,
            sum(order_amount)::DECIMAL(28, 2) AS total_spend
        FROM ({expected_sql("silver_sales")})
        WHERE customer_id IS NOT NULL AND order_amount > 0 AND order_date <= '2025-01-06'
        GROUP BY ALL"""
    clusters = learning.customer_clusters(spark, awkward_dir)
    assert_matches_sql(clusters.drop("segment"), features_sql, awkward_dir)
    assert_rows(clusters.select("segment").distinct(), [[0], [1], [2], [3], [4]])


@pytest.mark.parametrize(
    "spends", [[10], [10, 20, 30], [1000, 1001, 1002, 1003, 10**12]]
)
def test_low_cardinality_input_gets_one_segment_per_distinct_point(frame, spends):
    customers = frame(
        CUSTOMERS_SCHEMA,
        *[(5, 1, Decimal(spend)) for spend in [spends[0]] * 200 + spends],
    )
    model = segments.fit_segments(customers)
    assigned = segments.assign_segments(customers, model).select(
        "segment", "total_spend"
    )
    assert_rows(assigned.distinct(), enumerate(spends))
    new_customer = frame(CUSTOMERS_SCHEMA, (5, 1, Decimal(10**13)))
    assert (
        segments.assign_segments(new_customer, model).first().segment == len(spends) - 1
    )


def test_cancellation_holdout_auc_meets_threshold(spark, medium_dir):
    scores = learning.cancellation_scores(spark, medium_dir)
    holdout = scores.where("is_holdout AND is_cancelled IS NOT NULL").collect()
    cancelled_scores = np.array([row.score for row in holdout if row.is_cancelled])
    active_scores = np.array([row.score for row in holdout if not row.is_cancelled])
    auc = (np.sign(np.subtract.outer(cancelled_scores, active_scores)).mean() + 1) / 2
    assert auc >= 0.75
    metrics = cancellation.evaluate_holdout_auc(scores).first()
    assert tuple(metrics) == pytest.approx((len(holdout), auc), 1e-12)


def test_auc_distinguishes_close_scores_and_counts_ties_as_half(frame):
    labelled = [
        (0.5, False),
        (0.500001, True),
        (0.500002, False),
        (0.500002, True),
        (0.0, None),
    ]
    scores = frame("score double, is_cancelled boolean", *labelled)
    metrics = cancellation.evaluate_holdout_auc(
        scores.withColumn("is_holdout", F.lit(True))
    )
    assert_rows(metrics, [(4, 2.5 / 4)])


def test_cancellation_labels_and_scores_on_edge_case_data(spark, awkward_dir):
    labels_sql = f"""
        SELECT customer_id, CASE WHEN bool_or(status = 'cancelled') THEN true
            WHEN bool_or(is_active) THEN false END AS is_cancelled,
            {IS_HOLDOUT.format("customer_id")}
        FROM ({expected_sql("silver_customers")}) GROUP BY customer_id"""
    scores = learning.cancellation_scores(spark, awkward_dir)
    assert_matches_sql(scores.drop("score"), labels_sql, awkward_dir)
    assert all(0 <= row.score <= 1 for row in scores.collect())


def test_holdout_labels_do_not_leak_into_cancellation_model(spark, small_dir):
    tables = create_lazy_catalog(spark, small_dir).several(
        "silver_customers", "silver_sales"
    )
    features = materialize(
        cancellation.build_cancellation_features(*tables, INITIAL_LOAD_TS.date())
    )
    flipped = features.withColumn(
        "is_cancelled", F.col("is_cancelled") != F.col("is_holdout")
    )
    weights = dict(cancellation.fit_cancellation(features).collect())
    assert dict(cancellation.fit_cancellation(flipped).collect()) == weights


def test_category_holdout_accuracy_meets_threshold(spark, medium_dir):
    products = learning.category_from_name(spark, medium_dir).collect()
    assert all(
        p.is_holdout == (md5(p.product_id.encode()).hexdigest() < "4") for p in products
    )
    holdout = [
        product for product in products if product.is_holdout and product.known_category
    ]
    assert len(holdout) >= 200
    assert sum(p.predicted_category == p.known_category for p in holdout) >= 0.7 * len(
        holdout
    )


def test_product_labels_and_predictions_on_edge_case_data(spark, awkward_dir):
    labels_sql = f"""
        SELECT product_id, min(product_name) AS product_name,
            if(count(DISTINCT category_name) = 1, min(category_name), NULL) AS known_category,
            {IS_HOLDOUT.format("product_id")}
        FROM ({expected_sql("silver_products")})
        LEFT JOIN (
            FROM ({expected_sql("silver_product_category")}) WHERE category_name IN {CATEGORY_NAMES}
        ) USING (product_id)
        GROUP BY product_id"""
    products = learning.category_from_name(spark, awkward_dir)
    assert_matches_sql(products.drop("predicted_category"), labels_sql, awkward_dir)
    assert {product.predicted_category for product in products.collect()} <= set(
        CATEGORY_NAMES
    )


def test_category_model_ignores_case_and_excludes_holdout(frame):
    labelled = frame(
        "product_name string, known_category string, is_holdout boolean",
        *[("Fußball 12", "Sports", False), ("Novel", "Books", False)] * 2,
        *[("Novel", "Clothing", True)] * 9,
    )
    model = categories.fit_categories(labelled)
    assert_rows(model.select("word"), [[""], ["FUSSBALL"], ["NOVEL"]])
    names = frame("product_name string", ["FUSSBALL"], ["novel 12"])
    predicted = categories.predict_categories(names, model)
    assert_rows(predicted, [("FUSSBALL", "Sports"), ("novel 12", "Books")])


def test_stored_models_reproduce_training_predictions(spark, small_dir, warehouse):
    catalog = Catalog(spark, small_dir, warehouse, INITIAL_LOAD_SETTINGS)
    segmented = training.train_segments(catalog)
    classified = training.train_categories(catalog)
    scored = training.train_cancellation(catalog)
    tables = catalog.several("silver_customers", "silver_sales")
    features = cancellation.build_cancellation_features(*tables, INITIAL_LOAD_TS.date())
    customers = segmented.drop("segment")
    products = classified.drop("predicted_category")

    assert row_multiset(
        training.with_stored_segments(customers, warehouse)
    ) == row_multiset(segmented)
    assert row_multiset(
        training.with_stored_scores(features, warehouse)
    ) == row_multiset(scored)
    assert row_multiset(
        training.with_stored_categories(products, warehouse)
    ) == row_multiset(classified)


def test_forecast_outperforms_training_mean_baseline(spark, medium_dir):
    baseline_sql = f"""
        SELECT category_name, coalesce(sum(order_amount), 0) / 639 AS baseline
        FROM ({expected_sql("sales_enriched")})
        WHERE order_date BETWEEN '2023-01-01' AND '2024-09-30' GROUP BY ALL"""
    baselines = run_sql(baseline_sql, medium_dir).to_pandas()
    forecasts = (
        learning.daily_revenue_forecast(spark, medium_dir).toPandas().merge(baselines)
    )
    actual = forecasts.actual_revenue.astype(float)
    assert len(forecasts) == 92 * len(baselines)
    errors = forecasts[["forecast_revenue", "baseline"]].sub(actual, axis=0).abs().sum()
    assert errors.forecast_revenue <= 0.9 * errors.baseline


def test_forecast_dates_and_values_on_edge_case_data(spark, awkward_dir):
    actuals_sql = f"""
        WITH sales AS ({expected_sql("sales_enriched")})
        SELECT category_name, order_date,
            coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS actual_revenue
        FROM (
            SELECT DISTINCT category_name, DATE '2024-10-01' + unnest(range(92))::INT AS order_date
            FROM sales WHERE sales.order_date BETWEEN '2023-01-01' AND '2024-09-30'
        ) LEFT JOIN sales USING (category_name, order_date)
        GROUP BY ALL"""
    forecasts = learning.daily_revenue_forecast(spark, awkward_dir)
    assert_matches_sql(forecasts.drop("forecast_revenue"), actuals_sql, awkward_dir)
    assert all(0 <= row.forecast_revenue < math.inf for row in forecasts.collect())


def test_forecast_recovers_trend_and_seasonality_without_leakage(frame):
    start = date(2023, 1, 1)
    train_end = date(2024, 9, 30)
    end = date(2024, 12, 31)

    def expected_revenue(day):
        seasonal_factor = 2 if day.month == 12 else 1
        weekend_factor = 1.3 if day.weekday() >= 5 else 1
        return int((1000 + (day - start).days) * seasonal_factor * weekend_factor)

    def run_forecast(days):
        rows = [("Books", day, Decimal(expected_revenue(day))) for day in days]
        rows.append(("Books", date(2023, 11, 7), Decimal(10**7)))
        sales = frame(
            "category_name string, order_date date, order_amount decimal(18,2)", *rows
        )
        result = forecast.forecast_daily_revenue(sales, start, train_end, end)
        return {row.order_date: row.forecast_revenue for row in result.collect()}

    days = [start + timedelta(days=offset) for offset in range((end - start).days + 1)]
    predicted = run_forecast(days)
    assert predicted == pytest.approx(
        {day: expected_revenue(day) for day in days[-92:]}, rel=0.05
    )
    assert predicted == run_forecast(days[:-92])


def test_injected_anomalies_rank_highest_with_expected_reason(spark, tmp_path):
    rng = random.Random(7)

    def order(order_id, price, units=1, amount=None, **overrides):
        amount = amount or price * units * rng.uniform(0.95, 1.05)
        defaults = {
            "product_id": f"P{price}",
            "customer_id": f"C{rng.randrange(20)}",
            "order_amount": f"{amount:.2f}",
            "order_quantity": str(units),
            "discount_applied": rng.choice(["0", "0.05", "0.1"]),
            "shipping_cost": f"{amount * rng.uniform(0, 0.08):.2f}",
        }
        return make_sale(order_id, **(defaults | overrides))

    orders = [
        order(f"O{n}", rng.choice([10, 100, 1000]), rng.choice([1, 2]))
        for n in range(600)
    ]
    orders += [
        order("price", 10, amount=1000),
        order("quantity", 100, units=80),
        order("discount", 100, discount_applied="0.9"),
        order("shipping", 10, shipping_cost="15"),
    ]
    data_dir = write_tables(tmp_path, {"raw_sales_fact": orders})
    top_anomalies = (
        learning.order_anomaly_scores(spark, data_dir)
        .where("review_rank <= 4")
        .collect()
    )
    assert {row.order_id for row in top_anomalies} == {
        "price",
        "quantity",
        "discount",
        "shipping",
    }
    assert all(row.main_reason.startswith(row.order_id) for row in top_anomalies)


def test_each_order_gets_one_score_and_rank_on_edge_case_data(spark, awkward_dir):
    scores = learning.order_anomaly_scores(spark, awkward_dir)
    sales = create_lazy_catalog(spark, awkward_dir)["silver_sales"]
    assert row_multiset(scores.select("order_id", "order_amount")) == row_multiset(
        sales["order_id", "order_amount"]
    )
    rows = scores.collect()
    for row in rows:
        assert 0 <= row.anomaly_score <= 100 and row.main_reason
        assert row.review_rank == 1 + sum(
            other.anomaly_score > row.anomaly_score for other in rows
        )
