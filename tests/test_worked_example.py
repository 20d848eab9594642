"""Test the predefined queries on a synthetic retail dataset small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from martwright.queries import analytics, checks, diagnostics, merges, suites
from martwright.queries.context import INITIAL_LOAD_TS
from tests.made_up import make_sale, write_tables
from tests.support import assert_rows

JANUARY, FEBRUARY, APRIL = (date(2024, month, 1) for month in (1, 2, 4))
NEXT_JANUARY = date(2025, 1, 1)
FIRST_WEEK = datetime(2025, 1, 13, 6)
SECOND_WEEK = datetime(2025, 1, 20, 6)


def make_order(order_id, customer_id, product_id, order_date, amount, **overrides):
    base_fields = {
        "customer_id": customer_id,
        "product_id": product_id,
        "order_amount": amount,
    }
    return make_sale(
        order_id,
        order_date=order_date,
        created_at=order_date,
        **base_fields | overrides,
    )


def make_customer(customer_id, email_prefix, **overrides):
    base_fields = {"customer_email": f"{email_prefix}@shop.example", "status": "active"}
    return (
        {"customer_id": customer_id, "start_date": "2024-01-01"}
        | base_fields
        | overrides
    )


def make_product(product_id, category, last_updated, **overrides):
    base_fields = {
        "product_id": product_id,
        "category_id": category.upper(),
        "category_name": category,
    }
    prices = {"cost_price": "40", "retail_price": "100", "margin_percent": "60"}
    return base_fields | prices | {"last_updated": last_updated} | overrides


def make_load_batch(*timestamped_rows):
    return [
        row | {"record_id": n, "load_ts": load_ts}
        for n, (load_ts, row) in enumerate(timestamped_rows)
    ]


# O2 is duplicated, O3 has a whitespace-padded customer_id, and P2 has moved from Sports to Books.
SAMPLE_TABLES = {
    "raw_sales_fact": [
        make_order("O1", "C1", "P1", "2024-01-10", "400"),
        make_order("O2", "C1", "P1", "2024-02-05", "100"),
        make_order("O2", "C1", "P1", "2024-02-05", "100"),
        make_order("O3", " C2", "P2", "2024-01-12", "70", order_quantity="two"),
        make_order("O4", "C1", "P2", "2024-04-01", "450", discount_applied="0.2"),
        make_order(
            "O5", None, "P9", "n/a", "-20", discount_applied="15", payment_method="cash"
        ),
        make_order(None, "C2", "P1", "2024-01-20", "5"),
    ],
    "raw_customers": [
        make_customer("C1", "ann", end_date="2024-03-31"),
        make_customer("C2", "bob"),
        make_customer("C3", "BOB"),
    ],
    "raw_products": [{"product_id": "P1"}, {"product_id": "P2"}],
    "raw_product_category": [
        make_product("P1", "Books", "2024-01-01", stock_level="3", reorder_point="3"),
        make_product("P2", "Sports", "2023-01-01", stock_level="0", reorder_point="9"),
        make_product("P2", "Books", "2024-01-01", cost_price="60"),
        make_product("P3", "books", "2024-01-01", margin_percent="65"),
    ],
    "sales_deliveries": make_load_batch(
        (FIRST_WEEK, make_order("O1", "C1", "P1", "2024-01-10", "350")),
        (FIRST_WEEK, make_order("O1", "C1", "P1", "2024-01-10", "300")),
        (FIRST_WEEK, make_order("O6", "C4", "P1", "2025-01-11", "600")),
        (FIRST_WEEK, make_order(None, "C1", "P1", "2025-01-11", "1")),
        (
            SECOND_WEEK,
            make_order("O7", "C2 ", "P8", "2025-01-18", "30", payment_method="cash"),
        ),
        (SECOND_WEEK, make_order("O8", "C4", "P1", "2025-01-19", "10")),
    ),
    "customer_deliveries": make_load_batch((SECOND_WEEK, make_customer("C4", "dee"))),
    "category_deliveries": make_load_batch(
        (FIRST_WEEK, make_product("P1", "Sports", "2025-01-12"))
    ),
    "extract_sales_fact": [
        make_order("O6", "C4", "P1", "2025-01-10", "999"),
        make_order("O6", "C4", "P1", "2025-01-11", "600.00"),
        make_order("O8", "C4", "P2", "2025-01-19", "11"),
        make_order("O9", "C4", "P1", "2025-02-15", "1"),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("shop"), SAMPLE_TABLES)
    return lambda query: query(spark, data_dir).drop("failure_reason")


def convert_floats_to_decimals(*rows):
    return [
        [Decimal(str(v)) if isinstance(v, float) else v for v in row] for row in rows
    ]


EXPECTED_FULL_RESULTS = {
    analytics.customer_tier_migration: [
        ("High Value", "Medium Value", 1, -100),
        ("Low Value", "Low Value", 2, 30),
        ("New", "Medium Value", 1, 610),
    ],
    analytics.tier_crossing_dates: [
        ("C1", date(2024, 1, 10), date(2024, 2, 5), APRIL, 1050),
        ("C2", date(2024, 1, 12), None, None, 70),
    ],
    analytics.customer_identity_groups: [
        ("C1", "C1", 1, 1050),
        ("C2", "C2", 2, 70),
        ("C3", "C2", 2, 70),
    ],
    analytics.customer_cohorts: [
        (JANUARY, 0, 2, 470, 100),
        (JANUARY, 1, 1, 200, 50),
        (JANUARY, 3, 1, 450, 50),
    ],
    analytics.category_margins: [
        (JANUARY, "Books", 470, 0, 470, 1, 40, 360, 90),
        (FEBRUARY, "Books", 200, 0, 200, 2, 80, 120, 60),
        (APRIL, "Books", 450, 90, 360, 1, 60, 300, 83.33),
        (None, "Unknown", -20, -300, 280, 0, None, None, None),
    ],
    analytics.reorder_alerts: [("P1", 3, 3, 0, None)],
    analytics.product_abc_classes: [
        ("P1", 600, 0, "A"),
        ("P2", 520, 53.57, "A"),
        ("P9", -20, 100, "C"),
    ],
    analytics.revenue_by_category_as_sold: [
        (JANUARY, "Books", 370, 2),
        (FEBRUARY, "Books", 200, 2),
        (APRIL, "Books", 450, 1),
        (None, "Unknown", -20, 1),
        (NEXT_JANUARY, "Books", 600, 1),
        (NEXT_JANUARY, "Sports", 10, 1),
        (NEXT_JANUARY, "Unknown", 30, 1),
    ],
    analytics.quarterly_growth: [
        ("Books", JANUARY, 670, None, None),
        ("Books", APRIL, 450, 670, -32.84),
        ("Sports", JANUARY, 70, None, None),
        ("Sports", APRIL, 450, 70, 542.86),
    ],
    analytics.top_products_monthly: [
        (JANUARY, "Books", 1, "P1", 400, 1, 85.11),
        (JANUARY, "Books", 2, "P2", 70, 1, 14.89),
        (JANUARY, "Sports", 1, "P2", 70, 1, 100),
        (FEBRUARY, "Books", 1, "P1", 200, 1, 100),
        (APRIL, "Books", 1, "P2", 450, 1, 100),
        (APRIL, "Sports", 1, "P2", 450, 1, 100),
    ],
    merges.merge_audit: [
        ("silver_sales", FIRST_WEEK, 4, 1, 1, 1, 1),
        ("silver_sales", SECOND_WEEK, 2, 0, 0, 0, 2),
        ("silver_customers", SECOND_WEEK, 1, 0, 0, 0, 1),
        ("silver_product_category", FIRST_WEEK, 1, 0, 0, 0, 1),
    ],
    merges.category_price_history: [
        ("P1", INITIAL_LOAD_TS, FIRST_WEEK, "Books", 40, 100, False),
        ("P1", FIRST_WEEK, None, "Sports", 40, 100, True),
        ("P2", INITIAL_LOAD_TS, None, "Books", 60, 100, True),
        ("P3", INITIAL_LOAD_TS, None, "books", 40, 100, True),
    ],
    diagnostics.revenue_reconciliation: [
        (JANUARY, 3, 2, 3, 475, 470, 540, 5, 70),
        (FEBRUARY, 2, 2, 2, 200, 200, 200, 0, 0),
        (APRIL, 1, 1, 2, 450, 450, 900, 0, 450),
        (None, 1, 1, 1, -20, -20, -20, 0, 0),
    ],
    diagnostics.padded_key_mismatches: [("customer_id", "C2", 1, 70)],
    diagnostics.orders_outside_membership: [("O4", "C1", APRIL, 450, "after_end")],
    diagnostics.unreadable_values: [
        ("raw_sales_fact", "order_date", "n/a", 1),
        ("raw_sales_fact", "created_at", "n/a", 1),
        ("raw_sales_fact", "order_quantity", "two", 1),
    ],
    # O7's customer_id matches an existing customer once trimmed, so that customer is not late-arriving.
    diagnostics.early_arriving_sales: [
        ("customer_id", FIRST_WEEK, 1, 600, 0, 7),
        ("product_id", SECOND_WEEK, 1, 30, 1, None),
    ],
    checks.check_dependency: [("BOOKS", "books", 1, "Books")],
    checks.check_grain_unique: [("C1", "P1", date(2024, 2, 5), 2)],
    checks.check_no_overlap: [["O1"]],
    checks.check_null_keys: [(None, 1, SECOND_WEEK, SECOND_WEEK)],
    checks.check_orphan_keys: [("product_id", "P9", 1), ("customer_id", None, 1)],
    checks.check_positive: [(-20, 1)],
    checks.check_fraction: [[15]],
    suites.worst_violations: [
        ("metric_consistency", "margin_percent", 1, "P2", 20, "ERROR"),
        ("metric_consistency", "margin_percent", 2, "P3", 5, "ERROR"),
        (
            "grain_unique",
            "customer_id,product_id,order_date",
            1,
            "C1|P1|2024-02-05",
            2,
            "ERROR",
        ),
        ("orphan_keys", "product_id", 1, "P9", 1, "ERROR"),
        ("orphan_keys", "customer_id", 1, None, 1, "ERROR"),
        ("freshness", "created_at", 1, None, 280 * 24 + 20, "ERROR"),
    ],
}


@pytest.mark.parametrize(
    "query", EXPECTED_FULL_RESULTS, ids=lambda query: query.__name__
)
def test_query_returns_expected_rows(run, query):
    assert_rows(run(query), convert_floats_to_decimals(*EXPECTED_FULL_RESULTS[query]))


def test_daily_revenue_trend_fills_date_gaps(run):
    trend = run(analytics.daily_revenue_trend)
    assert trend.count() == 2 * 366
    sample_days = trend.filter(
        "category_name = 'Books' AND dayofyear(order_date) IN (11, 12, 17)"
    )
    expected = convert_floats_to_decimals(
        (0, 57.14, 400, 0), (70, 67.14, 470, 0), (0, 10, 470, 0)
    )
    assert_rows(sample_days.drop("category_name", "order_date"), expected)


def test_revenue_is_double_counted_for_product_in_two_categories(run):
    recategorised = run(diagnostics.recategorised_products).drop("product_sk")
    merged_p1_revenue = 300 + 100 + 100 + 600 + 10
    assert_rows(
        recategorised,
        [
            ("P1", 2, 2, 5, merged_p1_revenue, merged_p1_revenue),
            ("P2", 2, 2, 2, 520, 520),
        ],
    )


def test_corrections_report_only_one_changed_order_amount(run):
    changed = run(diagnostics.delivery_corrections).filter("values_changed > 0")
    assert_rows(changed, [(FIRST_WEEK, 1, "order_amount", 1)])


def test_distribution_shift_tracks_cash_payment_share(run):
    shifts = run(diagnostics.delivery_distribution_shift).filter(
        "column_name = 'payment_method'"
    )
    expected = convert_floats_to_decimals(
        (FIRST_WEEK, 0, 16.67), (SECOND_WEEK, 0, 33.33)
    )
    assert_rows(shifts.drop("column_name"), expected)


def test_profile_counts_raw_values_without_trimming(run):
    profile = run(diagnostics.raw_column_profile).filter("column_name = 'customer_id'")
    expected = [(7, 1, 0, 3, 3, "C1", 4), (3, 0, 0, 3, 2, "C1", 1)]
    assert_rows(profile.drop("table_name", "column_name"), expected)


def test_duplicate_keys_report_first_and_last_load_timestamps(run):
    duplicates = run(checks.check_duplicate_keys).drop("surrogate_key")
    assert_rows(
        duplicates,
        [
            ("O1", 3, INITIAL_LOAD_TS, FIRST_WEEK),
            ("O2", 2, INITIAL_LOAD_TS, INITIAL_LOAD_TS),
        ],
    )


def test_extract_reconciliation_reports_missed_changes_and_ignores_archived_rows(run):
    discrepancies = run(merges.extract_reconciliation).filter(
        "table_name = 'silver_sales'"
    )
    stale = [("O5", "stale", None), ("O7", "stale", None)]
    changed_or_missing = [
        ("O8", "changed", "product_id,order_amount"),
        ("O9", "missing", None),
    ]
    assert_rows(discrepancies.drop("table_name", "row_key"), stale + changed_or_missing)
