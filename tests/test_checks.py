"""Tests for data quality checks: boundary conditions, options and suite execution."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright.quality import checks, comparisons, group_sums
from martwright.quality.declare import TableChecks, suite_from_toml
from martwright.quality.ranking import ranked_violations, sort_violations_by_severity
from martwright.quality.standard_suite import standard_suite
from martwright.quality.suite import quality_report
from martwright.queries.context import INITIAL_LOAD_TS, create_lazy_catalog
from martwright.session import parallel_map
from martwright.sources.scratch import materialize
from tests.support import assert_rows

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def test_null_rate_is_rounded_before_comparison(spark):
    def make_df_with_one_null(num_rows):
        return spark.range(num_rows).select(F.nullif("id", F.lit(0)).alias("id"))

    assert checks.check_null_rate(
        make_df_with_one_null(20_000), "id"
    ).first().null_pct == Decimal("0.01")
    assert checks.check_null_rate(make_df_with_one_null(20_001), "id").isEmpty()
    assert checks.check_null_rate(
        make_df_with_one_null(4), "id", max_null_pct=25
    ).isEmpty()
    assert checks.check_null_rate(
        make_df_with_one_null(4), "id", min_row_threshold=5
    ).isEmpty()


def test_placeholders_are_matched_exactly(frame):
    df = frame(
        "text string", [None], ["  "], ["N/A"], [" N/A"], ["Unknown"], ["\t"], ["?"]
    )
    violations = checks.check_not_blank(df, "text", ["?"])
    assert_rows(violations.select("blank_value"), [[None], ["  "], ["N/A"], ["?"]])


def test_range_bounds_are_inclusive_and_at_least_one_is_required(frame):
    df = frame(
        "n decimal(8,2)", [Decimal("0.1")], [Decimal("0.3")], [Decimal("0.31")], [None]
    )
    assert_rows(checks.check_accepted_range(df, "n", 0.1, 0.3), [[Decimal("0.31")]])
    assert checks.check_accepted_range(df, "n", min_value=0).isEmpty()
    with pytest.raises(ValueError):
        checks.check_accepted_range(df, "n")


def test_future_dates_are_allowed_within_grace_period(frame):
    df = frame("day date", [date(2025, 1, 8)], [date(2025, 1, 9)], [None])
    assert_rows(
        checks.check_no_future_dates(df, "day", 2, INITIAL_LOAD_TS),
        [[date(2025, 1, 9)]],
    )


@pytest.mark.parametrize(
    ("now", "include_warnings", "expected"),
    [
        (datetime(2025, 1, 2, 10, 59), True, []),
        (datetime(2025, 1, 2, 11, 0), True, [(25, "WARN")]),
        (datetime(2025, 1, 3, 10, 59), False, []),
        (datetime(2025, 1, 3, 11, 0), False, [(49, "ERROR")]),
    ],
)
def test_freshness_counts_hour_boundaries(frame, now, include_warnings, expected):
    loads = frame("at timestamp_ntz", [datetime(2025, 1, 1, 10, 59)], [None])
    violations = checks.check_freshness(
        loads, "at", as_of=now, include_warnings=include_warnings
    )
    assert_rows(violations.select("hours_since_latest", "freshness_status"), expected)


def test_null_dates_match_only_when_null_safe(frame):
    df = frame("day date", [MONDAY], [None])
    assert comparisons.check_no_data_loss(df, "day", df, "day").count() == 1
    assert comparisons.check_row_counts(df, "day", df, "day").count() == 2
    assert comparisons.check_no_data_loss(
        df, "day", df, "day", null_safe=True
    ).isEmpty()
    assert comparisons.check_row_counts(df, "day", df, "day", null_safe=True).isEmpty()


@pytest.mark.parametrize(
    "check", [comparisons.check_no_data_loss, comparisons.check_row_counts]
)
def test_comparison_respects_period_and_tolerance(frame, check):
    target = frame("day date", *[[MONDAY]] * 3)
    source = frame("day date", *[[MONDAY]] * 3, [TUESDAY])
    assert_rows(
        check(target, "day", source, "day", "day", 25).select("period"), [[TUESDAY]]
    )
    assert_rows(
        check(target, "day", source, "day", "week", 24.99).select("period"), [[MONDAY]]
    )
    assert check(target, "day", source, "day", "week", 25).isEmpty()


def test_large_fanout_is_measured_without_materializing_join(spark):
    df = spark.range(1_000_000).select(F.lit("same").alias("key"))
    assert (
        comparisons.check_join_fanout(df, "key", df, "key").first().joined_rows
        == 10**12
    )


def test_group_sums_require_at_least_one_rule(frame):
    with pytest.raises(ValueError, match="nothing to check"):
        group_sums.check_group_sums(frame("item string, amount int"), "amount", "item")


def test_drift_lookback_skips_empty_periods(frame):
    amounts = {1: 1000, 3: 10, 7: 30, 8: 31}
    rows = [("a", date(2024, month, 5), amount) for month, amount in amounts.items()]
    sales = frame(
        "item string, day date, amount int", *rows, ("lone", MONDAY, 5), ("a", None, 9)
    )

    def check_drift(max_pct_deviation):
        return group_sums.check_group_sum_drift(
            sales, "amount", "item", "day", max_pct_deviation, 2
        )

    assert_rows(check_drift(54), [("a", 31, 20, 55, 54, "drift")])
    assert check_drift(55).isEmpty()


def test_null_handling_of_single_column_checks(frame):
    df = frame("n int", [0], [1], [1], [2], [-1], [-1], [None], [None])
    assert_rows(checks.check_not_null(df, "n"), [[None], [None]])
    assert_rows(checks.check_unique(df, "n"), [(1, 2), (-1, 2)])
    assert_rows(checks.check_accepted_values(df, "n", [0, 1]), [(2, 1), (-1, 2)])
    assert_rows(checks.check_positive(df, "n"), [(0, 1), (-1, 2)])
    assert_rows(checks.check_fraction(df, "n"), [[2], [-1], [-1]])
    parents = frame("n int", [0], [1], [1], [2], [None])
    for allow_null, expected_orphans in (
        (True, [(-1, 2)]),
        (False, [(-1, 2), (None, 2)]),
    ):
        violations = comparisons.check_orphan_keys(df, "n", parents, "n", allow_null)
        assert_rows(violations.drop("failure_reason"), expected_orphans)


def test_very_large_and_small_thresholds_are_reported_exactly(spark, frame):
    df = frame("stored int", [50_000])
    for tolerance in (Decimal(20_000), Decimal("0.000001")):
        violation = checks.check_metric_consistency(
            df, "stored", "0", tolerance
        ).first()
        assert violation.allowed_tolerance == tolerance
    duplicates = spark.range(30_000).select(F.lit(50_000).alias("stored"))
    fanout = comparisons.check_join_fanout(
        df, "stored", duplicates, "stored", 20_000
    ).first()
    assert fanout.max_allowed_multiplier == 20_000


def test_declared_checks_use_as_of_forward_arguments_and_rank_violations(spark, frame):
    suite_toml = """t = [
        {check = "freshness", columns = "seen", warn_after_hours = 2, include_warnings = true},
        {check = "freshness", columns = "due", error_after_hours = 0},
        {check = "no_future_dates", columns = "due"},
        {check = "not_null", columns = "misspelt"},
        {check = "metric_consistency", columns = "n", formula = "5", label_column = "id"},
        {check = "accepted_range", columns = "n", min_value = 3, max_value = 5},
    ]"""
    suite = suite_from_toml(suite_toml, as_of=datetime(2024, 1, 1, 3))
    rows = [("a", 7, MONDAY), ("b", 1, TUESDAY), ("c", 9, None), ("d", 5, MONDAY)]
    df = frame("id string, n int, due date", *rows).withColumn("seen", F.lit(MONDAY))
    tables = {"t": df}
    counts = [
        result.violations for result in quality_report(spark, tables, suite).results
    ]
    assert counts == [1, 0, 1, None, 3, 3]
    assert sort_violations_by_severity(suite[-1], tables).first().id == "c"
    assert_rows(
        ranked_violations(spark, tables, suite).drop("column_name"),
        [
            ("freshness", 1, None, 3, "WARN"),
            ("no_future_dates", 1, "2024-01-02", 1, "ERROR"),
            ("not_null", 1, None, 0, "BROKEN"),
            ("metric_consistency", 1, "b", 4, "ERROR"),
            ("metric_consistency", 1, "c", 4, "ERROR"),
            ("metric_consistency", 3, "a", 2, "ERROR"),
            ("accepted_range", 1, "9", 4, "ERROR"),
            ("accepted_range", 2, "7", 2, "ERROR"),
            ("accepted_range", 2, "1", 2, "ERROR"),
        ],
    )


def test_standard_suite_declares_153_distinct_checks():
    check_keys = [(check.table, check.column, check.name) for check in standard_suite()]
    assert len(check_keys) == len(set(check_keys)) == 153


def test_suite_and_standalone_violation_counts_match_for_every_check_type(
    spark, awkward_dir
):
    catalog = create_lazy_catalog(spark, awkward_dir)
    tables = {
        "sales": materialize(catalog["silver_sales"]),
        "items": catalog["silver_products"],
    }
    suite = list(
        TableChecks("sales")
        .not_null("order_date", "order_amount")
        .unique("order_id", "customer_id")
        .accepted_values("payment_method", ["paypal"])
        .accepted_range("order_quantity", 1, 5)
        .fraction("discount_applied")
        .positive("order_amount", "shipping_cost")
        .not_blank("payment_method", ["n/a"])
        .no_future_dates("order_date", as_of=INITIAL_LOAD_TS)
        .null_rate("created_at", 1)
        .metric_consistency(
            "net_order_amount", "order_amount * (1 - discount_applied)", 0.004
        )
        .freshness("load_ts", as_of=datetime(2025, 2, 1))
        .null_keys("product_id")
        .duplicate_keys("order_sk", "order_id")
        .grain_unique("product_id", "customer_id")
        .dependency("customer_id", "order_id")
        .group_sums("order_amount", "product_id", max_value=500)
        .group_sum_drift(
            "order_amount", "product_id", date_column="order_date", max_pct_deviation=9
        )
        .orphan_keys("product_id", "items", "product_id", allow_null=False)
        .no_overlap("product_id", "items", "product_id")
        .join_fanout("product_id", "sales", "product_id")
        .no_data_loss("order_date", "sales", "created_at", period="month")
        .row_counts("order_date", lambda dfs: dfs["sales"].distinct(), "order_date")
    )
    standalone_counts = parallel_map(
        spark, lambda check: check.violations(tables).count(), suite
    )
    assert [
        result.violations for result in quality_report(spark, tables, suite).results
    ] == standalone_counts
    assert all(standalone_counts)


def test_check_that_raises_fails_without_aborting_suite(spark, frame):
    suite = (
        TableChecks("t")
        .not_null("misspelt", "n")
        .custom("even", "n", lambda df: df.filter("n % 2 = 1"))
        .unique("n")
    )
    report = quality_report(spark, {"t": frame("n int", [1], [2], [3])}, suite)
    assert [result.violations for result in report.results] == [None, 0, 2, 0]
    assert [result.check.name for result in report.failures] == ["not_null", "even"]
    assert "misspelt" in str(report.results[0].error)
    assert not report.passed
