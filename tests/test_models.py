"""Test the models against manually calculated expected values."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from martwright.models import marts
from martwright.models.bronze import bronze
from martwright.models.catalog import ENRICHED, GOLD, WEIGHTED, Catalog
from martwright.queries.context import INITIAL_LOAD_SETTINGS, create_lazy_catalog
from martwright.settings import Settings
from martwright.sources.feeds import PRODUCTS, SALES
from tests.made_up import make_sale, write_tables
from tests.support import assert_rows, row_multiset

ORDERS = (
    ("O1", "P1", "C1", "2024-01-07", "1000.00", "2", "credit_card", "0.30", "100.00"),
    ("O2", "P1", "C2", "2024-01-31", "500.00", "0", " PayPal ", "0.3001", None),
    ("O3", "P2", "C3", "2024-02-29", "499.99", "n/a", "debit_card", None, "50.00"),
    ("O4", "P9", "C9", "2024-12-31", "0.05", "1", "bank_transfer", "0.5", "0"),
    ("O5", "P2", " C1", "bad-date", "100.00", "3", "paypal", "0", "0"),
    ("O6", "P1", "C2", "2025-01-01", "n/a", "1", "paypal", "0", "5.00"),
    (None, "P1", "C1", "2024-01-01", "9.00", "1", "paypal", "0", "0"),
)


def as_lines(df):
    return [" ".join(map(str, row)) for row in df.drop("load_ts").collect()]


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    tables = {
        "raw_sales_fact": [
            dict(zip(SALES.fields, order, strict=False)) for order in ORDERS
        ],
        "raw_customers": [
            {"customer_id": f"C{n}", "customer_name": f"N{n}"} for n in range(1, 5)
        ],
        "raw_products": [
            {"product_id": "P1", "product_name": "Radio"},
            {"product_id": "P2"},
        ],
        "raw_product_category": [
            {"product_id": "P1", "category_name": "Electronics"},
            {"product_id": "P2", "category_name": "Books"},
        ],
    }
    return write_tables(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture(scope="module")
def shop(spark, shop_dir):
    return create_lazy_catalog(spark, shop_dir)


def test_enriched_sales_amounts_flags_and_customer_lookup(shop):
    orders_df = shop[ENRICHED].orderBy("order_id")
    amounts_df = orders_df.select(
        "net_order_amount", "discount_amount", "unit_price", "customer_name"
    )
    flags_df = orders_df.select(
        "is_zero_quantity", "is_high_discount", "is_flagged_for_review"
    )
    assert list(zip(as_lines(amounts_df), as_lines(flags_df), strict=True)) == [
        ("700.00 300.00 500.000000 N1", "False False False"),
        ("349.95 150.05 None N2", "True True True"),
        ("499.99 0.00 None N3", "True False True"),
        ("0.03 0.03 0.050000 None", "False True True"),
        ("100.00 0.00 33.333333 None", "False False False"),
        ("None None None N2", "False False None"),
    ]


EXPECTED_MARTS = {
    "revenue_by_category_monthly": [
        "2024-01-01 Electronics 1500.00 2 2 750.00",
        "2024-02-01 Books 499.99 1 None 499.99",
        "2024-12-01 Unknown 0.05 1 1 0.05",
        "2025-01-01 Electronics None 1 1 None",
        "None Books 100.00 1 3 100.00",
    ],
    "revenue_payment_mix": [
        "2024-01-01 Electronics credit_card 1 1000.00 0 50.00 66.67",
        "2024-01-01 Electronics paypal 1 500.00 1 50.00 33.33",
        "2024-02-01 Books debit_card 1 499.99 0 100.00 100.00",
        "2024-12-01 Unknown bank_transfer 1 0.05 0 100.00 100.00",
        "2025-01-01 Electronics paypal 1 None 0 100.00 None",
    ],
    "customer_segments": [
        "N1 C1 High Value 2 1100.00",
        "N3 C3 Low Value 1 499.99",
        "N4 C4 Low Value 0 0.00",
        "N2 C2 Medium Value 2 500.00",
    ],
    "payment_analysis": [
        "credit_card 1000.00 1000.00 1 47.62 16.67",
        "paypal 600.00 300.00 3 28.57 50.00",
        "debit_card 499.99 499.99 1 23.81 16.67",
        "bank_transfer 0.05 0.05 1 0.00 16.67",
    ],
    "flagged_orders": [
        "O2 2024-01-31 500.00 0 0.3001 0.00 paypal N2 Radio Electronics",
        "O3 2024-02-29 499.99 None 0.0000 50.00 debit_card N3 Unknown Product Books",
        "O4 2024-12-31 0.05 1 0.5000 0.00 bank_transfer None Unknown Product Unknown",
    ],
    "daily_revenue": [
        "2024-01-07 1000.00 1 1000.00",
        "2024-01-31 500.00 1 500.00",
        "2024-02-29 499.99 1 499.99",
        "2024-12-31 0.05 1 0.05",
    ],
}


@pytest.mark.parametrize("name", EXPECTED_MARTS)
def test_mart_report_returns_expected_rows_in_order(shop, name):
    assert as_lines(shop.report(name)) == EXPECTED_MARTS[name]


def test_marts_use_configured_thresholds_and_date_range(spark, shop_dir):
    settings = replace(
        INITIAL_LOAD_SETTINGS,
        tier_high_value=Decimal(500),
        tier_medium_value=Decimal("0.01"),
        flag_discount_threshold=Decimal("0.4"),
        flag_shipping_pct=Decimal("0.2"),
        start_date=date(2023, 1, 1),
        end_date=date(2023, 12, 31),
    )
    catalog = Catalog(spark, shop_dir, settings=settings)
    tier_counts_df = catalog["customer_segments"].groupBy("customer_tier").count()
    assert_rows(
        tier_counts_df, [("High Value", 2), ("Medium Value", 1), ("Low Value", 1)]
    )
    assert_rows(catalog["flagged_orders"].select("order_id"), [["O4"]])
    assert_rows(
        catalog[ENRICHED].filter("is_flagged_for_review").select("order_id"), [["O4"]]
    )
    assert catalog["daily_revenue"].isEmpty()


@pytest.mark.parametrize(
    "contradiction",
    [{"start_date": date(2025, 1, 1)}, {"tier_medium_value": Decimal(2000)}],
)
def test_settings_reject_conflicting_values(contradiction):
    with pytest.raises(ValueError):
        Settings(**contradiction)


def test_bronze_rejects_table_missing_required_column(frame):
    with pytest.raises(ValueError, match="product_name"):
        bronze(
            PRODUCTS,
            frame("product_id string, product_category_id string"),
            INITIAL_LOAD_SETTINGS,
        )


@pytest.mark.parametrize(
    ("qoq", "growth"),
    [("row", [None, 0, 0, 50, 0]), ("quarter", [None, None, None, 50, 50])],
)
def test_seasonal_growth_and_best_worst_months_with_null_order_date(
    spark, tmp_path, qoq, growth
):
    orders = [
        make_sale(f"O{n}", order_date=f"2024-0{n}-15", order_amount=f"{n}00")
        for n in range(1, 6)
    ]
    orders.append(make_sale("O9", order_date=None, order_amount="900"))
    sales_df = create_lazy_catalog(
        spark, write_tables(tmp_path, {"raw_sales_fact": orders})
    )[WEIGHTED]
    months = (
        marts.seasonal_patterns(sales_df, INITIAL_LOAD_SETTINGS, qoq)
        .orderBy("order_month")
        .collect()
    )

    assert [month.qoq_growth_pct for month in months] == growth
    assert [month.quarterly_revenue for month in months] == [600, 600, 600, 900, 900]
    assert [month.monthly_revenue for month in months if month.is_best_month] == [500]
    assert [month.monthly_revenue for month in months if month.is_worst_month] == [100]
    assert {(m.avg_monthly_revenue, m.coefficient_of_variation) for m in months} == {
        (400, 70.71)
    }


@pytest.fixture(scope="module")
def sharing(spark, awkward_dir):
    catalog = create_lazy_catalog(spark, awkward_dir)
    with catalog.sharing_weighted_sales():
        assert not catalog[WEIGHTED].filter("order_sk IS NULL").isEmpty()
        yield catalog


@pytest.mark.parametrize(
    "mart",
    [mart for mart in GOLD if WEIGHTED in mart.inputs],
    ids=lambda mart: mart.name,
)
def test_mart_from_weighted_sales_with_null_keys_matches_wide_view(sharing, mart):
    expected_df = mart.compute(*sharing.several(*mart.depends_on), sharing.settings)
    assert row_multiset(expected_df) == row_multiset(sharing[mart.name])


def test_mart_handles_max_parseable_values_without_error(spark, tmp_path):
    extreme_values = {
        "order_amount": "9999999999999999.99",
        "order_quantity": str(2**63 - 1),
        "discount_applied": "-9999.9999",
    }
    tables = {
        "raw_sales_fact": [
            make_sale("O1", **extreme_values),
            make_sale("O2", **extreme_values),
        ]
    }
    catalog = create_lazy_catalog(spark, write_tables(tmp_path, tables))
    assert as_lines(catalog["revenue_by_category_monthly"]) == [
        "2024-01-01 Unknown 19999999999999999.98 2 None 9999999999999999.99"
    ]
    amounts_df = catalog["silver_sales"].select("net_order_amount", "unit_price")
    assert as_lines(amounts_df) == ["100009998999999999899.99 0.001084"] * 2
