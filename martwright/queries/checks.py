"""Individual checks for known quality issues in the sales data. Each returns its violations."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.arithmetic import MONEY_TYPE, percent
from martwright.models.catalog import WEIGHTED
from martwright.models.silver import trim_and_cast_fields
from martwright.operators.joins import lookup_join, union_all, union_labelled
from martwright.plans.deliveries import cleaned_deliveries
from martwright.quality import checks, comparisons, group_sums
from martwright.queries.context import INITIAL_LOAD_TS, create_lazy_catalog
from martwright.sources.feeds import (
    CATEGORIES,
    CATEGORY_NAMES,
    CUSTOMER_STATUSES,
    CUSTOMERS,
    PAYMENT_METHODS,
    PRODUCTS,
    SALES,
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales with a missing or unparseable quantity."""
    return checks.check_not_null(_sales(spark, data_dir), "order_quantity")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs and customer emails."""
    catalog = create_lazy_catalog(spark, data_dir)
    tables = {"order_id": SALES.silver, "customer_email": CUSTOMERS.silver}
    return union_labelled(
        "column_name",
        {
            column: checks.check_unique(catalog[table], column)
            for column, table in tables.items()
        },
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment methods, customer statuses and categories outside the accepted values."""
    catalog = create_lazy_catalog(spark, data_dir)
    rules = (
        (SALES, "payment_method", PAYMENT_METHODS),
        (CUSTOMERS, "status", CUSTOMER_STATUSES),
        (CATEGORIES, "category_name", CATEGORY_NAMES),
    )
    violations = {
        column: checks.check_accepted_values(
            catalog[feed.silver], column, accepted_values
        )
        for feed, column, accepted_values in rules
    }
    return union_labelled("column_name", violations)


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative shipping costs, and margins outside the range 0 to 100."""
    catalog = create_lazy_catalog(spark, data_dir)
    ranges = ((SALES, "shipping_cost", 0, None), (CATEGORIES, "margin_percent", 0, 100))
    violations = {
        column: checks.check_accepted_range(
            catalog[feed.silver], column, low, high
        ).select(
            F.col(feed.id_field).alias("record_key"),
            F.col(column).cast(MONEY_TYPE).alias("actual_value"),
        )
        for feed, column, low, high in ranges
    }
    return union_labelled("column_name", violations)


def check_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales columns with a measurable null rate."""
    fields = [name for name in SALES.fields if name != SALES.id_field]
    return checks.check_null_rate(_sales(spark, data_dir), fields)


def check_not_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blank or placeholder values in payment methods and enriched sales categories."""
    catalog = create_lazy_catalog(spark, data_dir)
    violations = {
        "payment_method": checks.check_not_blank(
            catalog[SALES.silver], "payment_method", ["n/a"]
        ),
        "category_name": checks.check_not_blank(catalog[WEIGHTED], "category_name"),
    }
    return union_labelled("column_name", violations)


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zero and negative order amounts."""
    return checks.check_positive(_sales(spark, data_dir), "order_amount")


def check_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discounts outside the range 0 to 1."""
    return checks.check_fraction(_sales(spark, data_dir), "discount_applied")


def check_no_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order dates later than the initial load date."""
    return checks.check_no_future_dates(
        _sales(spark, data_dir), "order_date", as_of=INITIAL_LOAD_TS
    )


def check_metric_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported margins that differ from the margin computed from retail and cost prices."""
    categories = create_lazy_catalog(spark, data_dir)[CATEGORIES.silver]
    margin = F.col("retail_price") - F.col("cost_price")
    expected_margin_pct = percent(margin, "retail_price", checks.FORMULA_RESULT)
    return checks.check_metric_consistency(
        categories, "margin_percent", expected_margin_pct, label_column="product_id"
    )


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check sales freshness at the initial load time, and one and two days later."""
    sales = _sales(spark, data_dir)
    check_times = (INITIAL_LOAD_TS + timedelta(days=days) for days in range(3))
    return union_all(
        checks.check_freshness(
            sales, "created_at", as_of=check_time, include_warnings=True
        )
        for check_time in check_times
    )


def check_grain_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate orders with the same customer, product and order date."""
    grain = ("customer_id", "product_id", "order_date")
    return checks.check_grain_unique(_sales(spark, data_dir), grain)


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order keys in the union of the initial load and the deliveries."""
    catalog = create_lazy_catalog(spark, data_dir)
    versions = union_all([catalog[SALES.silver], cleaned_deliveries(catalog, SALES)])
    return checks.check_duplicate_keys(versions, "order_sk", "order_id")


def check_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming sales with no matching key in the product table."""
    catalog = create_lazy_catalog(spark, data_dir)
    sales = cleaned_deliveries(catalog, SALES).withColumnRenamed(
        "product_sk", "wanted_sk"
    )
    keys = (
        catalog[PRODUCTS.silver]
        .selectExpr("product_sk AS wanted_sk", "product_sk")
        .distinct()
    )
    return checks.check_null_keys(lookup_join(sales, keys, "wanted_sk"), "product_sk")


def check_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned product and customer IDs in sales; only the product ID is optional."""
    catalog = create_lazy_catalog(spark, data_dir)
    sales = catalog[SALES.silver]
    orphans = {
        master.id_field: comparisons.check_orphan_keys(
            sales, master.id_field, catalog[master.silver], master.id_field, optional
        )
        for master, optional in ((PRODUCTS, True), (CUSTOMERS, False))
    }
    return union_labelled("column_name", orphans)


def check_no_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs present in both the initial load and the deliveries."""
    catalog = create_lazy_catalog(spark, data_dir)
    deliveries = trim_and_cast_fields(SALES, catalog[SALES.deliveries])
    return comparisons.check_no_overlap(catalog[SALES.silver], "order_id", deliveries)


def check_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check three joins between the silver tables and return those that fan out."""
    catalog = create_lazy_catalog(spark, data_dir)
    sales = catalog[SALES.silver]
    categories = catalog[CATEGORIES.silver]
    products = catalog[PRODUCTS.silver]
    enriched = catalog[WEIGHTED]
    joins = {
        "sales_to_categories": (sales, "product_sk", categories, "product_sk"),
        "sales_to_enriched": (sales, "order_sk", enriched, "order_sk"),
        "products_to_categories": (
            products,
            "product_category_id",
            categories,
            "category_id",
        ),
    }
    return union_labelled(
        "relation",
        {name: comparisons.check_join_fanout(*args) for name, args in joins.items()},
    )


def check_no_data_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates with fewer rows in cleaned sales than in raw sales."""
    catalog = create_lazy_catalog(spark, data_dir)
    raw = trim_and_cast_fields(SALES, catalog[SALES.raw])
    return comparisons.check_no_data_loss(
        catalog[SALES.silver], "order_date", raw, "order_date"
    )


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates where enriched and raw sales have different row counts."""
    catalog = create_lazy_catalog(spark, data_dir)
    raw = trim_and_cast_fields(SALES, catalog[SALES.raw])
    return comparisons.check_row_counts(
        catalog[WEIGHTED], "order_date", raw, "order_date"
    )


def check_group_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose revenue in any month is zero, negative or above 5000."""
    return group_sums.check_group_sums(
        _sales(spark, data_dir),
        "order_amount",
        "product_id",
        min_value=0,
        max_value=5000,
        allow_zero=False,
        date_column="order_date",
    )


def check_group_sum_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose latest monthly revenue is non-positive or over 50% from their mean."""
    return group_sums.check_group_sum_drift(
        _sales(spark, data_dir),
        "order_amount",
        "product_id",
        date_column="order_date",
        max_pct_deviation=50,
        min_value=0,
        allow_zero=False,
    )


def check_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category names that differ from the most common name for their category ID."""
    categories = create_lazy_catalog(spark, data_dir)[CATEGORIES.silver]
    return checks.check_dependency(categories, "category_name", "category_id")


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return create_lazy_catalog(spark, data_dir)[SALES.silver]
