"""Sales joined to the customer, product and category dimensions.

Joins use surrogate keys, so ids must be equal before trimming. Unmatched sales are retained, and
a duplicate dimension key fans out each matching sale into one row per duplicate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.derived import restore_derived_values, strip_derived_values
from martwright.functions.keys import expand_key, compact_key_sql
from martwright.models.silver import sales_formulas, with_compact_keys
from martwright.operators.joins import fanout_join, lookup_join, union_all
from martwright.operators.screening import with_candidate_flag
from martwright.operators.weights import WEIGHT_COLUMN
from martwright.sources.feeds import CUSTOMERS, PRODUCTS, SALES, Feed
from martwright.sources.names import quoted
from martwright.sources.scratch import materialize
from martwright.sources.sizes import fits_broadcast, with_size_stats

UNKNOWN_CATEGORY = "Unknown"

# Default values for sales with a missing product or category.
_PLACEHOLDERS = {
    "product_name": "Unknown Product",
    "category_id": "UNKNOWN",
    "category_name": UNKNOWN_CATEGORY,
    "subcategory": "Unknown",
}

_CUSTOMER_COLUMN_RENAMES = {
    "status": "customer_status",
    "is_active": "customer_is_active",
}
# An order with more than 1/N of all rows is a hot key and is never shuffled to a single task.
_MAX_DOMINANT_ORDERS = 1000
# At this digest length, about 1% of ten billion orders have a hash collision.
_DIGEST_BITS = 40

_KEY_COLUMNS = (
    "order_sk",
    "customer_sk",
    "product_sk",
    "order_id",
    "customer_id",
    "product_id",
)
_CUSTOMER_COLUMNS = (
    "customer_name",
    "customer_email",
    "customer_status",
    "customer_is_active",
)
_CATEGORY_COLUMNS = (
    "category_id",
    "category_name",
    "subcategory",
    "brand",
    "cost_price",
    "retail_price",
    "gross_margin_amount",
    "margin_percent",
    "is_discontinued",
    "is_below_reorder_point",
)
_ORDER_COLUMNS = (
    "order_date",
    "order_month",
    "order_quarter",
    "order_year",
    "order_month_num",
    "order_quarter_num",
    "order_day_of_week",
    "order_day_of_year",
    "created_at",
    "order_amount",
    "order_quantity",
    "discount_applied",
    "shipping_cost",
    "net_order_amount",
    "discount_amount",
    "unit_price",
    "discount_was_null",
    "shipping_was_null",
    "payment_method",
    "is_zero_quantity",
    "is_high_discount",
    "is_high_shipping",
)


def sales_enriched(
    sales: DataFrame, customers: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return one denormalized row per sale and combination of matching dimension rows.

    ``sales`` may be a streaming DataFrame.
    """
    dimensions = _select_dimension_columns(customers, products, categories)
    if all(map(fits_broadcast, dimensions)):
        joined = _join_dimensions(sales, *dimensions)
    else:
        # Reduce shuffle size: compact the keys and strip derived values, then restore both.
        join_keys = (CUSTOMERS.key, PRODUCTS.key)
        formulas = sales_formulas(sales.drop(*join_keys))
        narrow = strip_derived_values(
            with_compact_keys(sales, CUSTOMERS, PRODUCTS), formulas
        )
        narrow = _join_dimensions(
            narrow,
            *_select_dimension_columns(
                *_compact_dimension_keys(customers, products, categories)
            ),
        )
        joined = restore_derived_values(narrow, formulas).withColumns(
            {k: expand_key(k) for k in join_keys}
        )
    return joined.fillna(_PLACEHOLDERS).select(
        *_KEY_COLUMNS,
        *_CUSTOMER_COLUMNS,
        "product_name",
        *_CATEGORY_COLUMNS,
        *_ORDER_COLUMNS,
        (F.col("is_high_discount") | F.col("is_high_shipping")).alias(
            "is_flagged_for_review"
        ),
        *(name for name in sales.columns if name not in _KEY_COLUMNS + _ORDER_COLUMNS),
    )


def sales_enriched_sql(
    sales: str,
    customers: str,
    products: str,
    categories: str,
    sales_columns: Sequence[str],
) -> str:
    """Return the SQL for a view equivalent to :func:`sales_enriched` over four named tables."""
    source_exprs = {new: old for old, new in _CUSTOMER_COLUMN_RENAMES.items()}
    source_exprs |= {
        name: f"coalesce({name}, '{value}')" for name, value in _PLACEHOLDERS.items()
    }
    dimension_columns = (*_CUSTOMER_COLUMNS, "product_name", *_CATEGORY_COLUMNS)
    columns = [
        *(f"sale.{name}" for name in _KEY_COLUMNS),
        *(f"{source_exprs.get(name, name)} AS {name}" for name in dimension_columns),
        *(f"sale.{name}" for name in _ORDER_COLUMNS),
        "is_high_discount OR is_high_shipping AS is_flagged_for_review",
        *(
            f"sale.{quoted(name)}"
            for name in sales_columns
            if name not in _KEY_COLUMNS + _ORDER_COLUMNS
        ),
    ]

    def add_keys(table: str, *feeds: Feed) -> str:
        keys = (
            f"{compact_key_sql(feed.key, feed.id_field)} AS _{feed.key}"
            for feed in feeds
        )
        return f"(SELECT *, {', '.join(keys)} FROM {table})"

    # Join on compact keys so that hex keys are shuffled only when a query selects them.
    return f"""
        SELECT {", ".join(columns)}
        FROM {add_keys(sales, CUSTOMERS, PRODUCTS)} sale
        LEFT JOIN {add_keys(customers, CUSTOMERS)} buyer ON buyer._customer_sk = sale._customer_sk
        LEFT JOIN {add_keys(products, PRODUCTS)} product ON product._product_sk = sale._product_sk
        LEFT JOIN {add_keys(categories, PRODUCTS)} category ON category._product_sk = sale._product_sk
    """


def weighted_sales(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    blank_lone_keys: bool = False,
    by_category: bool = True,
    short_keys: bool = False,
) -> DataFrame:
    """Return one narrow, weighted row per sale and category, for use in aggregations.

    Totals need only the number of rows each sale has in :func:`sales_enriched`. Dimension rows
    are therefore counted by key before the join, and only duplicate customer and product keys are
    joined. The cost scales with the number of sales, regardless of duplicate dimension keys.

    Counting distinct orders shuffles every key once per mart. ``blank_lone_keys`` incurs that cost
    only once: it sets ``order_sk`` to null for single-row orders, which are nearly all of them,
    so those rows can be counted without being shuffled.

    With ``by_category=False``, each sale has one row across all categories and no
    ``category_name``. Only duplicate keys are then joined, usually few enough to broadcast.
    With ``short_keys``, ``order_sk`` stays a :func:`compact_key`, which is enough to count orders.
    """
    if blank_lone_keys:
        sales = _flag_possible_duplicates(sales)
    sales = with_compact_keys(sales, SALES, CUSTOMERS, PRODUCTS)
    customers, products, categories = _compact_dimension_keys(
        customers, products, categories
    )
    customer_counts = _find_duplicate_keys(customers, "customer_rows", "customer_sk")
    product_counts = _find_duplicate_keys(products, "product_rows", "product_sk")
    if by_category:
        num_categories = F.count("*").over(Window.partitionBy("product_sk"))
        category_counts = _count_rows_by_key(
            categories, "category_rows", "product_sk", "category_name"
        )
        category_counts = category_counts.withColumn("category_names", num_categories)
        category = [
            F.coalesce("category_name", F.lit(UNKNOWN_CATEGORY)).alias("category_name")
        ]
        is_multi_category = F.col("category_names") > 1
    else:
        category_counts = _find_duplicate_keys(
            categories, "category_rows", "product_sk"
        )
        category, is_multi_category = [], F.lit(False)
    order_key = F.col("order_sk") if short_keys else expand_key("order_sk")
    if blank_lone_keys:
        order_key = F.when(F.col("may_repeat") | is_multi_category, order_key)

    product_lookups = [product_counts, category_counts]
    if not any(map(fits_broadcast, product_lookups)):
        # Join the two lookups first to avoid an extra shuffle of the sales.
        product_lookups = [
            lookup_join(category_counts, product_counts, "product_sk", "full")
        ]
    joined = lookup_join(sales, customer_counts, "customer_sk")
    for counts in product_lookups:
        joined = lookup_join(joined, counts, "product_sk")
    return joined.fillna(1, ["customer_rows", "product_rows", "category_rows"]).select(
        order_key.alias("order_sk"),
        "customer_id",
        "product_id",
        *category,
        "order_date",
        "order_month",
        "order_amount",
        "order_quantity",
        "payment_method",
        F.expr("customer_rows * product_rows * category_rows").alias(WEIGHT_COLUMN),
    )


def _compact_dimension_keys(
    customers: DataFrame, *product_dims: DataFrame
) -> list[DataFrame]:
    compacted = (with_compact_keys(df, PRODUCTS) for df in product_dims)
    return [with_compact_keys(customers, CUSTOMERS), *compacted]


def _select_dimension_columns(
    customers: DataFrame, products: DataFrame, categories: DataFrame
) -> list[DataFrame]:
    return [
        customers.withColumnsRenamed(_CUSTOMER_COLUMN_RENAMES).select(
            "customer_sk", *_CUSTOMER_COLUMNS
        ),
        products.select("product_sk", "product_name"),
        categories.select("product_sk", *_CATEGORY_COLUMNS),
    ]


def _join_dimensions(
    sales: DataFrame, customers: DataFrame, *product_dims: DataFrame
) -> DataFrame:
    if not any(map(fits_broadcast, product_dims)):
        product_dims = (materialize(_full_join_product_dimensions(*product_dims)),)
    joined = fanout_join(sales, customers, "customer_sk")
    for dimension in product_dims:
        joined = fanout_join(joined, dimension, "product_sk")
    return joined


def _full_join_product_dimensions(
    products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Full outer join products and categories to avoid an extra shuffle of the sales.

    Implemented as the union of a left join and an anti join so that hot keys can be split.
    """
    product_keys = products.select("product_sk").distinct()
    unmatched_categories = lookup_join(
        categories, product_keys, "product_sk", "left_anti"
    )
    return union_all(
        [fanout_join(products, categories, "product_sk"), unmatched_categories]
    )


def _flag_possible_duplicates(sales: DataFrame) -> DataFrame:
    """Add a ``may_repeat`` column that is false only for single-row orders.

    Only a digest of each key is shuffled and counted. The few candidate duplicates are then
    shuffled by their full key for an exact check. Other rows and hot keys are not shuffled.
    """
    digest = F.shiftrightunsigned(F.xxhash64("order_sk"), 64 - _DIGEST_BITS)
    hashed = sales.withColumn("_digest", digest)
    duplicates = materialize(
        _count_rows_by_key(hashed, "rows", "_digest").filter(F.col("rows") > 1)
    )
    hot_keys = duplicates.filter(
        F.col("rows") > sales.count() / _MAX_DOMINANT_ORDERS
    ).collect()
    flagged = with_candidate_flag(hashed, duplicates, "_digest", "may_repeat")
    needs_check = F.col("may_repeat") & ~F.col("_digest").isin(
        [value for value, _ in hot_keys]
    )
    row_count = F.count("*").over(Window.partitionBy("order_sk"))
    verified = flagged.filter(needs_check).withColumn("may_repeat", row_count > 1)
    return union_all([verified, flagged.filter(~needs_check)]).drop("_digest")


def _count_rows_by_key(master: DataFrame, name: str, *keys: str) -> DataFrame:
    return master.groupBy(*keys).agg(F.count("*").alias(name))


def _find_duplicate_keys(master: DataFrame, name: str, key: str) -> DataFrame:
    return with_size_stats(
        _count_rows_by_key(master, name, key).filter(F.col(name) > 1)
    )
