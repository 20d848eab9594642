"""The four source feeds. All fields arrive as strings, with no constraints enforced."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from martwright.functions.arithmetic import FRACTION_TYPE, MONEY_TYPE, PERCENT_TYPE

TEXT = StringType()

# Accepted values for the three enumerated fields.
PAYMENT_METHODS = ("credit_card", "debit_card", "paypal", "bank_transfer")
CUSTOMER_STATUSES = ("active", "cancelled")
CATEGORY_NAMES = ("Electronics", "Clothing", "Home & Garden", "Sports", "Books")

# Sort columns that order the delivered versions of a row from oldest to latest.
DELIVERY_ORDER = ("load_ts", "record_id")


@dataclass(frozen=True, eq=False)
class Feed:
    """The schema, keys and table names of a source feed.

    Attributes:
        file_kind: File name prefix of the feed's CSV files.
        raw: Table holding the initial load.
        deliveries: Table of incremental rows, with ``record_id`` and ``load_ts``.
        extract: Table holding a later full snapshot of the source, without load metadata.
        bronze: View that adds a load timestamp to the raw table.
        silver: Cleaned table.
        key: Surrogate key of the cleaned table.
        key_fields: Fields hashed into the surrogate key. Rows missing the first are invalid.
        fields: Field names in file order, mapped to their target data types.
        version_order: Cleaned columns used to deduplicate an extract. The row with the greatest
            values is treated as the latest for its key. Later columns are tiebreakers.
    """

    file_kind: str
    raw: str
    deliveries: str
    extract: str
    bronze: str
    silver: str
    key: str
    key_fields: tuple[str, ...]
    fields: Mapping[str, DataType]
    version_order: tuple[str, ...]

    @property
    def id_field(self) -> str:
        return self.key_fields[0]

    @property
    def text_fields(self) -> list[str]:
        return [name for name, data_type in self.fields.items() if data_type == TEXT]

    @property
    def typed_fields(self) -> dict[str, DataType]:
        return {
            name: data_type
            for name, data_type in self.fields.items()
            if data_type != TEXT
        }

    @property
    def delivery_schema(self) -> StructType:
        metadata_fields = [
            StructField("record_id", LongType()),
            StructField("load_ts", TimestampNTZType()),
        ]
        return StructType(
            metadata_fields + [StructField(name, TEXT) for name in self.fields]
        )


SALES = Feed(
    file_kind="sales_fact",
    raw="raw_sales_fact",
    deliveries="sales_deliveries",
    extract="extract_sales_fact",
    bronze="bronze_sales",
    silver="silver_sales",
    key="order_sk",
    key_fields=("order_id",),
    fields={
        "order_id": TEXT,
        "product_id": TEXT,
        "customer_id": TEXT,
        "order_date": DateType(),
        "order_amount": MONEY_TYPE,
        "order_quantity": LongType(),
        "payment_method": TEXT,
        "discount_applied": FRACTION_TYPE,
        "shipping_cost": MONEY_TYPE,
        "created_at": TimestampNTZType(),
    },
    version_order=(
        "created_at",
        "order_amount",
        "order_date",
        "order_quantity",
        "discount_applied",
        "shipping_cost",
        "payment_method",
        "customer_id",
        "product_id",
    ),
)

CUSTOMERS = Feed(
    file_kind="customer",
    raw="raw_customers",
    deliveries="customer_deliveries",
    extract="extract_customers",
    bronze="bronze_customers",
    silver="silver_customers",
    key="customer_sk",
    key_fields=("customer_id",),
    fields={
        "customer_id": TEXT,
        "customer_name": TEXT,
        "customer_email": TEXT,
        "start_date": DateType(),
        "end_date": DateType(),
        "status": TEXT,
    },
    version_order=(
        "valid_from",
        "valid_to",
        "status",
        "customer_email",
        "customer_name",
    ),
)

PRODUCTS = Feed(
    file_kind="product",
    raw="raw_products",
    deliveries="product_deliveries",
    extract="extract_products",
    bronze="bronze_products",
    silver="silver_products",
    key="product_sk",
    key_fields=("product_id",),
    fields={"product_id": TEXT, "product_name": TEXT, "product_category_id": TEXT},
    version_order=("product_name", "product_category_id"),
)

CATEGORIES = Feed(
    file_kind="product_category",
    raw="raw_product_category",
    deliveries="category_deliveries",
    extract="extract_product_category",
    bronze="bronze_product_category",
    silver="silver_product_category",
    key="product_category_sk",
    key_fields=("product_id", "category_id"),
    fields={
        "product_id": TEXT,
        "category_id": TEXT,
        "category_name": TEXT,
        "subcategory": TEXT,
        "brand": TEXT,
        "supplier_id": TEXT,
        "cost_price": MONEY_TYPE,
        "retail_price": MONEY_TYPE,
        "margin_percent": PERCENT_TYPE,
        "stock_level": LongType(),
        "reorder_point": LongType(),
        "discontinued": TEXT,
        "launch_date": DateType(),
        "last_updated": DateType(),
    },
    version_order=("last_updated", "category_name", "cost_price", "retail_price"),
)

MASTER_FEEDS = (CUSTOMERS, PRODUCTS, CATEGORIES)
FEEDS = (SALES, *MASTER_FEEDS)
FEED_BY_SILVER_TABLE = {feed.silver: feed for feed in FEEDS}
