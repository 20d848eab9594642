"""Row-level validation rules for sales, used for quarantining and monitoring."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.arithmetic import zero_if_null
from martwright.functions.dates import utc_timestamp
from martwright.models.silver import trim_and_cast_fields
from martwright.operators.joins import lookup_join
from martwright.sources.feeds import PAYMENT_METHODS, SALES

LATE_AFTER_DAYS = 7


def with_failed_columns(raw_sales: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``failed_columns``, a comma-separated list of the columns that fail validation.

    The value is empty for valid rows. The raw columns are returned unchanged.
    """
    violation_conditions = _violation_conditions(utc_timestamp(as_of).cast("date"))
    failed_columns = F.concat_ws(
        ",",
        *(
            F.when(is_violated, name)
            for name, is_violated in violation_conditions.items()
        ),
    )
    typed_sales = trim_and_cast_fields(
        SALES, raw_sales.withColumn("_delivered", F.struct(*raw_sales.columns))
    )
    return typed_sales.select("_delivered.*", failed_columns.alias("failed_columns"))


def count_delivery_violations(
    deliveries: DataFrame, products: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Count the sales rows with each violation type per ``load_ts``. A row may have several."""
    known_products = products.select(
        "product_id", F.lit(True).alias("is_known")
    ).distinct()
    load_date = F.col("load_ts").cast("date")
    violation_conditions = _violation_conditions(load_date)
    metric_conditions = {
        "null_order_ids": violation_conditions["order_id"],
        "bad_dates": violation_conditions["order_date"],
        "bad_amounts": violation_conditions["order_amount"],
        "bad_payments": violation_conditions["payment_method"],
        "unknown_products": F.isnotnull("product_id") & F.isnull("is_known"),
        "late_rows": F.datediff(load_date, "order_date") > late_after_days,
    }
    return (
        lookup_join(
            trim_and_cast_fields(SALES, deliveries), known_products, "product_id"
        )
        .groupBy("load_ts")
        .agg(
            F.count("*").alias("total_rows"),
            *(
                F.count_if(is_violated).alias(name)
                for name, is_violated in metric_conditions.items()
            ),
        )
    )


def _violation_conditions(as_of_date: Column) -> dict[str, Column]:
    rules = {
        "order_id": F.isnotnull("order_id"),
        "product_id": F.isnotnull("product_id"),
        "customer_id": F.isnotnull("customer_id"),
        "order_date": F.col("order_date") <= as_of_date,
        "order_amount": F.col("order_amount") > 0,
        "order_quantity": F.isnotnull("order_quantity"),
        "payment_method": F.col("payment_method").isin(*PAYMENT_METHODS),
        "discount_applied": zero_if_null("discount_applied").between(0, 1),
        "shipping_cost": zero_if_null("shipping_cost") >= 0,
    }
    return {column: ~is_valid.eqNullSafe(True) for column, is_valid in rules.items()}
