"""Aggregates maintained incrementally from streams. Each job returns its updated table.

A new version of an order must retract the previous one from the totals, which streaming
aggregations cannot do. A narrow ledger table therefore stores the current version of each order,
and each micro-batch adds the latest versions and subtracts the ledger rows they supersede. The
totals are committed before the ledger is updated, so an interrupted batch is always safe to retry.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.arithmetic import (
    MONEY_TYPE,
    TOTAL_TYPE,
    zero_if_null,
    safe_divide,
)
from martwright.models.catalog import Catalog
from martwright.models.marts import value_tier
from martwright.operators.incremental import merge_versions, merging_versions
from martwright.operators.joins import union_all, union_labelled
from martwright.operators.merge import apply_changes, semi_join
from martwright.plans.deliveries import BY_MONTH
from martwright.quality.row_rules import count_delivery_violations
from martwright.settings import Settings
from martwright.sources.feeds import CUSTOMERS, DELIVERY_ORDER, PRODUCTS, SALES, Feed
from martwright.sources.scratch import materialized
from martwright.sources.tables import Table
from martwright.streaming.sinks import for_each_batch, no_rows, replace_once

_DAY_LEDGER = ("order_sk", "order_month", "order_date", "order_amount")
_SPEND_LEDGER = ("order_sk", "order_month", "customer_id", "order_amount")
_STATUS_LEDGER = ("customer_sk", "customer_id", "is_active")


def track_daily_revenue(deliveries: DataFrame, catalog: Catalog) -> DataFrame:
    """Update daily revenue, order count and average order value from the latest order versions."""
    ledger = catalog.warehouse.table("state", "order_days", BY_MONTH)
    target = catalog.warehouse.table("gold", "live_daily_revenue")

    def clean_batch(batch: DataFrame) -> DataFrame:
        return catalog.cleaner(SALES)(batch).select(*_DAY_LEDGER, *DELIVERY_ORDER)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with _ledger_transaction(ledger, clean_batch(batch)) as entries:
            replace_once(
                target, batch_id, _sum_days(target.read(), _day_changes(entries))
            )

    target.create_if_missing(
        lambda: _sum_days(
            _day_changes(_signed_entries(clean_batch(no_rows(deliveries))))
        )
    )
    for_each_batch(
        deliveries, catalog.warehouse.checkpoint("track_daily_revenue"), process_batch
    )
    return target.read().drop("priced_orders")


def track_customer_segments(
    sales: DataFrame, customers: DataFrame, catalog: Catalog
) -> DataFrame:
    """Update customer status, order count, spend and value tier from silver and both streams.

    Spend for unmatched customer IDs is retained and appears once the customer record arrives.
    """
    ledger = catalog.warehouse.table("state", "order_spend", BY_MONTH)
    accounts = catalog.warehouse.table("state", "account_status")
    target = catalog.warehouse.table("gold", "live_customer_segments")

    def clean_batch(
        batch: DataFrame, feed: Feed, columns: tuple[str, ...]
    ) -> DataFrame:
        feed_rows = batch.filter(F.col("feed") == feed.deliveries).select(
            *feed.delivery_schema.names
        )
        return catalog.cleaner(feed)(feed_rows).select(*columns, *DELIVERY_ORDER)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        customer_updates = clean_batch(batch, CUSTOMERS, _STATUS_LEDGER)
        merge_versions(accounts, customer_updates, CUSTOMERS.key, *DELIVERY_ORDER)
        changed_ids = customer_updates.select("customer_id").distinct()
        statuses = semi_join(accounts.read(), changed_ids, "customer_id")

        with (
            _ledger_transaction(
                ledger, clean_batch(batch, SALES, _SPEND_LEDGER)
            ) as entries,
            materialized(_tier_changes(entries, statuses)) as changes,
        ):
            existing = target.read()
            affected_ids = changes.select("customer_id").distinct()
            affected_rows = semi_join(existing, affected_ids, "customer_id")
            updated = _sum_tiers(catalog.settings, affected_rows, changes)
            replace_once(
                target,
                batch_id,
                apply_changes(existing, updated, "customer_id", affected_ids),
            )

    def build_initial_tiers() -> DataFrame:
        return _sum_tiers(
            catalog.settings,
            _tier_changes(_signed_entries(ledger.read()), accounts.read()),
        )

    ledger.create_if_missing(lambda: catalog[SALES.silver].select(*_SPEND_LEDGER))
    accounts.create_if_missing(
        lambda: catalog[CUSTOMERS.silver].select(*_STATUS_LEDGER)
    )
    target.create_if_missing(build_initial_tiers)
    combined = union_labelled(
        "feed", {SALES.deliveries: sales, CUSTOMERS.deliveries: customers}
    )
    for_each_batch(
        combined, catalog.warehouse.checkpoint("track_customer_segments"), process_batch
    )
    return target.read().filter(F.isnotnull("is_active"))


def monitor_quality(deliveries: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the invalid and late-arriving sales rows in each delivery."""
    target = catalog.warehouse.table("quality", "delivery_faults")
    products = catalog[PRODUCTS.silver]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        combined = union_all(
            [target.read(), count_delivery_violations(batch, products)]
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in combined.columns if name != "load_ts"
        )
        replace_once(target, batch_id, combined.groupBy("load_ts").agg(*sum_exprs))

    target.create_if_missing(
        lambda: count_delivery_violations(no_rows(deliveries), products)
    )
    for_each_batch(
        deliveries, catalog.warehouse.checkpoint("monitor_quality"), process_batch
    )
    return target.read()


@contextmanager
def _ledger_transaction(ledger: Table, batch: DataFrame) -> Iterator[DataFrame]:
    """Yield signed entries for a batch of order versions, then merge the batch into the ledger."""
    with merging_versions(
        ledger, batch, SALES.key, *DELIVERY_ORDER, needed=batch.columns
    ) as changes:
        yield _signed_entries(*changes)


def _signed_entries(
    additions: DataFrame, retractions: DataFrame | None = None
) -> DataFrame:
    """Return ledger rows with a ``sign`` column: 1 for additions and -1 for retractions."""
    added = additions.withColumn("sign", F.lit(1))
    return (
        added
        if retractions is None
        else union_all([added, retractions.withColumn("sign", F.lit(-1))])
    )


def _signed_amount() -> Column:
    return F.col("sign") * F.col("order_amount")


def _day_changes(entries: DataFrame) -> DataFrame:
    return entries.filter(F.isnotnull("order_date")).select(
        "order_date",
        _signed_amount().alias("total_revenue"),
        F.col("sign").alias("total_orders"),
        F.when(F.isnull("order_amount"), 0)
        .otherwise(F.col("sign"))
        .alias("priced_orders"),
    )


def _sum_days(*dfs: DataFrame) -> DataFrame:
    revenue = F.sum("total_revenue").cast(TOTAL_TYPE)
    priced_orders = F.sum("priced_orders")
    return (
        union_all(dfs)
        .groupBy("order_date")
        .agg(
            F.when(priced_orders > 0, revenue).alias("total_revenue"),
            F.sum("total_orders").alias("total_orders"),
            safe_divide(revenue, priced_orders, MONEY_TYPE).alias("avg_order_value"),
            priced_orders.alias("priced_orders"),
        )
        .filter(F.col("total_orders") > 0)
    )


def _tier_changes(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build tier deltas. ``accounts`` must contain all rows for IDs whose status is updated."""
    # Duplicate rows of an order all contribute to spend but count as a single order.
    orders = entries.groupBy(
        "customer_id", "order_sk", F.col("sign").alias("total_orders")
    ).agg(F.sum(_signed_amount()).alias("total_purchase_amount"))
    statuses = accounts.select(
        "customer_id",
        "is_active",
        F.col("is_active").eqNullSafe(True).alias("is_active_now"),
    )
    return union_all([orders, statuses]).filter(F.isnotnull("customer_id"))


def _sum_tiers(settings: Settings, *dfs: DataFrame) -> DataFrame:
    return (
        union_all(dfs)
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.max("is_active_now"), F.max("is_active")).alias("is_active"),
            zero_if_null(F.sum("total_orders")).alias("total_orders"),
            zero_if_null(F.sum("total_purchase_amount"))
            .cast(TOTAL_TYPE)
            .alias("total_purchase_amount"),
        )
        .withColumn("customer_tier", value_tier("total_purchase_amount", settings))
    )
