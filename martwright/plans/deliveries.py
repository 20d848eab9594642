"""Merge deliveries into silver tables and run the scheduled incremental build.

A delivery is a batch of rows with the same ``load_ts``. The latest version of a key supersedes
all others, so merging a backlog in one pass is equivalent to merging each delivery in order.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.arithmetic import TOTAL_TYPE, zero_if_null
from martwright.functions.dates import day_literal
from martwright.functions.keys import surrogate_key
from martwright.models.catalog import BRONZE, ENRICHED, GOLD, Catalog
from martwright.models.marts import order_count, revenue
from martwright.models.silver import sales_formulas, with_full_keys, with_compact_keys
from martwright.operators.history import append_history, read_versions
from martwright.operators.incremental import incremental_load, refresh_summary
from martwright.operators.joins import union_all
from martwright.operators.merge import (
    high_water_mark,
    latest_per_key,
    rows_after_watermark,
    semi_join,
    upsert,
)
from martwright.plans.build import build_models, write_initial_load
from martwright.plans.checked import run_checks
from martwright.quality.extracts import reconcile, source_columns
from martwright.quality.suite import Check, Report
from martwright.session import parallel_map
from martwright.sources.feeds import DELIVERY_ORDER, FEEDS, SALES, Feed
from martwright.sources.tables import Layout, Table
from martwright.sources.warehouse import Warehouse

BY_MONTH = Layout(partition_by="order_month")
SALES_BY_MONTH = Layout(partition_by="order_month", formulas=sales_formulas)


def read_deliveries(
    catalog: Catalog, feed: Feed, new_fields: Sequence[str] = ()
) -> DataFrame:
    """Read a feed's deliveries with its declared schema, plus any ``new_fields`` present."""
    df = catalog[feed.deliveries]
    added_fields = [
        name for name in new_fields if name in df.columns and name not in feed.fields
    ]
    return df.select(*feed.delivery_schema.names, *added_fields)


def cleaned_deliveries(catalog: Catalog, feed: Feed) -> DataFrame:
    """Return every delivered record version as a cleaned silver row with its ``record_id``."""
    return catalog.cleaner(feed)(read_deliveries(catalog, feed))


def merge_deliveries(
    catalog: Catalog,
    feed: Feed,
    deliveries_df: DataFrame,
    watermark_column: str = "load_ts",
) -> None:
    """Merge rows past the high-water mark of ``watermark_column`` into the feed's silver table.

    If the table does not exist yet, the initial load is written first.
    """
    write_initial_load(catalog, feed)
    incremental_load(
        deliveries_df,
        catalog.table(feed.silver),
        catalog.cleaner(feed),
        feed.key,
        watermark_column,
        delivery_column="load_ts",
        sequence="record_id",
    )
    catalog.refresh([feed.silver])


def scheduled_build(
    catalog: Catalog,
    suite: Iterable[Check] | None = None,
    new_fields: Sequence[str] = (),
) -> Report:
    """Run the scheduled job: :func:`update_models` followed by the data quality checks."""
    update_models(catalog, new_fields)
    return run_checks(catalog, suite)


def update_models(catalog: Catalog, new_fields: Sequence[str] = ()) -> None:
    """Merge pending deliveries into silver and rebuild the marts.

    Each silver table acts as its own checkpoint, so the same call handles the initial load,
    incremental runs and recovery from an interruption between tables. ``new_fields`` lists fields
    added by the source; each is added to the silver schema of every feed that delivers it.
    """
    is_initialized = all(catalog.table(feed.silver).exists() for feed in FEEDS)
    if not is_initialized and catalog.settings.raw_loaded_at is None:
        raise ValueError(
            "a first run needs raw_loaded_at, or it would skip all past deliveries"
        )

    def merge_feed(feed: Feed) -> None:
        merge_deliveries(catalog, feed, read_deliveries(catalog, feed, new_fields))

    build_models(catalog, [model.name for model in BRONZE])
    parallel_map(catalog.spark, merge_feed, FEEDS)
    build_models(catalog, [ENRICHED, *(model.name for model in GOLD)])


def preview_merge(catalog: Catalog, feed: Feed, columns: Sequence[str]) -> DataFrame:
    """Dry-run the merge and return the key and ``columns`` of the resulting silver table."""
    target_df = catalog[feed.silver]
    new_df = rows_after_watermark(
        cleaned_deliveries(catalog, feed), target_df, "load_ts"
    )
    target_df = with_compact_keys(target_df, feed)
    new_df = with_compact_keys(new_df, feed)
    updates_df = new_df.select(feed.key, *dict.fromkeys([*DELIVERY_ORDER, *columns]))
    merged_df = upsert(
        target_df.select(feed.key, *columns), updates_df, feed.key, DELIVERY_ORDER
    )
    return with_full_keys(merged_df, feed)


def audit_against_extract(
    catalog: Catalog, feed: Feed, archived_before: date
) -> DataFrame:
    """Reconcile a silver table, with all deliveries merged, against the feed's later extract.

    Sales dated before ``archived_before`` are no longer in the source. Nothing is written.
    """
    extract_df = catalog.cleaner(feed)(catalog[feed.extract].select(*feed.fields))
    columns = source_columns(feed, extract_df)
    is_archived = (
        F.col("order_date") < day_literal(archived_before) if feed is SALES else None
    )
    return reconcile(
        feed, preview_merge(catalog, feed, columns), extract_df, columns, is_archived
    )


def audit_merge(catalog: Catalog, feed: Feed) -> DataFrame:
    """Count the rows in each delivery that a merge would skip, supersede, update or insert.

    The four counts sum to the number of rows delivered.
    """
    target_df = catalog[feed.silver]
    source_df = read_deliveries(catalog, feed)
    key = surrogate_key(feed.key_fields, catalog.settings.sk_delimiter)
    is_eligible = F.isnotnull(feed.id_field) & (
        F.col("load_ts") > high_water_mark(target_df, "load_ts")
    )
    versions_df = source_df.select("load_ts", F.when(is_eligible, key).alias(feed.key))
    matched_df = semi_join(
        target_df, source_df.select(key.alias(feed.key)).distinct(), feed.key
    )
    # Existing keys get a null load_ts, so they sort before every delivery.
    combined_df = union_all([versions_df, matched_df.select(feed.key)])
    is_first = F.row_number().over(Window.partitionBy(feed.key).orderBy("load_ts")) == 1
    is_merged = F.isnotnull(feed.key)
    row_count = F.col("count")
    return (
        combined_df.groupBy(feed.key, "load_ts")
        .count()
        .withColumn("is_first", is_first)
        .filter(F.isnotnull("load_ts"))
        .groupBy("load_ts")
        .agg(
            F.sum(row_count).alias("rows_delivered"),
            F.sum(F.when(is_merged, 0).otherwise(row_count)).alias("rows_skipped"),
            F.sum(F.when(is_merged, row_count - 1).otherwise(0)).alias(
                "rows_superseded"
            ),
            F.count_if(is_merged & ~F.col("is_first")).alias("keys_updated"),
            F.count_if(is_merged & F.col("is_first")).alias("keys_inserted"),
        )
    )


def track_history(
    catalog: Catalog,
    feed: Feed,
    tracked_columns: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Append delivered changes in ``tracked_columns`` to a feed's history and return all versions.

    The initial load is deduplicated by ID, keeping the row with the highest ``order_by`` values,
    or the highest ``tracked_columns`` values if ``order_by`` is empty.
    """
    history_table = catalog.warehouse.table("silver", f"{feed.file_kind}_history")
    if not history_table.exists():
        initial_df = catalog.compute(feed.silver)
        if order_by:
            initial_df = latest_per_key(initial_df, feed.id_field, order_by)
        append_history(history_table, initial_df, feed.id_field, tracked_columns)
    append_history(
        history_table, cleaned_deliveries(catalog, feed), feed.id_field, tracked_columns
    )
    return read_versions(history_table.read(), feed.id_field, tracked_columns)


def monthly_revenue_table(warehouse: Warehouse) -> Table:
    return warehouse.table("gold", "monthly_revenue", BY_MONTH)


def restate_monthly_revenue(sales: Table, summary: Table) -> DataFrame:
    """Refresh the months in ``summary`` affected by merges and return those that changed."""
    before_df = (
        summary.read()
        if summary.exists()
        else _monthly_totals(sales.read(partitions=()))
    )
    refresh_summary(summary, sales, _monthly_totals)
    combined_df = union_all(
        df.withColumnsRenamed(
            {"revenue": f"revenue_{suffix}", "orders": f"orders_{suffix}"}
        )
        for suffix, df in {"before": before_df, "after": summary.read()}.items()
    )
    old_revenue = zero_if_null(F.max("revenue_before"))
    new_revenue = zero_if_null(F.max("revenue_after"))
    return (
        combined_df.groupBy("order_month")
        .agg(
            old_revenue.alias("revenue_before"),
            new_revenue.alias("revenue_after"),
            (new_revenue - old_revenue).cast(TOTAL_TYPE).alias("revenue_change"),
            zero_if_null(F.max("orders_before")).alias("orders_before"),
            zero_if_null(F.max("orders_after")).alias("orders_after"),
        )
        .filter("revenue_change != 0 OR orders_before != orders_after")
    )


def _monthly_totals(sales: DataFrame) -> DataFrame:
    if SALES.id_field in sales.columns:
        sales = with_compact_keys(sales, SALES)
    return sales.groupBy("order_month").agg(
        zero_if_null(revenue(sales)).alias("revenue"), order_count().alias("orders")
    )
