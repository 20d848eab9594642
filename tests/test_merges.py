from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martwright.functions.dates import utc_timestamp
from martwright.models.catalog import Catalog
from martwright.operators.history import append_history, read_versions
from martwright.operators.incremental import (
    incremental_load,
    merge_into,
    merge_versions,
)
from martwright.operators.joins import lookup_join
from martwright.operators.merge import rows_after_watermark, upsert, upsert_new_columns
from martwright.plans.deliveries import (
    BY_MONTH,
    read_deliveries,
    merge_deliveries,
    monthly_revenue_table,
    restate_monthly_revenue,
)
from martwright.queries.context import INITIAL_LOAD_SETTINGS, create_lazy_catalog
from martwright.queries.expected import expected_sql
from martwright.sources.feeds import CATEGORIES, CUSTOMERS
from tests.made_up import DELIVERY_TIMES
from tests.support import assert_matches_sql, assert_rows, row_multiset, stopping_at

TIMESTAMPED_SCHEMA = "key string, value int, load_ts timestamp_ntz"
ORDERS_SCHEMA = "order_sk string, order_month date, order_amount decimal(18,2)"
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def at(hour):
    return datetime(2025, 1, 1, hour)


def unchanged(rows):
    return rows


def filter_delivery(deliveries_df, load_ts):
    return deliveries_df.filter(F.col("load_ts") == utc_timestamp(load_ts))


@pytest.fixture
def target(frame):
    return frame(TIMESTAMPED_SCHEMA, ("A", 1, at(10)), ("B", 2, at(11)))


@pytest.fixture
def source(frame):
    return frame(
        TIMESTAMPED_SCHEMA,
        ("B", 20, at(12)),
        ("C", 3, at(11)),
        ("D", 4, at(13)),
        ("E", 5, None),
    )


def test_watermark_filter_keeps_only_strictly_later_rows(source, target):
    def get_keys_after_watermark(target_df, *columns):
        return sorted(
            row.key
            for row in rows_after_watermark(source, target_df, *columns).collect()
        )

    assert get_keys_after_watermark(target, "load_ts") == ["B", "D"]
    assert get_keys_after_watermark(
        target.withColumnRenamed("load_ts", "seen"), "load_ts", "seen"
    ) == ["B", "D"]
    assert get_keys_after_watermark(target.limit(0), "load_ts") == ["B", "C", "D"]
    assert get_keys_after_watermark(None, "load_ts") == ["B", "C", "D", "E"]


def test_upsert_replaces_all_matching_rows_and_never_matches_null_keys(frame):
    target_df = frame(
        "key string, value int", ("A", 1), ("A", 1), ("B", 2), ("B", 3), (None, 4)
    )
    updates_df = frame(
        "key string, value int, extra int", ("B", None, 0), (None, 5, 0), (None, 6, 0)
    )
    assert_rows(
        upsert(target_df, updates_df, "key"),
        [("A", 1), ("A", 1), ("B", None), (None, 4), (None, 5), (None, 6)],
    )


def test_upsert_requires_ordering_for_duplicate_update_keys(frame, target):
    updates_df = frame(TIMESTAMPED_SCHEMA, ("A", 8, at(12)), ("A", 7, at(13)))
    with pytest.raises(PySparkException, match="repeated key"):
        upsert(target, updates_df, "key").collect()
    assert_rows(
        upsert(target, updates_df, "key", "load_ts").drop("load_ts"),
        [("A", 7), ("B", 2)],
    )


def test_schema_evolution_appends_columns_and_preserves_existing_values_and_types(
    frame,
):
    target_df = frame(
        "key string, value bigint, note string", ("A", 1, "a"), ("B", 2, "b")
    )
    updates_df = frame(
        "channel string, key string, value int", ("web", "B", 20), ("app", "C", 3)
    )
    merged_df = upsert_new_columns(target_df, updates_df, "key")
    assert merged_df.dtypes == [*target_df.dtypes, ("channel", "string")]
    assert_rows(
        merged_df, [("A", 1, "a", None), ("B", 20, "b", "web"), ("C", 3, None, "app")]
    )


def test_lookup_join_rejects_mismatched_key_types(frame):
    with pytest.raises(ValueError, match="different types"):
        lookup_join(frame("key int", [1]), frame("key bigint", [1]), "key")


def test_incremental_load_is_atomic_and_idempotent(source, target, warehouse):
    table = warehouse.table("silver", "t")
    incremental_load(target, table, unchanged, "key")
    with stopping_at("t"):
        incremental_load(source, table, unchanged, "key")
    assert row_multiset(table.read()) == row_multiset(target)

    for _ in range(2):
        incremental_load(source, table, unchanged, "key")
        assert_rows(table.read().drop("load_ts"), [("A", 1), ("B", 20), ("D", 4)])
        assert table.version() == 2

    incremental_load(source, table, unchanged, "key", full_refresh=True)
    assert row_multiset(table.read()) == row_multiset(source)


def test_sequential_delivery_merges_match_single_backlog_merge(
    spark, awkward_dir, warehouse
):
    catalog = Catalog(spark, awkward_dir, warehouse, INITIAL_LOAD_SETTINGS)
    for load_ts in DELIVERY_TIMES:
        merge_deliveries(
            catalog,
            CATEGORIES,
            filter_delivery(read_deliveries(catalog, CATEGORIES), load_ts),
        )
    merged_df = catalog[CATEGORIES.silver]
    assert_matches_sql(merged_df, expected_sql("merge_product_category"), awkward_dir)


def test_merge_rewrites_only_affected_month_partitions(frame, warehouse):
    sales = warehouse.table("silver", "t", BY_MONTH)
    totals = monthly_revenue_table(warehouse)
    sales.replace(
        frame(ORDERS_SCHEMA, ("A", JANUARY, Decimal(1)), ("B", FEBRUARY, Decimal(2)))
    )
    restate_monthly_revenue(sales, totals)
    january_partitions = [
        table.partitions()["order_month=2024-01-01"] for table in (sales, totals)
    ]

    merge_into(sales, frame(ORDERS_SCHEMA, ("B", MARCH, Decimal(5))), "order_sk")
    changes_df = restate_monthly_revenue(sales, totals)

    assert_rows(changes_df, [(FEBRUARY, 2, 0, -2, 1, 0), (MARCH, 0, 5, 5, 0, 1)])
    assert_rows(totals.read(), [(JANUARY, 1, 1), (MARCH, 5, 1)])
    assert [
        table.partitions()["order_month=2024-01-01"] for table in (sales, totals)
    ] == january_partitions
    assert restate_monthly_revenue(sales, totals).isEmpty()
    assert totals.version() == 2


def test_incremental_load_requires_tiebreaker_and_counts_superseded_rows(
    frame, target, warehouse
):
    table = warehouse.table("silver", "t")
    tied_rows = [("A", value, at(12)) for value in (7, 9, 8)]
    table.replace(target)
    with pytest.raises(PySparkException, match="repeated key"):
        incremental_load(frame(TIMESTAMPED_SCHEMA, *tied_rows), table, unchanged, "key")
    superseded_count = incremental_load(
        frame(TIMESTAMPED_SCHEMA, *tied_rows),
        table,
        unchanged,
        "key",
        version_order="value",
    )
    assert superseded_count == 2
    assert_rows(table.read().drop("load_ts"), [("A", 9), ("B", 2)])


def test_interleaved_batch_and_stream_merges_keep_latest_version(
    frame, target, warehouse
):
    table = warehouse.table("silver", "t")
    sequenced_schema = f"{TIMESTAMPED_SCHEMA}, number int"
    table.replace(target)
    batch_df = frame(
        sequenced_schema,
        ("A", 300, at(15), 5),
        ("B", 300, at(15), 6),
        ("C", 300, at(15), 7),
    )
    incremental_load(batch_df, table, unchanged, "key", sequence="number")
    late_rows = [("A", 200, at(13), 9), ("B", 200, at(15), 4), ("C", 400, at(15), 8)]
    merge_versions(
        table,
        frame(sequenced_schema, *late_rows, ("D", 1, at(18), 1)),
        "key",
        "load_ts",
        "number",
    )
    stale_batch_df = frame(sequenced_schema, ("D", 2, at(17), 2))
    incremental_load(stale_batch_df, table, unchanged, "key", sequence="number")
    assert_rows(
        table.read().drop("load_ts"), [("A", 300), ("B", 300), ("C", 400), ("D", 1)]
    )

    incremental_load(target, table, unchanged, "key", full_refresh=True)
    assert row_multiset(table.read()) == row_multiset(target)


def test_history_is_consistent_with_late_and_duplicate_deliveries(
    spark, awkward_dir, warehouse
):
    catalog = create_lazy_catalog(spark, awkward_dir)
    history = warehouse.table("silver", "history")
    tracked_columns = ("status", "customer_email")
    deliveries_df = catalog.cleaner(CUSTOMERS)(read_deliveries(catalog, CUSTOMERS))
    latest_delivery_df = filter_delivery(deliveries_df, DELIVERY_TIMES[-1])
    for batch_df in (latest_delivery_df, catalog[CUSTOMERS.silver], deliveries_df):
        append_history(history, batch_df, "customer_id", tracked_columns)
    version = history.version()
    append_history(history, deliveries_df, "customer_id", tracked_columns)

    assert history.version() == version
    versions_df = read_versions(history.read(), "customer_id", tracked_columns)
    assert_matches_sql(
        versions_df, expected_sql("customer_status_history"), awkward_dir
    )
