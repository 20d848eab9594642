"""Test shuffle and write volumes when tables are too large to broadcast."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright.learning.anomalies import MEASURES, score_order_anomalies
from martwright.models import enriched
from martwright.models.catalog import ENRICHED, SALES_LAYOUT, Catalog
from martwright.models.enriched import sales_enriched, weighted_sales
from martwright.operators import screening
from martwright.operators.incremental import merge_into, merge_versions
from martwright.operators.joins import lookup_join
from martwright.operators.merge import (
    apply_changes,
    filter_by_running_watermark,
    semi_join,
)
from martwright.plans.build import build_models
from martwright.plans.deliveries import (
    audit_against_extract,
    read_deliveries,
    merge_deliveries,
    preview_merge,
)
from martwright.quality import profile
from martwright.quality.extracts import reconcile
from martwright.quality.standard_suite import standard_suite
from martwright.quality.suite import Tally, count_violations
from martwright.queries import diagnostics, merges, models
from martwright.queries.context import (
    INITIAL_LOAD_SETTINGS,
    create_lazy_catalog,
    create_warehouse_catalog,
)
from martwright.sources.feeds import MASTER_FEEDS, SALES
from martwright.sources.scratch import materialize
from martwright.sources.tables import Layout
from tests.made_up import make_sale, write_tables
from tests.support import (
    row_multiset,
    configured,
    executed_plan,
    collect_shuffle_metrics,
    shuffles_of_writes,
)

ROW_COUNT = 5000


@pytest.fixture(autouse=True)
def no_broadcast(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def stored(spark):
    """Return a merge target with two rows per key, including a null key."""
    return spark.range(ROW_COUNT).selectExpr(
        "string(nullif(id DIV 2, 7)) AS key", "id AS value"
    )


@pytest.fixture
def changes(spark):
    """Return a change set in which half of the keys are new and one is null."""
    return spark.range(-100, 100).selectExpr(
        "string(nullif(id, 7)) AS key", "-id AS value"
    )


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    """Write a synthetic retail dataset with one incremental batch that corrects every tenth order."""
    customers = [
        {"customer_id": f"C{n:09d}", "customer_name": f"Buyer {n}"} for n in range(97)
    ]
    products = [{"product_id": f"P{n:09d}"} for n in range(31)]
    orders = [
        make_sale(
            f"ORD-{n:09d}",
            customer_id=customers[n % 97]["customer_id"],
            order_date=f"2024-0{n % 3 + 1}-0{n % 7 + 3}",
            discount_applied=f"0.{n % 6}",
            **products[n % 31],
        )
        for n in range(2000)
    ]
    correction = {"load_ts": datetime(2025, 1, 13, 6), "order_amount": "7"}
    tables = {
        "raw_sales_fact": orders,
        "raw_customers": customers,
        "raw_products": products,
        "raw_product_category": products,
        "sales_deliveries": [
            orders[n] | correction | {"record_id": n} for n in range(0, 2000, 10)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture(scope="module")
def sales(spark, shop_dir):
    return materialize(create_lazy_catalog(spark, shop_dir)["silver_sales"])


@pytest.fixture(scope="module")
def masters(spark, shop_dir):
    return create_lazy_catalog(spark, shop_dir).several(
        *(feed.silver for feed in MASTER_FEEDS)
    )


def get_max_shuffle_rows(shuffles):
    return max(shuffle.rows for shuffle in shuffles)


def get_max_mean_row_size(shuffles, column):
    """Return the largest mean row size, in bytes, among the shuffles that include ``column``."""
    return max(
        shuffle.bytes / shuffle.rows
        for shuffle in shuffles
        if column in shuffle.columns
    )


def on_disk(shuffles):
    return sum(shuffle.on_disk for shuffle in shuffles)


def get_table_size_bytes(table):
    return sum(
        file.stat().st_size for file in Path(table.folder.path).rglob("*.parquet")
    )


def test_merge_joins_only_candidate_target_rows(stored, changes):
    merged = apply_changes(stored, changes, "key")
    matched = semi_join(stored, changes, "key")
    assert (
        get_max_shuffle_rows(
            collect_shuffle_metrics(merged) + collect_shuffle_metrics(matched)
        )
        < ROW_COUNT / 10
    )
    assert row_multiset(merged) == row_multiset(
        stored.join(changes, "key", "left_anti").union(changes)
    )
    assert row_multiset(matched) == row_multiset(
        stored.join(changes, "key", "left_semi")
    )


def test_merge_is_exact_with_saturated_or_empty_bloom_filter(
    stored, changes, monkeypatch
):
    monkeypatch.setattr(screening, "_MAX_BLOCKS", 1)
    merged = apply_changes(stored, changes, "key")
    assert row_multiset(merged) == row_multiset(
        stored.join(changes, "key", "left_anti").union(changes)
    )
    assert row_multiset(
        apply_changes(stored, changes.filter(F.lit(False)), "key")
    ) == row_multiset(stored)


def test_sales_clustering_omits_derived_values_from_shuffle_losslessly(
    sales, warehouse
):
    overrides = {
        "order_sk": F.lit("own key"),
        "unit_price": F.lit(None),
        "order_year": F.lit(1),
    }
    df = sales.union(sales.filter("order_day_of_year = 9").withColumns(overrides))
    table = warehouse.table("silver", "t", SALES_LAYOUT)
    with shuffles_of_writes() as shuffles:
        table.replace(df)
    assert get_max_mean_row_size(shuffles, "order_id") < 330
    assert table.read().dtypes == sales.dtypes
    assert row_multiset(table.read()) == row_multiset(df) != row_multiset(sales)


def test_streaming_merge_compresses_each_version_below_raw_hex_key_size(
    spark, warehouse
):
    table = warehouse.table("silver", "t")
    df = spark.range(ROW_COUNT, numPartitions=1).selectExpr(
        "md5(string(id)) AS key", "0 AS mark"
    )
    table.replace(df)
    updates = df.limit(9).selectExpr("key", "1 AS mark", "1 AS number")
    merge_versions(table, updates, "key", "mark", "number")
    assert table.version() == 2
    assert get_table_size_bytes(table) < 2 * ROW_COUNT * 24


def test_shared_mart_join_shuffles_no_hex_keys(sales, masters):
    weighted = weighted_sales(sales, *masters, blank_lone_keys=True)
    assert (
        get_max_mean_row_size(collect_shuffle_metrics(weighted), "order_amount") < 220
    )


def test_incremental_build_shuffles_stored_sales_once(spark, shop_dir):
    catalog = create_warehouse_catalog(spark, shop_dir)
    with shuffles_of_writes("write=v2") as shuffles:
        merge_deliveries(catalog, SALES, read_deliveries(catalog, SALES))
    assert (
        sum(shuffle.rows > get_max_shuffle_rows(shuffles) / 2 for shuffle in shuffles)
        == 1
    )


def test_state_table_merge_does_not_shuffle_unchanged_rows(stored, changes, warehouse):
    stored, changes = (
        df.withColumn("month", F.pmod("value", 3)) for df in (stored, changes)
    )
    state_table = warehouse.table("state", "t", Layout(partition_by="month"))
    state_table.replace(stored)
    with shuffles_of_writes() as shuffles:
        merge_into(state_table, changes, "key")
    assert get_max_shuffle_rows(shuffles) < ROW_COUNT / 10
    assert row_multiset(state_table.read()) == row_multiset(
        stored.join(changes, "key", "left_anti").union(changes)
    )


def test_checks_on_same_key_shuffle_it_once(stored):
    counters = [
        Tally(lambda: F.isnotnull("key"), ("key",), min_rows=2),
        Tally(lambda: F.lit(True), ("key",), min_rows=2),
        Tally(lambda: F.col("value") < 5, ("key",), min_rows=2),
        Tally(lambda: F.col("value") < 5, ("key",)),
    ]
    counts = count_violations(stored, counters)
    assert get_max_shuffle_rows(collect_shuffle_metrics(counts)) < 0.6 * ROW_COUNT
    assert tuple(counts.first()) == (ROW_COUNT / 2 - 1, ROW_COUNT / 2, 2, 3)


def test_enriched_view_shuffles_sales_without_derived_values(sales, masters):
    shuffles = collect_shuffle_metrics(sales_enriched(sales, *masters))
    assert get_max_mean_row_size(shuffles, "order_id") < 500
    assert not any("unit_price" in shuffle.columns for shuffle in shuffles)


def test_running_watermark_filter_does_not_shuffle_backlog(spark):
    df = spark.range(ROW_COUNT).selectExpr("id % 4 AS delivery", "id AS created")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        filtered = filter_by_running_watermark(df, "created", "delivery")
        assert not collect_shuffle_metrics(filtered)
    assert filtered.count() == ROW_COUNT / 4 + 3


def test_checks_shuffle_hex_keys_as_binary_without_collisions(spark, frame):
    digest = "41" * 15 + "4a"
    edge_case_keys = [
        digest,
        digest.upper(),
        digest + "\n",
        "A" * 15 + "J",
        "",
        None,
        "x",
        "x",
    ]
    keys = spark.range(ROW_COUNT).selectExpr("md5(string(greatest(id, 1))) AS order_sk")
    keys = keys.union(frame("order_sk string", *([key] for key in edge_case_keys)))
    counts = count_violations(
        keys, [Tally(lambda: F.lit(True), ("order_sk",), min_rows=2)]
    )
    assert (
        sum(shuffle.bytes for shuffle in collect_shuffle_metrics(counts))
        < 64 * ROW_COUNT
    )
    assert counts.first()[0] == 2


def test_flagged_orders_look_up_names_without_hex_keys(spark, shop_dir):
    assert (
        get_max_mean_row_size(
            collect_shuffle_metrics(
                create_lazy_catalog(spark, shop_dir)["flagged_orders"]
            ),
            "order_id",
        )
        < 170
    )


def test_customer_segments_join_sales_without_hex_keys(spark, shop_dir):
    shuffles = collect_shuffle_metrics(
        create_lazy_catalog(spark, shop_dir)["customer_segments"]
    )
    assert get_max_mean_row_size(shuffles, "order_amount") < 130


def test_enriched_view_checks_join_without_hex_keys(sales, masters):
    counters = [check.tally for check in standard_suite() if check.table == ENRICHED]
    counts = count_violations(sales_enriched(sales, *masters), counters)
    assert (
        get_max_mean_row_size(collect_shuffle_metrics(counts), "payment_method") < 180
    )


def test_merge_preview_does_not_shuffle_unchanged_sales(spark, shop_dir, sales):
    preview = preview_merge(
        create_lazy_catalog(spark, shop_dir), SALES, ["product_id", "order_amount"]
    )
    assert get_max_shuffle_rows(collect_shuffle_metrics(preview)) < sales.count() / 2


def test_restatement_shuffle_stays_close_to_incremental_row_count(spark, shop_dir):
    with shuffles_of_writes("order_amounts/data/write=v2") as shuffles:
        merges.monthly_revenue_restatement(spark, shop_dir)
    assert (
        get_max_shuffle_rows(shuffles)
        < 1.2 * create_lazy_catalog(spark, shop_dir)[SALES.deliveries].count()
    )


def test_extract_audit_shuffles_sales_once(spark, shop_dir, sales):
    audit = audit_against_extract(
        create_lazy_catalog(spark, shop_dir), SALES, merges.ARCHIVED_BEFORE
    )
    half_sales_count = sales.count() / 2
    assert (
        sum(
            shuffle.rows > half_sales_count
            for shuffle in collect_shuffle_metrics(audit)
        )
        == 1
    )


def test_profile_scales_partitions_with_value_count(stored, monkeypatch):
    monkeypatch.setattr(profile, "_VALUES_PER_TASK", ROW_COUNT // 20, raising=False)
    column_stats = profile.profile_columns(stored, ["key"])
    assert ", 21), REPARTITION_BY_NUM" in executed_plan(column_stats)
    assert tuple(column_stats.first()) == (
        "key",
        ROW_COUNT,
        2,
        0,
        ROW_COUNT / 2 - 1,
        4,
        "0",
        2,
    )


def test_daily_revenue_joins_sales_without_hex_keys(spark, shop_dir):
    assert (
        get_max_mean_row_size(
            collect_shuffle_metrics(
                create_lazy_catalog(spark, shop_dir)["daily_revenue"]
            ),
            "order_amount",
        )
        < 110
    )


def test_anomaly_scoring_shuffles_orders_without_measure_columns(sales, masters):
    with shuffles_of_writes() as shuffles:
        score_order_anomalies(sales, *masters)
    order_shuffles = [shuffle for shuffle in shuffles if "order_id" in shuffle.columns]
    assert order_shuffles and all(
        shuffle.columns.isdisjoint(MEASURES) for shuffle in order_shuffles
    )


def test_initial_load_uses_zstd_to_compress_hex_keys(spark, shop_dir):
    files = [
        urlparse(uri).path for uri in models.silver_sales(spark, shop_dir).inputFiles()
    ]
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_corrections_are_found_without_shuffling_unchanged_sales(
    spark, shop_dir, sales
):
    corrections = diagnostics.delivery_corrections(spark, shop_dir)
    assert (
        get_max_shuffle_rows(collect_shuffle_metrics(corrections)) < sales.count() / 2
    )


def test_published_enriched_view_joins_without_hex_keys(spark, awkward_dir, warehouse):
    catalog = Catalog(spark, awkward_dir, warehouse, INITIAL_LOAD_SETTINGS)
    build_models(catalog, ["silver"])
    columns = ("order_amount", "customer_name", "product_name", "category_name")
    published = spark.table(f"silver.{ENRICHED}").select(*columns)
    shuffles = collect_shuffle_metrics(published)
    assert shuffles and not any(
        shuffle.columns & {"customer_sk", "product_sk"} for shuffle in shuffles
    )
    assert row_multiset(published) == row_multiset(catalog[ENRICHED].select(*columns))


def test_single_row_order_detection_does_not_shuffle_their_sales(spark, sales, masters):
    duplicates = sales.filter("order_id LIKE '%00'")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        weighted = weighted_sales(
            sales.union(duplicates), *masters, blank_lone_keys=True
        )
        assert (
            get_max_shuffle_rows(collect_shuffle_metrics(weighted)) < sales.count() / 10
        )
    assert row_multiset(weighted.select("order_sk").dropna()) == row_multiset(
        duplicates.union(duplicates)[["order_sk"]]
    )


def test_single_row_order_detection_handles_hash_collisions(
    sales, masters, monkeypatch
):
    monkeypatch.setattr(enriched, "_DIGEST_BITS", 4)
    monkeypatch.setattr(enriched, "_MAX_DOMINANT_ORDERS", 2)
    weighted = weighted_sales(sales, *masters, blank_lone_keys=True)
    assert row_multiset(weighted.select("order_sk")) == {(None,): sales.count()}


def test_customer_segments_do_not_shuffle_sales_by_product(spark, tmp_path):
    products = [
        {"product_id": f"P{n:09d}", "category_name": f"Kind {n}"}
        for n in range(ROW_COUNT)
    ]
    tables = {
        "raw_sales_fact": [
            make_sale(f"O{n}", product_id=f"P{n:09d}") for n in range(ROW_COUNT)
        ],
        "raw_customers": [{"customer_id": "C1"}],
        "raw_product_category": [*products, products[0] | {"category_name": "Books"}],
    }
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        segments = create_lazy_catalog(spark, write_tables(tmp_path, tables))[
            "customer_segments"
        ]
        assert not any(
            "product_sk" in shuffle.columns
            for shuffle in collect_shuffle_metrics(segments)
        )
    assert row_multiset(segments[["total_orders", "total_purchase_amount"]]) == {
        (ROW_COUNT, 100 * ROW_COUNT + 100): 1
    }


def test_lookup_join_shuffle_size_is_comparable_to_plain_join(spark, changes):
    df = spark.range(10 * ROW_COUNT).selectExpr("string(id) AS key")
    joined = lookup_join(df, changes, "key")
    baseline = df.join(changes, "key", "left")
    assert on_disk(collect_shuffle_metrics(joined)) < 1.2 * on_disk(
        collect_shuffle_metrics(baseline)
    )
    assert row_multiset(joined) == row_multiset(baseline)


def test_merge_preview_returns_hex_keys_without_shuffling_them(spark, shop_dir, sales):
    preview = preview_merge(create_lazy_catalog(spark, shop_dir), SALES, ["order_id"])
    key_shuffles = [
        shuffle
        for shuffle in collect_shuffle_metrics(preview)
        if shuffle.columns == {"order_sk"}
    ]
    assert get_max_mean_row_size(key_shuffles, "order_sk") < 40
    assert row_multiset(preview) == row_multiset(sales.select("order_sk", "order_id"))


def test_restatement_stores_and_counts_orders_without_shuffling_hex_keys(
    spark, shop_dir
):
    with shuffles_of_writes("write=v1") as shuffles:
        merges.monthly_revenue_restatement(spark, shop_dir)
    full_shuffles = [
        shuffle
        for shuffle in shuffles
        if shuffle.rows == get_max_shuffle_rows(shuffles)
    ]
    assert len(full_shuffles) == 2
    assert all(shuffle.on_disk < 24 * shuffle.rows for shuffle in full_shuffles)


def test_extract_audit_reports_hex_keys_without_shuffling_them(sales):
    is_deleted = F.col("order_id").endswith("00")
    audit = reconcile(SALES, sales, sales.filter(~is_deleted), ["order_id"])
    (shuffle,) = collect_shuffle_metrics(audit)
    assert shuffle.on_disk < 40 * shuffle.rows
    deleted = sales.filter(is_deleted).select("order_sk", "order_id", F.lit("stale"))
    assert row_multiset(audit.drop("changed_columns")) == row_multiset(deleted)


def test_daily_revenue_counts_orders_without_hex_keys(spark, shop_dir, sales):
    daily_counts = create_lazy_catalog(spark, shop_dir)["daily_revenue"].select(
        "total_orders"
    )
    sales_shuffles = [
        shuffle
        for shuffle in collect_shuffle_metrics(daily_counts)
        if shuffle.columns < {*sales.columns}
    ]
    assert get_max_mean_row_size(sales_shuffles, "order_sk") < 48
    assert sum(row.total_orders for row in daily_counts.collect()) == sales.count()


def test_initial_load_shuffles_narrow_rows_and_writes_sorted_files(
    spark, shop_dir, sales
):
    with shuffles_of_writes() as shuffles:
        loaded = models.silver_sales(spark, shop_dir)
    assert get_max_mean_row_size(shuffles, "order_date") < 180
    assert row_multiset(loaded) == row_multiset(sales)
    for uri in loaded.inputFiles():
        rows = pq.ParquetFile(urlparse(uri).path).read().to_pylist()
        keys = [(row["order_date"], row["customer_id"]) for row in rows]
        assert keys == sorted(keys)


def test_corrections_join_orders_without_hex_keys(spark, shop_dir):
    corrections = diagnostics.delivery_corrections(spark, shop_dir)
    key_shuffles = [
        shuffle
        for shuffle in collect_shuffle_metrics(corrections)
        if shuffle.columns == {"order_sk"}
    ]
    assert get_max_mean_row_size(key_shuffles, "order_sk") < 40
    changed = corrections.filter("values_changed > 0").select(
        "column_name", "values_changed"
    )
    assert row_multiset(changed) == {("order_amount", 200): 1}
