"""Test query plans for large and skewed tables, using small tables and lowered thresholds."""

from dataclasses import replace
from datetime import date
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from martwright.models.catalog import ENRICHED, GOLD, MODELS, SALES_LAYOUT, Catalog
from martwright.models.enriched import weighted_sales
from martwright.operators.joins import fanout_join, lookup_join, union_all
from martwright.plans.build import build_models
from martwright.quality.standard_suite import standard_suite
from martwright.quality.suite import count_violations
from martwright.queries import analytics, models
from martwright.queries.context import INITIAL_LOAD_SETTINGS, create_lazy_catalog
from martwright.queries.expected import expected_sql
from martwright.session import warn_if_skew_handling_disabled
from martwright.sources.sizes import fits_broadcast
from martwright.sources.tables import Layout
from tests.made_up import make_sale, write_tables
from tests.support import assert_matches_sql, row_multiset, configured, executed_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITION_CONF = NO_BROADCAST | {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}
FULL_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "2000"}
ROW_COUNT = 150_000


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which one hot key accounts for a third of the rows."""
    return spark.range(0, ROW_COUNT, numPartitions=30).selectExpr(
        "IF(id % 3 = 0, 'guest', string(id % 5000)) AS key",
        "md5(string(id)) AS payload",
    )


def get_max_task_rows(df):
    task_counts = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max(F.hash("*"))
    )
    return max(task.rows for task in task_counts.collect())


def test_lookup_join_splits_hot_key_when_joining_an_aggregate(spark, lopsided):
    with configured(spark, SMALL_PARTITION_CONF):
        key_counts = lopsided.groupBy("key").count()
        assert (
            get_max_task_rows(lopsided.join(key_counts, "key", "left")) >= ROW_COUNT / 3
        )
        assert (
            get_max_task_rows(lookup_join(lopsided, key_counts, "key")) < ROW_COUNT / 20
        )


def test_fanout_join_splits_hot_key_in_lookup_table(spark, frame, lopsided):
    df = frame("key string", ["guest"], ["7"], ["unknown"], [None])
    with configured(spark, SMALL_PARTITION_CONF):
        joined = fanout_join(df, lopsided, "key", crowded_above=1000)
        assert get_max_task_rows(lookup_join(df, lopsided, "key")) >= ROW_COUNT / 3
        assert get_max_task_rows(joined) < ROW_COUNT / 20
        assert row_multiset(joined) == row_multiset(df.join(lopsided, "key", "left"))


@pytest.mark.filterwarnings("error:start Spark with")
def test_skew_is_detected_with_thousands_of_shuffle_partitions(spark, lopsided):
    with configured(
        spark, SMALL_PARTITION_CONF | {"spark.sql.shuffle.partitions": "2500"}
    ):
        joined = lookup_join(lopsided, lopsided.groupBy("key").count(), "key")
        assert get_max_task_rows(joined) < ROW_COUNT / 20


def test_warns_when_session_cannot_detect_skew():
    with pytest.warns(UserWarning, match="accurateBlockSkewedFactor"):
        warn_if_skew_handling_disabled(
            SimpleNamespace(conf={"spark.sql.shuffle.partitions": "2500"})
        )
    no_aqe_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.enabled": "false",
    }
    with pytest.warns(UserWarning, match="adaptive.enabled"):
        warn_if_skew_handling_disabled(SimpleNamespace(conf=no_aqe_conf))


def test_fits_broadcast_rejects_very_large_size_estimate(spark):
    large_df = spark.range(10**15)
    assert not fits_broadcast(large_df.join(large_df, "id").join(large_df, "id"))
    assert fits_broadcast(spark.range(10))


def test_hot_clustering_key_is_split_across_write_tasks(spark, lopsided):
    with configured(spark, SMALL_PARTITION_CONF):
        assert get_max_task_rows(Layout(("key",)).group(lopsided)) < ROW_COUNT / 20


def test_skewed_day_is_range_partitioned_by_customer_and_splits_hot_key(
    spark, lopsided, warehouse
):
    date_columns = {
        name: F.lit(date(2024, 1, 1)) for name in ("order_month", "order_date")
    }
    table = warehouse.table("silver", "t", SALES_LAYOUT)
    with configured(spark, SMALL_PARTITION_CONF):
        table.replace(
            lopsided.withColumnRenamed("key", "customer_id").withColumns(date_columns)
        )
    file_bounds = (
        table.read()
        .groupBy(F.input_file_name())
        .agg(F.min("customer_id"), F.max("customer_id"))
    )
    ranges = sorted(row[1:] for row in file_bounds.collect())
    assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))
    assert len(ranges) > 30 and ranges.count(("guest", "guest")) > 10


@pytest.mark.parametrize(
    "name", [ENRICHED, "revenue_by_category_monthly", "customer_segments"]
)
def test_models_match_expected_sql_without_broadcast_joins(spark, awkward_dir, name):
    with configured(spark, NO_BROADCAST):
        model = create_lazy_catalog(spark, awkward_dir)[name]
        assert "Broadcast" not in executed_plan(model)
        assert_matches_sql(model, expected_sql(name), awkward_dir)


def count_sales_shuffles(df):
    """Count the exchanges between the sales scan and the result."""
    lines = executed_plan(df).splitlines()
    scan_index = next(
        i for i, line in enumerate(lines) if "FileScan" in line and "order_id" in line
    )
    return sum("- Exchange" in line for line in lines[:scan_index])


def test_star_join_shuffles_sales_once_per_join_key(spark, small_dir):
    with configured(spark, NO_BROADCAST):
        assert (
            count_sales_shuffles(create_lazy_catalog(spark, small_dir)[ENRICHED]) == 2
        )


def test_single_row_order_detection_shuffles_once_and_splits_hot_key(spark, small_dir):
    sales, *masters = create_lazy_catalog(spark, small_dir).several(
        *MODELS[ENRICHED].inputs
    )
    assert (
        count_sales_shuffles(weighted_sales(sales, *masters, blank_lone_keys=True)) == 1
    )

    keys = spark.range(0, ROW_COUNT, numPartitions=30).selectExpr(
        "md5(string(id * sign(id % 3))) AS sk"
    )
    sales = union_all([sales.limit(0), keys.withColumnRenamed("sk", "order_sk")])
    with configured(
        spark, SMALL_PARTITION_CONF | {"spark.sql.autoBroadcastJoinThreshold": "10m"}
    ):
        weighted = weighted_sales(sales, *masters, blank_lone_keys=True)
        assert weighted.filter("order_sk IS NULL").count() > 0.66 * ROW_COUNT
        assert get_max_task_rows(weighted) < ROW_COUNT / 10


def test_control_totals_after_build_require_no_join(spark, small_dir):
    assert "Join" not in executed_plan(models.build_full_refresh(spark, small_dir))


def test_suite_runs_star_join_once_and_filters_before_aggregating(spark, small_dir):
    counters = [check.tally for check in standard_suite() if check.table == ENRICHED]
    plan = executed_plan(
        count_violations(create_lazy_catalog(spark, small_dir)[ENRICHED], counters)
    )
    assert (
        sum("FileScan" in line and "order_id" in line for line in plan.splitlines())
        == 1
    )
    assert "Filter isnotnull(_entry" in plan.partition("partial_count(1)")[2]


def test_marts_avoid_join_fanout_from_duplicate_master_keys(spark, tmp_path):
    copies = 2000
    tables = {
        "raw_sales_fact": [make_sale("O1", order_amount="1")] * copies,
        "raw_customers": [{"customer_id": "C1"}] * copies,
        "raw_products": [{"product_id": "P1"}] * copies,
        "raw_product_category": [{"product_id": "P1"}] * copies,
    }
    mart = create_lazy_catalog(spark, write_tables(tmp_path, tables))[
        "revenue_by_category_monthly"
    ]
    assert mart.first().total_revenue == copies**4


@pytest.mark.parametrize("mart", GOLD, ids=lambda mart: mart.name)
def test_marts_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, small_dir, mart
):
    plan = executed_plan(create_lazy_catalog(spark, small_dir)[mart.name])
    assert not any(node in plan for node in ("Python", "Cartesian", "NestedLoop"))


def test_date_range_query_prunes_partitions_and_columns(spark, small_dir, warehouse):
    june_settings = replace(
        INITIAL_LOAD_SETTINGS, start_date=date(2024, 6, 10), end_date=date(2024, 6, 20)
    )
    catalog = Catalog(spark, small_dir, warehouse, june_settings)
    build_models(catalog, ["silver_sales"])
    with configured(spark, FULL_PLAN_CONF):
        plan = executed_plan(catalog["daily_revenue"])
    (scan,) = [
        line for line in plan.splitlines() if "FileScan" in line and "order_sk" in line
    ]
    assert (
        ">= 2024-06-01"
        in scan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )
    assert "GreaterThanOrEqual(order_date,2024-06-10)" in scan
    assert "payment_method" not in scan


def test_top_products_apply_window_group_limit_before_shuffle(spark, small_dir):
    plan = executed_plan(analytics.top_products_monthly(spark, small_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
