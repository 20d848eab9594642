"""Test querying published models by layer and name from a separate Spark session."""

from dataclasses import replace

import pytest

from martwright.models.catalog import ENRICHED, MODELS, Catalog
from martwright.plans.build import build_models
from martwright.plans.deliveries import read_deliveries, merge_deliveries, update_models
from martwright.queries.context import INITIAL_LOAD_SETTINGS
from martwright.sources.feeds import SALES
from martwright.sources.warehouse import Warehouse
from tests.made_up import DELIVERY_TIMES, make_sale, write_tables
from tests.support import assert_rows, row_multiset, stopping_at


def test_published_models_return_current_rows_after_rebuild(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse.at(spark, str(tmp_path / "the shop's warehouse"))
    reader_session = spark.newSession()
    build_models(Catalog(spark, awkward_dir, warehouse, INITIAL_LOAD_SETTINGS))
    initial_daily_revenue = row_multiset(reader_session.table("gold.daily_revenue"))

    updated_catalog = Catalog(
        spark,
        awkward_dir,
        warehouse,
        replace(INITIAL_LOAD_SETTINGS, as_of=DELIVERY_TIMES[-1]),
    )
    update_models(updated_catalog, new_fields=["sales_channel"])
    for model in MODELS.values():
        published_df = reader_session.sql(f"SELECT * FROM {model.layer}.{model.name}")
        assert published_df.dtypes == updated_catalog[model.name].dtypes
        assert row_multiset(published_df) == row_multiset(updated_catalog[model.name])
    assert (
        row_multiset(reader_session.table("gold.daily_revenue"))
        != initial_daily_revenue
    )


def test_published_models_remain_readable_after_interrupted_build(
    spark, warehouse, tmp_path
):
    correction = make_sale(
        "O1", order_amount="300", record_id=1, load_ts=DELIVERY_TIMES[2]
    )
    tables = {SALES.raw: [make_sale("O1")], SALES.deliveries: [correction]}
    data_dir = write_tables(tmp_path / "data", tables)
    catalog = Catalog(spark, data_dir, warehouse, INITIAL_LOAD_SETTINGS)
    reader_session = spark.newSession()
    build_models(catalog, ["silver", "daily_revenue"])
    merge_deliveries(catalog, SALES, read_deliveries(catalog, SALES))
    with stopping_at("daily_revenue"):
        build_models(catalog, ["daily_revenue"])
    assert_rows(
        reader_session.sql(f"SELECT order_amount FROM silver.{ENRICHED}"), [[300]]
    )
    assert_rows(
        reader_session.sql("SELECT total_revenue FROM gold.daily_revenue"), [[100]]
    )


def test_publish_does_not_overwrite_externally_created_view(spark, warehouse):
    warehouse.names.publish_query("shared", "ours", "SELECT 1 AS n")
    spark.sql("CREATE VIEW shared.theirs AS SELECT 2 AS n")
    with pytest.raises(ValueError, match="not published by martwright"):
        warehouse.names.publish_query("shared", "theirs", "SELECT 3 AS n")
    assert_rows(spark.table("shared.theirs"), [[2]])
