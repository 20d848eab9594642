"""End-to-end build tests, mostly run through the CLI. The shop and customer data are synthetic."""

import pytest

from martwright.cli import main
from martwright.models.catalog import GOLD, Catalog
from martwright.plans.build import select_models
from martwright.plans.checked import (
    build_with_checks,
    quarantine_sales,
    quarantined_sales_table,
    report_table,
    valid_sales_table,
)
from martwright.queries.context import INITIAL_LOAD_SETTINGS
from martwright.sources.feeds import FEEDS, SALES
from tests.made_up import DELIVERY_TIMES, make_sale, write_tables
from tests.support import assert_rows, stopping_at

VALID_TABLES = {
    "raw_sales_fact": [
        make_sale("O1"),
        make_sale("O2", order_date="2024-06-10", order_amount="50"),
    ],
    "raw_customers": [
        {
            "customer_id": "C1",
            "customer_name": "Test Customer",
            "customer_email": "c1@shop.example",
            "start_date": "2020-01-01",
            "status": "active",
        }
    ],
    "raw_products": [{"product_id": "P1", "product_name": "Atlas"}],
    "raw_product_category": [
        {
            "product_id": "P1",
            "category_name": "Books",
            "cost_price": "5",
            "retail_price": "10",
            "margin_percent": "50",
        }
    ],
}


@pytest.fixture
def command(warehouse):
    return lambda args: main([*args.split(), "--warehouse", warehouse.root.path])


@pytest.fixture
def stored(spark, warehouse):
    return lambda name: Catalog(spark, warehouse=warehouse)[name]


def versions(warehouse):
    return {
        table.folder.path.rpartition("/")[2]: table.version()
        for table in warehouse.tables()
    }


def test_models_are_selected_by_name_layer_and_lineage():
    assert select_models(["gold"]) == [model.name for model in GOLD]
    assert select_models(["silver_products"], True) == [
        "bronze_products",
        "silver_products",
    ]
    upstream = select_models(["customer_segments"], with_upstream=True)
    assert upstream == [*select_models(["bronze", "silver"]), "customer_segments"]


def test_run_upserts_raw_changes_and_full_refresh_overwrites(command, stored, tmp_path):
    first_dir = write_tables(tmp_path / "first", VALID_TABLES)
    second_dir = write_tables(
        tmp_path / "second", {"raw_sales_fact": [make_sale("O2"), make_sale("O3")]}
    )
    assert command(f"run --data {first_dir} --select silver_sales") == 0
    assert command(f"run --data {second_dir} --select silver_sales") == 0
    orders = stored("silver_sales").select("order_id", "order_amount")
    assert_rows(orders, [("O1", 100), ("O2", 100), ("O3", 100)])

    assert command(f"run --data {second_dir} --select silver_sales --full-refresh") == 0
    assert_rows(stored("silver_sales").select("order_id"), [["O2"], ["O3"]])


def test_run_between_updates_preserves_corrections(command, stored, tmp_path, capsys):
    correction = make_sale(
        "O1", order_amount="300", record_id=1, load_ts=DELIVERY_TIMES[2]
    )
    data_dir = write_tables(
        tmp_path / "data", VALID_TABLES | {"sales_deliveries": [correction]}
    )
    (tmp_path / "none.toml").touch()
    args_with_load_ts = f"--data {data_dir} --raw-loaded-at 2025-01-06T06:00"
    assert command(f"update {args_with_load_ts} --suite {tmp_path}/none.toml") == 0
    with pytest.raises(SystemExit, match="2"):
        command(f"run --data {data_dir}")
    assert "silver_sales holds deliveries" in capsys.readouterr().err

    assert command(f"run {args_with_load_ts} --select silver") == 0
    assert command(f"update --data {data_dir} --suite {tmp_path}/none.toml") == 0
    orders = stored("silver_sales").select("order_id", "order_amount")
    assert_rows(orders, [("O1", 300), ("O2", 50)])


def test_rerun_keeps_latest_row_per_key_and_logs_dropped_count(
    command, stored, tmp_path, caplog
):
    days = range(1, 8)
    tables = {
        "raw_sales_fact": [
            make_sale(
                "O1",
                customer_id=f"C{day}",
                order_amount=f"-{day}",
                created_at=f"2024-02-0{day}",
            )
            for day in days
        ],
        "raw_product_category": [
            {
                "product_id": "P1",
                "cost_price": f"-{day}",
                "last_updated": f"2024-02-0{day}",
            }
            for day in days
        ],
    }
    for _ in range(2):
        command(f"run --data {write_tables(tmp_path / 'data', tables)} --select silver")
    assert_rows(
        stored("silver_sales").select("customer_id", "order_amount"), [("C7", -7)]
    )
    assert_rows(stored("silver_product_category").select("cost_price"), [[-7]])
    assert "silver_sales: left out 6 older rows" in caplog.text


def test_single_mart_rebuilds_from_stored_silver_only(
    command, stored, warehouse, tmp_path, capsys
):
    data_dir = write_tables(tmp_path / "data", VALID_TABLES)
    command(f"run --data {data_dir} --select daily_revenue --with-upstream")
    versions_before = versions(warehouse)
    for invalid_args in (
        "--start-date 2024-07-01 --end-date 2024-06-30",
        "--select daily_revenu",
    ):
        with pytest.raises(SystemExit, match="2"):
            command(f"run --select daily_revenue {invalid_args}")
    assert versions(warehouse) == versions_before

    command("run --select daily_revenue --start-date 2024-06-02 --end-date 2024-06-30")
    assert versions(warehouse) == versions_before | {"daily_revenue": 2}
    assert_rows(stored("daily_revenue").select("total_revenue"), [[50]])

    capsys.readouterr()
    command("superseded")
    (superseded_path,) = capsys.readouterr().out.split()
    assert "/gold/daily_revenue/data/write=v1-" in superseded_path


def test_failed_check_skips_downstream_models(spark, command, warehouse, tmp_path):
    assert (
        command(f"build --data {write_tables(tmp_path / 'sound', VALID_TABLES)}") == 0
    )
    assert report_table(warehouse).read().filter("passed").count() == 153
    versions_before = versions(warehouse)

    tables = VALID_TABLES | {"raw_sales_fact": [make_sale("O3", order_amount="-1")]}
    invalid_dir = write_tables(tmp_path / "faulty", tables)
    result = build_with_checks(
        Catalog(spark, invalid_dir, warehouse), full_refresh=True
    )

    statuses = {table.table_name: table.status for table in result.tables}
    skipped = ["sales_enriched", *(model.name for model in GOLD)]
    not_passed = {
        name: status for name, status in statuses.items() if status != "passed"
    }
    assert not_passed == {"silver_sales": "failed"} | dict.fromkeys(skipped, "skipped")
    assert not result.passed
    assert all(
        versions(warehouse)[model.name] == versions_before[model.name] for model in GOLD
    )
    assert command(f"check --data {invalid_dir} --tables silver_sales") == 1
    assert command("check --tables silver_products") == 0


def test_files_are_loaded_into_marts_exactly_once(
    spark, command, stored, tmp_path, capsys
):
    uploads_dir = tmp_path / "uploads"
    uploads_dir.mkdir()
    for feed in FEEDS:
        rows = [
            [row.get(name, "") for name in feed.fields]
            for row in VALID_TABLES[feed.raw]
        ]
        text = "\n".join(",".join(fields) for fields in [feed.fields, *rows])
        (uploads_dir / f"{feed.file_kind}.csv").write_text(text)
    with stopping_at("silver_sales"):
        command(f"load --files {uploads_dir}")
    assert command(f"load --files {uploads_dir}") == 0
    assert "seasonal_patterns" in capsys.readouterr().out
    assert_rows(stored("customer_segments").select("total_purchase_amount"), [[150]])
    published = spark.newSession().table("bronze.bronze_sales")
    assert_rows(published.select("order_id"), [["O1"], ["O2"]])

    assert command(f"ingest --files {uploads_dir}") == 0
    assert command("show payment_analysis") == 0
    output = capsys.readouterr().out
    assert "sales_fact.csv" in output and "paypal" in output


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("update --data {data}", "needs raw_loaded_at"),
        ("run --data {data}/nowhere", "no source table"),
        ("check --data {data} --tables silver_sale", "no checks are declared"),
    ],
)
def test_invalid_command_writes_no_tables(
    command, warehouse, empty_dir, capsys, line, complaint
):
    with pytest.raises(SystemExit, match="2"):
        command(line.format(data=empty_dir))
    assert complaint in capsys.readouterr().err
    assert not warehouse.tables()


def test_checks_can_be_declared_in_toml(command, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", VALID_TABLES)
    suite_path = tmp_path / "suite.toml"
    suite_path.write_text("""
        silver_sales = [
            {check = "not_null", columns = ["order_id", "order_date"]},
            {check = "accepted_range", columns = "order_amount", max_value = 99.99},
        ]""")
    assert command(f"check --data {data_dir} --suite {suite_path}") == 1
    assert capsys.readouterr().out.splitlines() == [
        "FAILED accepted_range on silver_sales.order_amount: 1 found",
        "2 of 3 checks passed",
    ]
    suite_path.write_text('silver_sales = [{check = "not_nul", columns = "order_id"}]')
    with pytest.raises(SystemExit, match="2"):
        command(f"check --data {data_dir} --suite {suite_path}")


def test_declared_checks_use_as_of_and_show_most_severe_violations(
    command, tmp_path, capsys
):
    data_dir = write_tables(tmp_path / "data", VALID_TABLES)
    suite_path = tmp_path / "suite.toml"
    suite_path.write_text(
        'silver_sales = [{check = "no_future_dates", columns = "order_date"}]'
    )
    common_args = f"--data {data_dir} --suite {suite_path} --rows 1"
    assert command(f"check {common_args} --as-of 2024-06-10") == 0
    for subcommand in ("check --show-violations", "violations"):
        assert command(f"{subcommand} {common_args} --as-of 2024-01-01") == 1
        output = capsys.readouterr().out
        assert "2024-06-10" in output and "2024-01-15" not in output


def test_reconcile_against_extract_writes_no_tables(
    command, warehouse, tmp_path, capsys
):
    data_dir = write_tables(tmp_path / "data", VALID_TABLES)
    assert (
        command(
            f"reconcile silver_sales --data {data_dir} --archived-before 2024-06-10"
        )
        == 0
    )
    assert capsys.readouterr().out.count("stale") == 1
    assert not warehouse.tables()


def test_every_raw_sale_is_either_valid_or_quarantined(spark, awkward_dir, warehouse):
    catalog = Catalog(spark, awkward_dir, warehouse, INITIAL_LOAD_SETTINGS)
    for _ in range(2):
        quarantine_sales(catalog)
    valid = valid_sales_table(warehouse)
    quarantined = quarantined_sales_table(warehouse)
    assert valid.read().dtypes == catalog[SALES.silver].dtypes
    assert (
        0
        < valid.read().count()
        == catalog[SALES.raw].count() - quarantined.read().count()
    )
    assert (
        valid.read()
        .exceptAll(catalog[SALES.silver].filter("order_amount > 0"))
        .isEmpty()
    )
