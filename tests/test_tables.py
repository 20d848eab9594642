from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martwright.sources.scratch import materialized, scratch_folder
from martwright.sources.tables import Layout
from tests.support import assert_rows

MONTHLY_LAYOUT = Layout(partition_by="month")
SCHEMA = "month date, amount int"
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def get_input_files(df):
    return {Path(urlparse(uri).path) for uri in df.inputFiles()}


def test_table_round_trips_schema_and_edge_case_partition_values(frame, warehouse):
    table = warehouse.table("silver", "t", MONTHLY_LAYOUT)
    rows = [(None, 1), (date.min, 2), (date(9999, 12, 1), None)]
    table.replace(frame(SCHEMA, *rows))
    assert table.read().dtypes == [("month", "date"), ("amount", "int")]
    assert_rows(table.read(), rows)
    assert table.partitions_of(table.read()) == set(table.partitions())


def test_read_raises_for_missing_table_but_not_empty_table(frame, warehouse):
    table = warehouse.table("silver", "t", MONTHLY_LAYOUT)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(frame(SCHEMA))
    assert_rows(table.read().select("month", "amount"), [])


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("gold", "t")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).filter(F.isnull(F.assert_true(F.col("id") < 99)))
        )
    assert_rows(table.read(), [[0], [1]])


def test_table_can_be_replaced_by_query_on_itself(spark, warehouse):
    table = warehouse.table("gold", "t")
    table.replace(spark.range(2))
    snapshot = table.read()
    table.replace(snapshot.selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert_rows(table.read(), [[10], [11], [0]])
    assert_rows(snapshot, [[0], [1]])


def test_partition_overwrite_preserves_files_in_other_partitions(frame, warehouse):
    table = warehouse.table("silver", "t", MONTHLY_LAYOUT)
    table.replace(frame(SCHEMA, (JANUARY, 1), (FEBRUARY, 2), (None, 3)))
    original_files = get_input_files(table.read())
    affected_partitions = table.partitions_of(frame(SCHEMA, (FEBRUARY, 0), (None, 0)))
    table.replace(frame(SCHEMA, (FEBRUARY, 20)), affected_partitions)

    assert_rows(table.read(), [(JANUARY, 1), (FEBRUARY, 20)])
    superseded_dirs = {
        str(file.parent) for file in original_files - get_input_files(table.read())
    }
    assert len(superseded_dirs) == 2
    assert {
        path
        for stored_table in warehouse.tables()
        for path in stored_table.superseded_paths()
    } == superseded_dirs


def test_clustered_files_are_sorted_and_colocate_leading_key(spark, warehouse):
    table = warehouse.table(
        "silver", "t", Layout(("day", "customer"), partition_by="month")
    )
    df = spark.range(5000).selectExpr(
        "id % 3 AS month", "id % 30 AS day", "hash(id) AS customer"
    )
    table.replace(df)
    days = []
    for file in get_input_files(table.read()):
        keys = [
            (row["day"], row["customer"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert keys == sorted(keys)
        days += {day for day, _ in keys}
    assert sorted(days) == list(range(30))


def test_rejects_string_partition_column(frame, warehouse):
    with pytest.raises(ValueError, match="cannot partition"):
        warehouse.table("silver", "t", MONTHLY_LAYOUT).replace(
            frame("month string", ["a/b"])
        )


def test_publish_text_does_not_overwrite_existing_file(warehouse):
    warehouse.root.publish_text("note", "first ✨")
    with pytest.raises(FileExistsError):
        warehouse.root.publish_text("note", "second")
    assert warehouse.root.read_text("note") == "first ✨"


def test_last_name_ignores_uncommitted_files(warehouse):
    assert warehouse.root.last_name() is None
    for name in ("00000010.json", "_draft-1", "00000002.json", "00000009.json"):
        warehouse.root.publish_text(name, "")
    assert warehouse.root.last_name() == "00000010.json"


def test_materialized_removes_only_its_own_scratch_folder(spark):
    sibling_folder = scratch_folder(spark, "neighbour")
    with materialized(spark.range(3)) as df:
        files = get_input_files(df)
        assert df.count() == 3
    assert files and not any(file.exists() for file in files)
    assert sibling_folder.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "step")
