"""Test helpers for comparing row multisets, simulating job failures and inspecting query plans."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from martwright.sources.folders import Folder


def run_sql(sql, data_dir):
    """Run DuckDB SQL against the Parquet files in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(sql).to_arrow_table()


def row_multiset(df):
    """Return a ``Counter`` of the DataFrame's rows."""
    return _arrow_row_multiset(df.toArrow())


def assert_rows(df, expected):
    assert row_multiset(df) == Counter(map(tuple, expected))


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` and the SQL result have the same column names, types and row multiset."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = _arrow_row_multiset(actual)
    expected_rows = _arrow_row_multiset(expected)
    surplus = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not surplus and not missing
    ), f"surplus {list(surplus)[:3]}, missing {list(missing)[:3]}"


@contextmanager
def configured(spark, options):
    """Override the Spark session configuration, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at(table_name):
    """Inject a failure just before a commit to ``table_name`` and expect the block to raise."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder, name, text):
        if Path(folder.path).parent.name == table_name:
            raise SimulatedJobFailure(f"stopped at {table_name}")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_or_fail)
        with pytest.raises(
            (SimulatedJobFailure, StreamingQueryException), match="stopped at"
        ):
            yield


def executed_plan(df):
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_shuffle_metrics(df):
    """Execute ``df`` and return each shuffle's ``rows``, uncompressed ``bytes`` and ``columns``.

    ``on_disk`` is the compressed shuffle size in bytes.
    """
    df.collect()
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_name = node.nodeName()
        if node_name == "Exchange":
            metric_names = ("shuffleRecordsWritten", "dataSize", "shuffleBytesWritten")
            rows, size, on_disk = (
                node.metrics().apply(name).value() for name in metric_names
            )
            columns = set(node.schema().names())
            shuffles.append(
                SimpleNamespace(rows=rows, bytes=size, on_disk=on_disk, columns=columns)
            )
        if node_name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            children = node.children()
            nodes += map(children.apply, range(children.size()))
    return shuffles


@contextmanager
def shuffles_of_writes(path_part=""):
    """Record :func:`collect_shuffle_metrics` for Parquet writes to paths containing ``path_part``."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, path, **options):
        if path_part in path:
            shuffles.extend(collect_shuffle_metrics(writer._df))
        original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", measure_and_write)
        yield shuffles


def _arrow_row_multiset(table):
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))
