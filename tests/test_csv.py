"""Tests for CSV parsing and ingestion. The malformed lines are synthetic."""

import gzip
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from martwright.plans.files import (
    load_files,
    loaded_records,
    new_lines,
    rejected_lines_table,
)
from martwright.sources import csv
from martwright.sources.feeds import FEEDS, PRODUCTS
from tests.support import assert_rows, row_multiset, configured, stopping_at


def reference_split_line(line):
    """Parse a CSV line into fields character by character; return ``None`` on malformed quoting."""
    fields, rest = [], line + ","
    while rest:
        rest = rest.lstrip(" \t")
        if rest[0] != '"':
            value, rest = rest.split(",", 1)
            fields.append(value.rstrip(" \t") or None)
            continue
        value, rest = "", rest[1:]
        while rest and (rest[0] != '"' or rest[:2] == '""'):
            value = value + rest[0]
            rest = rest[2 if rest[0] == '"' else 1 :]
        rest = rest[1:].lstrip(" \t")
        if not rest.startswith(","):
            return None
        fields.append(value or None)
        rest = rest[1:]
    return fields


def product_lines(frame, texts):
    rows = [
        ("p.csv", "product", line_no, text)
        for line_no, text in enumerate(texts, start=2)
    ]
    return frame(csv.LINE_SCHEMA, *rows)


def test_parser_matches_reference_on_all_short_lines(frame):
    texts = [
        "".join(chars)
        for length in range(8)
        for chars in product('a," ', repeat=length)
    ]
    reference = {
        line_no: reference_split_line(text)
        for line_no, text in enumerate(texts, start=2)
    }
    expected = [
        (n, *fields) for n, fields in reference.items() if fields and len(fields) == 3
    ]
    records = csv.accepted_records(product_lines(frame, texts), PRODUCTS)
    assert_rows(records.drop("file_name"), expected)


def test_long_fields_and_special_characters_are_preserved(frame):
    name = 'é✨, "x" \\' * 20_000
    quoted = '"' + name.replace('"', '""') + '"'
    records = csv.accepted_records(
        product_lines(frame, [f"\tNULL\t,{quoted} ,a\rb"]), PRODUCTS
    )
    assert_rows(records, [("p.csv", 2, "NULL", name, "a\rb")])


def test_rejected_lines_include_location_and_reason(frame):
    lines = frame(
        csv.LINE_SCHEMA,
        ("p.csv", "product", 1, 'a header is "skipped'),
        ("p.csv", "product", 2, "a,b"),
        ("p.csv", "product", 3, 'a,"b,c'),
        ("p.csv", "product", 4, " \t"),
        ("w.csv", "weather", 2, "a,b,c"),
    )
    assert_rows(
        csv.rejected_lines(lines).select("file_name", "line_no", "reason"),
        [
            ("p.csv", 2, "wrong_field_count"),
            ("p.csv", 3, "broken_quoting"),
            ("w.csv", 2, "unknown_file_kind"),
        ],
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    texts = [
        "" if line_no % 50 == 0 else f"P{line_no},name,CAT"
        for line_no in range(1, 2001)
    ]
    (tmp_path / "product_000001.csv").write_bytes(
        "".join(f"{t}\r\n" for t in texts).encode()
    )
    (tmp_path / "product_category.csv.gz").write_bytes(gzip.compress(b"head\nbody\n"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = csv.number_lines(
            csv.with_file_position(csv.read_text(spark, str(tmp_path)))
        )
        assert_rows(
            lines.select("file_kind", "line_no", "line_text"),
            [("product", *line) for line in enumerate(texts, start=1)]
            + [("product_category", 1, "head"), ("product_category", 2, "body")],
        )
        records = csv.read_raw_csv(
            spark, str(tmp_path / "product_000001.csv"), PRODUCTS
        )
        assert len(records.collect()) == 2000 - 1 - 40


def test_strict_reader_handles_quotes_padding_and_line_breaks(spark, tmp_path):
    (tmp_path / "p.csv").write_text(
        'a,b,c\n P1 , " two\nlines, ""x"" " ,""\nP2,a\\b,\n'
    )
    records = csv.read_raw_csv(spark, str(tmp_path), PRODUCTS, multi_line=True)
    assert_rows(records, [("P1", ' two\nlines, "x" ', None), ("P2", "a\\b", None)])
    assert records.inputFiles() == [(tmp_path / "p.csv").as_uri()]


@pytest.mark.parametrize(
    "record", ["P1,short", "P1,too,long,", 'P1,"a"b,c', 'P1,"two\nlines",c']
)
def test_strict_reader_raises_on_malformed_records(spark, tmp_path, record):
    (tmp_path / "p.csv").write_text(f"a,b,c\n{record}\n")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        csv.read_raw_csv(spark, str(tmp_path), PRODUCTS).collect()


def test_new_upload_with_reused_file_name_is_loaded_once(warehouse, tmp_path):
    def load_new_files():
        with new_lines(str(tmp_path / "uploads"), warehouse) as lines:
            load_files(lines, warehouse, [PRODUCTS])
            return lines.count()

    for day, product_id in (("mon", "P1"), ("tue", "P2"), ("mon", "P33")):
        (tmp_path / "uploads" / day).mkdir(parents=True, exist_ok=True)
        (tmp_path / "uploads" / day / "product.csv").write_text(
            f"header\n{product_id},a,b\nshort"
        )
        assert (load_new_files(), load_new_files()) == (3, 0)
    loaded = loaded_records(warehouse, [PRODUCTS]).select("product_id")
    assert_rows(loaded, [["P1"], ["P2"], ["P33"]])
    assert rejected_lines_table(warehouse).read().count() == 3


@pytest.mark.parametrize("interrupted", ["rejected_lines", "raw_customers"])
def test_load_is_idempotent_after_failure(spark, awkward_dir, warehouse, interrupted):
    lines = spark.read.parquet(f"{awkward_dir}/staged_csv_lines.parquet").drop(
        "line_id"
    )
    load_files(lines.filter(F.col("file_name").endswith("_1.csv")), warehouse)
    with stopping_at(interrupted):
        load_files(lines, warehouse)
    load_files(lines, warehouse)
    load_files(lines, warehouse)

    expected_counts = (
        csv.line_counts(lines)
        .filter("loaded_lines > 0")
        .select("file_name", "loaded_lines")
    )
    assert row_multiset(
        loaded_records(warehouse, FEEDS).groupBy("file_name").count()
    ) == row_multiset(expected_counts)
    assert row_multiset(rejected_lines_table(warehouse).read()) == row_multiset(
        csv.rejected_lines(lines)
    )
