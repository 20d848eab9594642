"""Ingest uploaded CSV files into the raw layer."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.models.catalog import Catalog
from martwright.operators.joins import lookup_join, union_all, union_labelled
from martwright.plans.build import build_models
from martwright.session import parallel_map
from martwright.settings import Settings
from martwright.sources import csv
from martwright.sources.feeds import FEEDS, Feed
from martwright.sources.sizes import with_size_stats
from martwright.sources.tables import Table
from martwright.sources.warehouse import Warehouse


def raw_table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.table("raw", feed.raw)


def rejected_lines_table(warehouse: Warehouse) -> Table:
    return warehouse.table("quality", "rejected_lines")


@contextmanager
def new_lines(path: str, warehouse: Warehouse) -> Iterator[DataFrame]:
    """Yield the lines of unprocessed files under ``path`` and checkpoint the files on success.

    Files are identified by path, size and modification time, so a re-upload under the same name
    counts as new. Files older than the oldest unprocessed file are never opened.
    """
    spark = warehouse.spark
    checkpoint = warehouse.table("state", "finished_files")
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True).filter(
        "length > 0"
    )
    new_df = _exclude_loaded_files(files_df.select(*csv.file_identity()), checkpoint)
    min_mtime = F.timestamp_micros(
        F.lit(new_df.agg(F.min("modified")).first()[0]).cast("bigint")
    )
    df = csv.read_text(spark, path).filter(
        F.col("_metadata.file_modification_time") >= min_mtime
    )
    lines_df = _exclude_loaded_files(
        csv.number_lines(csv.with_file_position(df)), checkpoint
    )
    yield lines_df
    checkpoint.append(lines_df.select("file_name", csv.FILE_ID).distinct())


def load_files(
    lines_df: DataFrame, warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Append records from new files to their raw tables and quarantine invalid lines.

    The load is idempotent: each table appends whole files atomically and skips those already
    loaded, so it is safe to rerun after an interruption at any point. Files whose kind matches no
    known feed are quarantined in full.
    """
    deferred_kinds = [feed.file_kind for feed in FEEDS if feed not in feeds]
    lines_df = csv.with_file_id(lines_df).filter(
        ~F.col("file_kind").isin(deferred_kinds)
    )
    lines_df = _exclude_loaded_files(
        lines_df, *(raw_table(warehouse, feed) for feed in feeds)
    )
    # Write rejected lines first, because a file is never reprocessed once it is in a raw table.
    quarantine_lines(lines_df, warehouse)

    def load_feed(feed: Feed) -> None:
        accepted_df = csv.accepted_records(lines_df, feed, ["file_name", csv.FILE_ID])
        raw_table(warehouse, feed).append(accepted_df)

    parallel_map(warehouse.spark, load_feed, feeds)


def quarantine_lines(df: DataFrame, warehouse: Warehouse) -> None:
    """Append rejected lines with their file, line number and reason, at most once per file."""
    table = rejected_lines_table(warehouse)
    rejected_df = csv.rejected_lines(
        csv.with_file_id(df).select(*csv.LINE_COLUMNS, csv.FILE_ID)
    )
    table.append(_exclude_loaded_files(rejected_df, table))


def loaded_records(warehouse: Warehouse, feeds: Sequence[Feed]) -> DataFrame:
    """Union the feeds' raw tables, labelling each row with its ``file_kind``."""
    dfs_by_kind = {feed.file_kind: raw_table(warehouse, feed).read() for feed in feeds}
    return union_labelled("file_kind", dfs_by_kind)


def build_from_files(
    lines_df: DataFrame, warehouse: Warehouse, settings: Settings
) -> Catalog:
    """Load new files, then rebuild every model from all files loaded so far."""
    load_files(lines_df, warehouse)
    catalog = Catalog(warehouse.spark, warehouse=warehouse, settings=settings)
    build_models(catalog, full_refresh=True)
    return catalog


def _exclude_loaded_files(df: DataFrame, *tables: Table) -> DataFrame:
    """Drop rows whose file ID already exists in any of ``tables``."""
    id_dfs = [
        table.read(with_hidden=True).select(csv.FILE_ID)
        for table in tables
        if table.exists()
    ]
    if not id_dfs:
        return df
    loaded_files_df = with_size_stats(union_all(id_dfs).distinct())
    return lookup_join(df, loaded_files_df, csv.FILE_ID, "left_anti").select(
        *df.columns
    )
