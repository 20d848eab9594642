"""Parsing of uploaded CSV files with one record per line, using a feed's all-string schema.

Fields are comma-delimited and trimmed of surrounding spaces and tabs. A field may be enclosed
in double quotes, with embedded quotes escaped by doubling. An empty field is null. Line 1 is a
header. Spark's CSV reader is lenient about malformed quoting, so lines are validated against
these rules instead, and invalid lines are rejected with a reason.

Loads operate on *lines*: rows of ``file_name``, ``file_kind``, ``line_no``, ``line_text``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.sources.feeds import FEEDS, Feed
from martwright.sources.scratch import materialize

LINE_COLUMNS = ("file_name", "file_kind", "line_no", "line_text")
LINE_SCHEMA = "file_name string, file_kind string, line_no bigint, line_text string"
# Hidden column that tracks which source files have been loaded into a table.
FILE_ID = "_file_id"

# Possessive quantifiers keep matching linear and non-recursive regardless of line length.
_PADDING = r"[ \t]*+"
_QUOTED = r'"(?:[^"]++|"")*+"'
_BARE = r'(?!")[^,]*+'
_FIELD = f"{_PADDING}({_QUOTED}|{_BARE}){_PADDING}"

# sales_fact.csv and sales_fact_000001.csv.gz both have the file kind sales_fact.
_FILE_KIND_PATTERN = r"^(.*?)(?:[_-]\d|\.|\z)"


def read_raw_csv(
    spark: SparkSession, path: str, feed: Feed, multi_line: bool = False
) -> DataFrame:
    """Read all CSV files at ``path`` in a single scan, regardless of file name.

    Intended for well-formed files: a malformed record fails the job instead of being quarantined.
    With ``multi_line``, quoted fields may contain line breaks, but files are not splittable.
    """
    return spark.read.csv(
        path,
        ", ".join(f"{name} string" for name in feed.fields),
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
        multiLine=multi_line,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
    )


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under ``path`` as text, one row per line."""
    return spark.read.text(path, recursiveFileLookup=True)


def file_identity() -> list[Column]:
    """Derive ``FILE_ID`` and ``modified`` from file metadata. A modified file gets a new ID."""
    modified = F.unix_micros("_metadata.file_modification_time")
    fingerprint = F.concat_ws(
        " ", modified, "_metadata.file_size", "_metadata.file_path"
    )
    return [F.md5(fingerprint).alias(FILE_ID), modified.alias("modified")]


def with_file_id(lines: DataFrame) -> DataFrame:
    """Derive ``FILE_ID`` from file kind and name if missing, as for lines read from a table."""
    if FILE_ID in lines.columns:
        return lines
    return lines.withColumn(FILE_ID, F.concat_ws("/", "file_kind", "file_name"))


def with_file_position(text_df: DataFrame) -> DataFrame:
    """Add file metadata and the split offset to each row of a batch or streaming text source."""
    return text_df.select(
        F.col("_metadata.file_name").alias("file_name"),
        *file_identity(),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Add line numbers and the file kind to the unshuffled output of :func:`with_file_position`.

    The file kind is parsed from the file name. Large files are read in multiple splits, so a line
    number is the position within its split plus the line count of all preceding splits, which
    avoids sorting the file. Positions are materialized first because Spark may split the files
    differently on a second read if the cluster has been resized.
    """
    split_keys = [FILE_ID, "split_start"]
    indexed_lines = materialize(
        text_df.withColumn("place", F.monotonically_increasing_id())
    )
    split_stats = indexed_lines.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("place").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy(FILE_ID).orderBy("split_start")
    )
    offsets = split_stats.select(
        *split_keys, (cumulative_lines - F.col("last")).alias("shift")
    )
    return indexed_lines.join(materialize(offsets), split_keys).select(
        "file_name",
        F.regexp_extract("file_name", _FILE_KIND_PATTERN, 1).alias("file_kind"),
        (F.col("place") + F.col("shift")).alias("line_no"),
        "line_text",
        FILE_ID,
        "modified",
    )


def accepted_records(
    lines: DataFrame,
    feed: Feed,
    lineage_columns: Sequence[str] = ("file_name", "line_no"),
) -> DataFrame:
    """Parse the feed's well-formed lines into fields, keeping ``lineage_columns``."""
    valid_lines = lines.filter(
        (F.col("file_kind") == feed.file_kind)
        & ~_is_skipped()
        & _has_fields(len(feed.fields))
    )
    return valid_lines.withColumn("fields", _parse_fields(F.col("line_text"))).select(
        *lineage_columns,
        *(
            F.get("fields", position).alias(name)
            for position, name in enumerate(feed.fields)
        ),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are neither skipped nor accepted, with a rejection ``reason``."""
    reason = (
        F.when(
            ~F.col("file_kind").isin([feed.file_kind for feed in FEEDS]),
            "unknown_file_kind",
        )
        .when(
            F.col("line_text").rlike(rf"^{_FIELD}(?:,{_FIELD})*+\z"),
            "wrong_field_count",
        )
        .otherwise("broken_quoting")
    )
    return lines.filter(_outcome() == "rejected").withColumn("reason", reason)


def line_counts(lines: DataFrame) -> DataFrame:
    """Count the total, skipped, loaded and rejected lines per file."""
    return (
        lines.withColumn("outcome", _outcome())
        .groupBy("file_name", "file_kind")
        .agg(
            F.count("*").alias("total_lines"),
            *(
                F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_lines")
                for outcome in ("skipped", "loaded", "rejected")
            ),
        )
    )


def _is_skipped() -> Column:
    return (F.col("line_no") == 1) | F.col("line_text").rlike(rf"^{_PADDING}\z")


def _has_fields(count: int) -> Column:
    return F.col("line_text").rlike(rf"^{_FIELD}(?:,{_FIELD}){{{count - 1}}}\z")


def _outcome() -> Column:
    outcome = F.when(_is_skipped(), "skipped")
    for feed in FEEDS:
        matches_feed = (F.col("file_kind") == feed.file_kind) & _has_fields(
            len(feed.fields)
        )
        outcome = outcome.when(matches_feed, "loaded")
    return outcome.otherwise("rejected")


def _parse_fields(line: Column) -> Column:
    matches = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"{_FIELD},"), 1)
    tokens = F.when(line.contains('"'), matches).otherwise(F.split(line, ","))
    return F.transform(
        F.transform(tokens, lambda token: F.btrim(token, F.lit(" \t"))), _unquote
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
