"""Helpers for document DataFrames: an integer ``doc_id``, a ``text`` and any other columns."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import flatten_bytes
from martwright.sources.scratch import materialized

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SAMPLE_PARTITIONS = 8


def sanitized_text() -> Column:
    """Return the text all operators use: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def fingerprint() -> Column:
    """Return a 128-bit hash of the text for detecting exact duplicates."""
    return F.unhex(F.md5(sanitized_text()))


def in_fold(fold: int, of: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``of`` equals ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with internal columns."""
    return F.struct("*").alias("row")


def unpack_row_with_results(df: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the :func:`pack_row` struct and add ``result_cols``, replacing same-named columns."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 4 MiB, unless the session already sets a limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def iter_text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Iterate over consecutive slices of about ``slice_bytes``, without splitting any text."""
    _, offsets = flatten_bytes(texts)
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // slice_bytes)) + 1
    return (texts[start:end] for start, end in pairwise([0, *boundaries, len(texts)]))


def map_texts(
    docs: DataFrame,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = 2**18,
) -> Column:
    """Return a column that applies ``function`` to each full text of ``docs`` in an Arrow UDF.

    The function receives slices small enough for its arrays to fit in the CPU cache.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf(return_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(chunk) for chunk in iter_text_slices(texts, slice_bytes)]
        )

    return map_batch(sanitized_text())


@contextmanager
def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_docs: int, max_bytes: int
) -> Iterator[DataFrame]:
    """Sample labelled documents by id hash, as ``draw`` (the hash), ``label`` and full ``text``.

    Labels other than 0 and 1 are ignored, and rows are deduplicated. Texts larger than an eighth
    of ``max_bytes`` are skipped so that none dominates the byte budget. The sample stays
    materialized until the context exits. Only sizes, never texts, go to a single partition.
    """
    sampled_labels = (
        labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .select(
            "doc_id", F.xxhash64("doc_id").alias("draw"), F.col(label).alias("label")
        )
        .orderBy("draw", "label")
        .limit(max_docs)
    )
    text_bytes = F.octet_length("text")
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("draw", "label", sanitized_text().alias("text"))
        .filter(text_bytes <= max_bytes // 8)
    )
    with materialized(
        texts.distinct().repartition(_SAMPLE_PARTITIONS, "draw")
    ) as examples:
        sizes = examples.groupBy("draw").agg(F.sum(text_bytes).alias("size"))
        running_totals = sizes.withColumn(
            "so_far", F.sum("size").over(Window.orderBy("draw"))
        )
        max_hash = (
            running_totals.filter(F.col("so_far") <= max_bytes)
            .agg(F.max("draw"))
            .first()[0]
        )
        yield examples.filter(F.col("draw") <= F.lit(max_hash))
