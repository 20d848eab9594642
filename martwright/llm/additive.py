"""Language models that score a text by summing the log-probabilities of its units, such as words.

Each model is a table with one row per distinct unit, so it grows with the corpus and is never
collected in full. Scoring sends a bounded number of the most frequent units to every task for a
map-side lookup. Only occurrences of the rarer units are shuffled and joined. This covers the full
vocabulary while keeping hot keys out of the join to avoid skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm import arrays
from martwright.llm.corpus import (
    pack_row,
    limit_arrow_batch_size,
    map_texts,
    iter_text_slices,
    sanitized_text,
    unpack_row_with_results,
)
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import materialize

Tokenizer = Callable[[pa.Array], pa.ListArray]

_SLICE_BYTES = 2**21
_MAX_BUFFERED_COUNTS = 2**19


@dataclass(frozen=True)
class AdditiveModel:
    """A tokenizer and its :func:`count_units` table, with an added ``log10_probability`` column."""

    split: Tokenizer
    table: DataFrame


def count_units(
    docs: DataFrame, is_training: Column, split: Tokenizer, unit_type: str
) -> DataFrame:
    """Count occurrences of each ``unit`` in all texts (``uses``) and training texts (``count``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in batches:
            for weight in (0, 1):
                subset = batch["text"].filter(pc.equal(batch["weight"], weight))
                for texts in (
                    iter_text_slices(subset, _SLICE_BYTES) if len(subset) else ()
                ):
                    units, counts = pc.value_counts(split(texts).flatten()).flatten()
                    train_counts = pc.multiply(counts, weight)
                    buffer.append(
                        pa.table({"unit": units, "uses": counts, "count": train_counts})
                    )
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                yield from _merge_counts(buffer)
                buffer = []
        yield from _merge_counts(buffer)

    limit_arrow_batch_size(docs.sparkSession)
    weight = F.when(is_training, 1).otherwise(0).alias("weight")
    return (
        docs.select(sanitized_text().alias("text"), weight)
        .mapInArrow(count_partition, f"unit {unit_type}, uses long, count long")
        .groupBy("unit")
        .agg(F.sum("uses").alias("uses"), F.sum("count").alias("count"))
    )


def score_texts(
    docs: DataFrame, max_frequent_units: int = 2**18, **models: AdditiveModel
) -> DataFrame:
    """Replace the text column with a score struct for each of the ``models`` fitted on ``docs``.

    Each struct has ``n_units``, ``n_known`` (units seen in training) and ``log10_probability``. At
    most ``max_frequent_units`` units per model are sent to tasks for map-side lookup. Null text is
    treated as empty. All rows are scored, including duplicates and rows without an id. Existing
    columns with the same name as a model are replaced.
    """
    partial_scores = []
    for name, model in models.items():
        lookup_fn = partial(
            _look_up_frequent_units,
            split=model.split,
            frequent=_get_most_frequent_units(model.table, max_frequent_units),
        )
        rare_type = f"array<{model.table.schema['unit'].dataType.simpleString()}>"
        schema = f"struct<units:long, known:long, total:double, rare:{rare_type}>"
        partial_scores.append(
            map_texts(docs, lookup_fn, schema, _SLICE_BYTES).alias(name)
        )
    row = pack_row().dropFields("text").alias("row")
    rows = materialize(
        docs.select(
            row, *partial_scores, F.monotonically_increasing_id().alias("row_id")
        )
    )

    scored = rows
    for name, model in models.items():
        rare_units = rows.select("row_id", F.explode(F.col(name)["rare"]).alias("unit"))
        rare_scores = (
            lookup_join(rare_units, model.table, "unit", "inner")
            .groupBy("row_id")
            .agg(F.count_if(F.col("count") > 0), F.sum("log10_probability"))
            .toDF("row_id", "rare_known", "rare_total")
        )
        combined_score = F.struct(
            F.col(name)["units"].alias("n_units"),
            (F.col(name)["known"] + F.zeroifnull("rare_known")).alias("n_known"),
            (F.col(name)["total"] + F.zeroifnull("rare_total")).alias(
                "log10_probability"
            ),
        )
        scored = scored.join(rare_scores, "row_id", "left").withColumn(
            name, combined_score
        )
        scored = scored.drop("rare_known", "rare_total")
    return unpack_row_with_results(scored, *models)


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    if not counts:
        return []
    by_unit = pa.concat_tables(counts).group_by("unit", use_threads=False)
    sums = by_unit.aggregate([("uses", "sum"), ("count", "sum")])
    return sums.rename_columns({"uses_sum": "uses", "count_sum": "count"}).to_batches(
        2**16
    )


def _get_most_frequent_units(table: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` top units, using a frequency histogram to avoid sorting the table."""
    bucket = F.floor(F.log2("uses") * 8)
    histogram = sorted(table.groupBy(bucket).agg(F.count("*")).collect(), reverse=True)
    num_buckets = np.searchsorted(
        np.cumsum([size for _, size in histogram]), limit, side="right"
    )
    frequent = table.filter(
        bucket >= histogram[num_buckets - 1][0] if num_buckets else F.lit(False)
    )
    return frequent.select(
        "unit", (F.col("count") > 0).alias("known"), "log10_probability"
    ).toArrow()


def _look_up_frequent_units(
    texts: pa.Array, split: Tokenizer, frequent: pa.Table
) -> pa.StructArray:
    """Return each text's partial sums over frequent units and the list of its remaining units."""
    tokenized = split(texts)
    units = tokenized.flatten()
    lengths = tokenized.value_lengths().to_numpy().astype(np.int64)
    offsets = arrays.lengths_to_offsets(lengths)
    lookup_indices = pc.index_in(units, frequent["unit"]).fill_null(-1).to_numpy()
    known, log_probs = (
        np.append(frequent[name], False) for name in ("known", "log10_probability")
    )
    rare_indices = np.flatnonzero(lookup_indices < 0)
    return arrays.as_structs(
        units=lengths,
        known=arrays.list_sums(known[lookup_indices], offsets, np.int64),
        total=arrays.list_sums(log_probs[lookup_indices], offsets),
        rare=arrays.as_lists(
            units.take(rare_indices), np.searchsorted(rare_indices, offsets)
        ),
    )
