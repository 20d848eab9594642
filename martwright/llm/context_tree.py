"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions, each with its own tree over the preceding
bytes. A node predicts the next bit from its counts with the Krichevsky-Trofimov (KT) estimator,
and mixes that with its child's prediction, weighted by their likelihoods on the training data.
The model is frozen after training, so a byte's code length depends only on its n-gram: the byte
and its context.

Weights are computed bottom-up, one depth at a time, with the n-grams shuffled by context. A
context has at most 256 n-grams and 256 children, so frequent contexts do not cause skew. The
predictions are then mixed top-down.

The byte 0xFF, which UTF-8 never uses, pads the context at the start of a text and marks its end.
"""

import math
from contextlib import ExitStack
from functools import partial, reduce
from operator import add, mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm import arrays
from martwright.llm.additive import AdditiveModel, count_units
from martwright.llm.fitting import sigmoid
from martwright.sources.scratch import materialize, materialized

_BOUNDARY = b"\xff"
_BITS = range(8)
_GROUPS_PER_PARTITION = 4
_LOG_GAMMA_TABLE_SIZE = 2048


def fit_context_tree(
    docs: DataFrame, is_training: Column, depth: int = 4
) -> AdditiveModel:
    """Fit a model for scoring ``docs``, with contexts of up to ``depth`` bytes (at most 6).

    Trains on the full text of every row where ``is_training`` is true. A text's units are its
    bytes plus an end marker. With no training data, each unit costs eight bits.
    """
    if not 0 <= depth <= 6:
        raise ValueError("the depth must be from 0 to 6 bytes")
    tokenize = partial(byte_grams, depth=depth)
    ngrams = count_units(docs, is_training, tokenize, "long")
    levels = []
    with ExitStack() as stack:
        for _ in range(depth + 1):
            levels.append(
                stack.enter_context(materialized(_compute_level_weights(ngrams)))
            )
            ngrams = _aggregate_to_parent_level(levels[-1])
        mixed = reduce(_mix_with_ancestors, reversed(levels))
        log_prob = sum(F.log10(F.col("own")[bit]) for bit in _BITS).alias(
            "log10_probability"
        )
        return AdditiveModel(
            tokenize, materialize(mixed.select("unit", "uses", "count", log_prob))
        )


def byte_grams(texts: pa.Array, depth: int) -> pa.ListArray:
    """Encode each byte and end marker of each text, with its context, as an integer.

    From most to least significant: the context, most recent byte first, then the predicted byte.
    """
    padded = pc.binary_join_element_wise(
        _BOUNDARY * depth, texts.cast(pa.binary()), _BOUNDARY, b""
    )
    data, offsets = arrays.flatten_bytes(padded)
    is_target = np.ones(len(data), bool)
    is_target[offsets[:-1, None] + np.arange(depth)] = False
    # Read a little-endian int64 at every byte offset, so later bytes are more significant.
    contexts = np.ndarray(len(data) - depth, "<i8", np.pad(data, (0, 8)), strides=1)
    ngrams = contexts[is_target[depth:]]
    ngrams &= 256**depth - 1
    ngrams <<= 8
    ngrams |= data[is_target]
    return arrays.as_lists(ngrams, offsets - depth * np.arange(len(offsets)))


def _parent_gram() -> Column:
    """Return the n-gram with its oldest context byte dropped."""
    return F.shiftright("unit", 16) * 256 + F.col("unit") % 256


def _aggregate_to_parent_level(level: DataFrame) -> DataFrame:
    child_log_probs = F.array(*(F.sum(F.col("weighted")[bit]) for bit in _BITS)).alias(
        "below"
    )
    counts = (F.sum(name).alias(name) for name in ("uses", "count"))
    return level.groupBy(_parent_gram().alias("unit")).agg(*counts, child_log_probs)


def _mix_with_ancestors(above: DataFrame, level: DataFrame) -> DataFrame:
    """Return the n-grams of ``level`` with ``own`` and ``passed`` accumulated from the root."""
    above = above.selectExpr(
        "unit AS parent", "own AS own_above", "passed AS passed_above"
    )
    joined = level.withColumn("parent", _parent_gram()).join(above, "parent")
    own_term = F.zip_with(
        "own_above", F.zip_with("passed_above", "own", mul), add
    ).alias("own")
    child_weights = F.zip_with("passed_above", "passed", mul).alias("passed")
    return joined.select("unit", "uses", "count", own_term, child_weights)


def _compute_level_weights(ngrams: DataFrame) -> DataFrame:
    """Compute three weight arrays, with one value per bit, for the n-grams at one depth.

    If a node's child predicts the n-gram's bit with probability p, the node predicts
    ``own + passed * p``. Summed over a node's n-grams, ``weighted`` is the log-probability of all
    its training bits. ``below`` is the same for its children combined, and is absent for leaves.
    """

    def compute_group_weights(group: pa.Table) -> pa.Table:
        group, child_log_probs = group.sort_by("unit"), [None] * len(_BITS)
        if "below" in group.column_names:
            child_log_probs = (
                pc.list_flatten(group["below"]).to_numpy().reshape(-1, len(_BITS)).T
            )
        units = group["unit"].to_numpy()
        counts = group["count"].to_numpy()
        results = np.stack(
            [
                _compute_bit_weights(units, counts, bit, child_log_probs[bit])
                for bit in _BITS
            ],
            axis=-1,
        )
        offsets = np.arange(len(group) + 1) * len(_BITS)
        group = group.select(["unit", "uses", "count"])
        for name, values in zip(("own", "passed", "weighted"), results, strict=True):
            group = group.append_column(name, arrays.as_lists(values.ravel(), offsets))
        return group

    num_partitions = int(ngrams.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    context_hash = F.xxhash64(F.shiftright("unit", 8))
    weights_schema = "own array<double>, passed array<double>, weighted array<double>"
    return (
        ngrams.withColumn(
            "group", F.pmod(context_hash, F.lit(_GROUPS_PER_PARTITION * num_partitions))
        )
        .groupBy("group")
        .applyInArrow(
            compute_group_weights, f"unit long, uses long, count long, {weights_schema}"
        )
    )


def _compute_bit_weights(
    ngrams: np.ndarray, counts: np.ndarray, bit: int, child_log_probs: np.ndarray | None
) -> np.ndarray:
    """Compute ``own``, ``passed`` and ``weighted`` for one bit position.

    A node is identified by the context and the byte's higher-order bits.
    """
    bit_values = ngrams >> bit & 1
    _, first_indices, nodes = np.unique(
        ngrams >> (bit + 1), return_index=True, return_inverse=True
    )
    bit_counts = np.bincount(
        2 * nodes + bit_values, counts, 2 * len(first_indices)
    ).reshape(-1, 2)
    kt_log_probs = _log_kt(*bit_counts.astype(np.int64).T)
    child_weights, weighted = np.zeros((2, len(ngrams)))
    if child_log_probs is None:
        weighted[first_indices] = kt_log_probs
    else:
        child_totals = np.bincount(nodes, child_log_probs)
        weighted[first_indices] = np.logaddexp(kt_log_probs, child_totals) - math.log(2)
        child_weights = sigmoid(child_totals - kt_log_probs)[nodes]
    kt_estimate = (bit_counts[nodes, bit_values] + 0.5) / (
        bit_counts.sum(axis=1)[nodes] + 1
    )
    return np.stack([(1 - child_weights) * kt_estimate, child_weights, weighted])


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the KT log-probability of a sequence with the given counts of zeros and ones."""
    log_numerator = _log_gamma_of_half(2 * zeros + 1) + _log_gamma_of_half(2 * ones + 1)
    return (
        log_numerator - _log_gamma_of_half(2 * (zeros + ones) + 2) - math.log(math.pi)
    )


_LOG_GAMMA_OF_HALF = np.array(
    [math.inf, *(math.lgamma(n / 2) for n in range(1, _LOG_GAMMA_TABLE_SIZE + 1))]
)


def _log_gamma_of_half(numbers: np.ndarray) -> np.ndarray:
    values = _LOG_GAMMA_OF_HALF[np.minimum(numbers, _LOG_GAMMA_TABLE_SIZE)]
    exceeds_table = numbers > _LOG_GAMMA_TABLE_SIZE
    values[exceeds_table] = [
        math.lgamma(number / 2) for number in numbers[exceeds_table].tolist()
    ]
    return values
