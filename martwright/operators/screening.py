"""Bloom filters for prefiltering a large table by join key without shuffling it.

When the keys are too large to broadcast, a Bloom filter of them is broadcast instead. It has no
false negatives, and a subsequent exact join removes the few false positives.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import Names, as_names
from martwright.sources.sizes import fits_broadcast

# Each key sets one bit in every 64-bit word of its block. The false positive rate is about 1%.
_WORD_COLUMNS = ("_word_0", "_word_1", "_word_2", "_word_3")
_KEYS_PER_BLOCK = 20
# Caps the broadcast at about 64 MB. Beyond that, more false positives reach the exact join.
_MAX_BLOCKS = 1_000_000


@dataclass(frozen=True)
class BloomFilterSplit:
    """Rows split into definite non-matches (``clear``) and possible matches (``candidates``)."""

    clear: DataFrame
    candidates: DataFrame


def needs_bloom_filter(rows: DataFrame, keys_df: DataFrame) -> bool:
    """Return whether joining on all columns of ``keys_df`` would shuffle many ``rows``."""
    flagged_keys = keys_df.select("*", F.xxhash64(*keys_df.columns) == 0)
    return not (
        rows.isStreaming or fits_broadcast(rows) or fits_broadcast(flagged_keys)
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: Names
) -> BloomFilterSplit:
    """Split ``rows``, without shuffling them, by whether their key may appear in ``lookup``."""
    bloom, condition = _build_bloom_filter(lookup, key)
    return BloomFilterSplit(
        rows.join(bloom, condition, "left_anti"),
        rows.join(bloom, condition, "left_semi"),
    )


def with_candidate_flag(
    rows: DataFrame, lookup: DataFrame, key: Names, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true for rows that :func:`split_by_bloom_filter` treats as candidates."""
    bloom, condition = _build_bloom_filter(lookup, key)
    return rows.join(bloom, condition, "left").select(
        *rows.columns, F.isnotnull("_block").alias(flag_column)
    )


def _build_bloom_filter(lookup: DataFrame, key: Names) -> tuple[DataFrame, Column]:
    """Return the Bloom filter blocks and the join condition that tests membership."""
    num_blocks = min(lookup.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
    key_hash = F.xxhash64(*as_names(key))
    block_index = F.pmod(
        F.shiftright(key_hash, 6 * len(_WORD_COLUMNS)), F.lit(num_blocks)
    )
    masks = {
        word: _bit_mask(F.shiftright(key_hash, 6 * i))
        for i, word in enumerate(_WORD_COLUMNS)
    }
    words = (F.bit_or(mask).alias(word) for word, mask in masks.items())
    bloom = F.broadcast(lookup.groupBy(block_index.alias("_block")).agg(*words))
    bit_checks = (F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    return bloom, reduce(and_, bit_checks, block_index == F.col("_block"))


def _bit_mask(hash_value: Column) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the low six bits of ``hash_value``."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), hash_value.bitwiseAND(63).cast("int")
    )
