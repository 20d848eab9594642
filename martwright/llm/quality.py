"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is classified as good or bad from its own shape features and the features and labels of
adjacent lines. A document's score is the length-weighted mean probability that its lines are good.

Blank lines are skipped. Null, empty or blank text has no lines and scores 0. Each row is scored
independently on its full text, so duplicate rows and null ids need no special handling.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm import arrays
from martwright.llm.chain_crf import ChainCrf
from martwright.llm.corpus import labelled_sample, map_texts, sanitized_text

_UNCOUNTED, _LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = _KINDS = range(6)
_NUM_SHAPE_FEATURES = 13

# The prior is biased towards classifying a line as good.
_UNTRAINED_MODEL = ChainCrf(
    np.append(2.0, np.zeros(3 * _NUM_SHAPE_FEATURES - 1)), coupling=0.0
)


def _build_byte_class_table() -> np.ndarray:
    """Classify characters by their UTF-8 lead byte, which separates most symbols from letters."""
    byte_classes = np.full(256, _SYMBOL, np.uint8)
    byte_classes[[*string.whitespace.encode(), *range(0x80, 0xC0)]] = _UNCOUNTED
    byte_classes[
        [*string.ascii_lowercase.encode(), *range(0xC3, 0xE2), *range(0xE3, 0xEF)]
    ] = _LETTER
    byte_classes[list(string.ascii_uppercase.encode())] = _CAPITAL
    byte_classes[list(string.digits.encode())] = _DIGIT
    byte_classes[list(b".,;:?'\"()-")] = _PUNCTUATION
    return byte_classes


_BYTE_CLASS_TABLE = _build_byte_class_table()


@dataclass(frozen=True)
class _Lines:
    """Parsed lines of a batch. ``starts`` (relative to each text) and ``sizes`` are in bytes."""

    offsets: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    shapes: np.ndarray

    def good(self, model: ChainCrf) -> np.ndarray:
        line_counts = np.diff(self.offsets)
        return model.marginals(
            _with_neighbour_features(self.shapes, line_counts), line_counts
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_docs: int = 8_000,
    max_bytes: int = 24 * 2**20,
) -> ChainCrf:
    """Fit the CRF on at most ``max_docs`` labelled documents and ``max_bytes`` of text in total.

    Lines inherit their document's label (1 is good). Documents are concatenated in pairs so the CRF
    also sees label transitions within a chain. With no labels, the model accepts every line.
    """
    with labelled_sample(docs, labels, label_col, max_docs, max_bytes) as sample:
        shapes_col = map_texts(sample, _extract_shape_features, "array<float>").alias(
            "shapes"
        )
        examples = sample.select("draw", "label", shapes_col).toArrow().sort_by("draw")
    doc_features = examples["shapes"].combine_chunks()
    line_counts = doc_features.value_lengths().to_numpy() // _NUM_SHAPE_FEATURES
    chain_lengths = np.bincount(
        np.repeat(np.arange(len(line_counts)) // 2, line_counts)
    )
    features = _with_neighbour_features(
        doc_features.flatten().to_numpy().reshape(-1, _NUM_SHAPE_FEATURES),
        chain_lengths,
    )
    line_labels = np.repeat(examples["label"].to_numpy(), line_counts)
    return _UNTRAINED_MODEL.fitted(features, line_labels, chain_lengths, penalty=0.3)


def quality_score(docs: DataFrame, model: ChainCrf) -> Column:
    """Return a column for ``docs`` with the expected fraction of text (0 to 1) in good lines."""

    def score_batch(texts: pa.Array) -> pa.Array:
        lines = _parse_lines(texts)
        good_bytes = arrays.list_sums(lines.good(model) * lines.sizes, lines.offsets)
        return pa.array(
            good_bytes / np.maximum(arrays.list_sums(lines.sizes, lines.offsets), 1)
        )

    return map_texts(docs, score_batch, "double")


def label_lines(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Return one row per line: ``doc_id``, ``start`` byte, ``line``, ``probability``, ``is_good``."""

    def score_line_spans(texts: pa.Array) -> pa.Array:
        lines = _parse_lines(texts)
        spans = arrays.as_structs(
            start=lines.starts, size=lines.sizes, good=lines.good(model)
        )
        return arrays.as_lists(spans, lines.offsets)

    docs_with_spans = docs.select(
        "doc_id",
        sanitized_text().cast("binary").alias("bytes"),
        map_texts(
            docs, score_line_spans, "array<struct<start:long, size:long, good:double>>"
        ).alias("spans"),
    )
    return docs_with_spans.select("doc_id", "bytes", F.inline("spans")).select(
        "doc_id",
        "start",
        F.substring("bytes", F.col("start") + 1, F.col("size"))
        .cast("string")
        .alias("line"),
        F.col("good").alias("probability"),
        (F.col("good") >= 0.5).alias("is_good"),
    )


def _parse_lines(texts: pa.Array) -> _Lines:
    data, text_offsets = arrays.flatten_bytes(texts)
    word_starts, word_ends = arrays.find_runs(~arrays.is_space(data), text_offsets)
    raw_line_starts, _ = arrays.find_runs(data != ord("\n"), text_offsets)
    word_offsets = np.unique(
        np.searchsorted(word_starts, np.append(raw_line_starts, len(data)))
    )
    starts = word_starts[word_offsets[:-1]]
    ends = word_ends[word_offsets[1:] - 1]
    word_counts = np.diff(word_offsets)

    byte_classes = _BYTE_CLASS_TABLE[data]
    line_bounds = np.append(starts, len(data))
    class_counts = np.stack(
        [
            arrays.list_sums(byte_classes == byte_class, line_bounds, np.int32)
            for byte_class in _KINDS[1:]
        ]
    )
    char_counts = np.maximum(class_counts.sum(axis=0), 1)
    is_repeated_word, is_repeated_bigram = _find_repetitions(
        arrays.hash_spans(data, word_starts, word_ends),
        np.searchsorted(word_starts, text_offsets),
    )
    shape_features = [
        *np.sqrt(class_counts / char_counts),
        np.log1p(word_counts) / 4,
        np.minimum(char_counts / word_counts, 24) / 8,
        arrays.list_sums(byte_classes[word_ends - 1] == _SYMBOL, word_offsets)
        / word_counts,
        arrays.list_sums(is_repeated_word, word_offsets) / word_counts,
        arrays.list_sums(is_repeated_bigram, word_offsets) / word_counts,
        byte_classes[starts] == _CAPITAL,
        byte_classes[ends - 1] == _PUNCTUATION,
    ]
    line_offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(line_offsets))
    # Weight by log word count, since the same features are stronger evidence on a longer line.
    weighted_features = np.column_stack(
        [
            np.ones(len(word_counts)),
            *np.stack(shape_features) * np.log1p(word_counts) / 3,
        ]
    )
    return _Lines(line_offsets, starts - text_starts, ends - starts, weighted_features)


def _find_repetitions(
    word_hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for consecutive duplicate words and for bigrams seen earlier in the same text."""
    text_indices, positions = arrays.list_indices_and_positions(np.diff(offsets))
    prev_hashes = np.where(positions > 0, np.roll(word_hashes, 1), 0)
    bigram_hashes = (
        arrays.splitmix64_finalize(prev_hashes + text_indices.astype(np.uint64))
        + word_hashes
    )
    is_repeated_bigram = np.ones(len(word_hashes), bool)
    is_repeated_bigram[np.unique(bigram_hashes, return_index=True)[1]] = False
    return word_hashes == prev_hashes, is_repeated_bigram


def _extract_shape_features(texts: pa.Array) -> pa.Array:
    lines = _parse_lines(texts)
    return arrays.as_lists(
        lines.shapes.astype(np.float32).ravel(), lines.offsets * _NUM_SHAPE_FEATURES
    )


def _with_neighbour_features(
    features: np.ndarray, chain_lengths: np.ndarray
) -> np.ndarray:
    """Append the features of the previous and next lines, zero-padded at chain boundaries."""
    has_prev = (arrays.list_indices_and_positions(chain_lengths)[1] > 0)[:, None]
    prev_features = np.roll(features, 1, axis=0) * has_prev
    next_features = np.roll(features * has_prev, -1, axis=0)
    return np.hstack([features, prev_features, next_features], dtype=np.float64)
