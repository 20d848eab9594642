"""Compression-based toxicity classification using a toxic and a non-toxic dictionary.

Each text is split into word windows, and each window is compressed with both Zstandard
dictionaries. A window counts as evidence if the toxic dictionary saves at least a calibrated number
of bytes. Logistic regression maps the evidence in the highest-scoring passage (a few consecutive
windows) to a probability, so no amount of benign text can dilute an abusive section.

Abusive words are sparse, so two techniques keep noise from masking the signal. First, words are
hashed to 8-byte codes before compression, which prevents accidental substring matches and makes
the savings independent of word length. Second, the dictionaries are trained contrastively: both
contain the most frequent codes, and each adds only the codes that are discriminative for its class.

Each word has one code per form: a few prefix stems and the full word. If inflections and compounds
are discriminative together but too rare to learn individually, the dictionary stores their stem.
Otherwise it stores the full words, because a code only saves bytes once per window.

Null text and text with no words score 0. Each row is scored independently on its full text, so
duplicate rows and null ids need no special handling.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm import arrays
from martwright.llm.corpus import labelled_sample, map_texts
from martwright.llm.fitting import fit_logistic, sigmoid
from martwright.operators.joins import union_all

WINDOW_WORDS = 32
PASSAGE_WINDOWS = 16

_NUM_FOLDS = 4
_STEM_LENGTHS = (3, 4, 6)
_FORMS_PER_WORD = len(_STEM_LENGTHS) + 1
_MAX_COMMON_FORMS = 64
_MAX_DISCRIMINATIVE_FORMS = 8192
# The frequency ratio and G statistic a form must exceed to be discriminative for a class.
_MARKING_RATIO, _MARKING_SIGNIFICANCE = 8, 16
_THRESHOLDS = range(1, 17)
# Weights for the intercept, evidence and length. The prior is biased towards non-toxic.
_UNCALIBRATED_WEIGHTS = np.array([-3.0, 3.0, 0.0])
# Zstandard only compresses a block if that saves several bytes. Zero padding ensures it does.
_PADDING_WORDS = 1


@dataclass(frozen=True)
class Dictionaries:
    """Raw contents of the non-toxic (``ordinary``) and toxic Zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    def savings(self, texts: pa.Array) -> pa.ListArray:
        """Return the additional bytes saved by the toxic dictionary for each window of each text."""
        windows, offsets = _build_windows(texts)
        ordinary_sizes, toxic_sizes = (
            _compressed_lengths(windows, dictionary)
            for dictionary in (self.ordinary, self.toxic)
        )
        return arrays.as_lists(ordinary_sizes - toxic_sizes, offsets)


@dataclass(frozen=True)
class _WordForms:
    """Sorted ``codes`` of words and stems. The form ``shorter[i]`` is a stem of ``longer[i]``."""

    codes: np.ndarray
    shorter: np.ndarray
    longer: np.ndarray

    def without_words(self, counts: np.ndarray, is_selected: np.ndarray) -> np.ndarray:
        """Return ``counts`` with the selected full words' counts subtracted from their stems."""
        is_word = np.bincount(self.longer, minlength=len(counts)) == len(_STEM_LENGTHS)
        edge_mask = (is_word & is_selected)[self.longer]
        residual_counts = counts.copy()
        np.subtract.at(
            residual_counts, self.shorter[edge_mask], counts[self.longer[edge_mask]]
        )
        return residual_counts

    def strongest(self, scores: np.ndarray) -> np.ndarray:
        """Select at most one form per word: the shortest that outscores all of its extensions."""
        max_extension_scores = np.zeros(len(scores))
        np.maximum.at(max_extension_scores, self.shorter, scores[self.longer])
        is_selected = scores > max_extension_scores
        is_selected[self.longer[is_selected[self.shorter]]] = False
        return is_selected


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: Dictionaries
    window_threshold: int
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        savings = self.dictionaries.savings(texts)
        has_words = savings.value_lengths().to_numpy() > 0
        log_odds = _calibration_features(savings, self.window_threshold) @ self.weights
        return pa.array(sigmoid(log_odds) * has_words)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_docs: int = 12_000,
    max_bytes: int = 32 * 2**20,
) -> ToxicityModel:
    """Fit the model on at most ``max_docs`` labelled documents and ``max_bytes`` of text in total.

    The window threshold and logistic weights are calibrated on out-of-fold savings from 4-fold
    cross-validation. With no toxic examples, the model rejects nothing.
    """
    with labelled_sample(docs, labels, label_col, max_docs, max_bytes) as sample:
        examples = sample.withColumn("fold", F.pmod(F.xxhash64("text"), _NUM_FOLDS))
        forms, counts = _count_contexts(examples)
        fold_results = []
        for fold in range(_NUM_FOLDS):
            dictionaries = _train_dictionaries(
                forms, counts.sum(axis=2) - counts[:, :, fold]
            )
            savings = map_texts(examples, dictionaries.savings, "array<int>").alias(
                "savings"
            )
            fold_results.append(
                examples.filter(F.col("fold") == fold).select("draw", "label", savings)
            )
        out_of_fold = union_all(fold_results).toArrow().sort_by("draw")
    savings, true_labels = (
        out_of_fold["savings"].combine_chunks(),
        out_of_fold["label"].to_numpy(),
    )
    fits = {
        threshold: fit_logistic(
            _calibration_features(savings, threshold),
            true_labels,
            _UNCALIBRATED_WEIGHTS,
            penalty=0.3,
        )
        for threshold in _THRESHOLDS
    }
    best_threshold = min(fits, key=lambda threshold: fits[threshold][0])
    return ToxicityModel(
        _train_dictionaries(forms, counts.sum(axis=2)),
        best_threshold,
        fits[best_threshold][1],
    )


def toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    """Return a column for ``docs`` with the probability that each text is toxic."""
    return map_texts(docs, model.probabilities, "double")


def _count_contexts(examples: DataFrame) -> tuple[_WordForms, np.ndarray]:
    """Return the words and stems with their distinct context counts by label and fold.

    Counting distinct contexts rather than occurrences prevents a heavily duplicated text from
    making all of its words look discriminative.
    """
    word_contexts = map_texts(
        examples, _extract_word_contexts, "array<struct<word:long, context:long>>"
    )
    distinct_contexts = (
        examples.select("label", "fold", word_contexts.alias("found"))
        .select("label", "fold", F.inline_outer("found"))
        .groupBy("label", "word", "context")
        .agg(F.min("fold").alias("fold"))
    )
    cell_index = F.col("label") * _NUM_FOLDS + F.col("fold")
    cell_indices = range(2 * _NUM_FOLDS)
    word_counts_expr = F.array(
        *(F.count_if(cell_index == i) for i in cell_indices)
    ).alias("cells")
    form_counts_expr = F.array(*(F.sum(F.col("cells")[i]) for i in cell_indices)).alias(
        "cells"
    )
    word_counts = distinct_contexts.groupBy("word").agg(
        word_counts_expr, F.count("context").alias("total")
    )
    doc_forms = examples.select(
        map_texts(examples, _extract_word_forms, "array<array<long>>").alias("words")
    )
    distinct_forms = doc_forms.select(
        F.explode_outer("words").alias("forms")
    ).distinct()
    form_counts = (
        word_counts.join(distinct_forms, F.col("word") == F.element_at("forms", -1))
        .select("*", F.posexplode("forms").alias("number", "code"))
        .groupBy("code", F.slice("forms", 1, F.col("number")).alias("stems"))
        .agg(form_counts_expr, F.sum("total").alias("total"))
        .filter("total > 2")
        .toArrow()
        .sort_by("code")
    )
    codes = form_counts["code"].to_numpy()
    stems = form_counts["stems"].combine_chunks()
    stem_indices = np.searchsorted(codes, stems.flatten().to_numpy())
    counts = (
        form_counts["cells"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 2, _NUM_FOLDS)
    )
    return (
        _WordForms(codes, stem_indices, stems.value_parent_indices().to_numpy()),
        counts,
    )


def _train_dictionaries(forms: _WordForms, counts: np.ndarray) -> Dictionaries:
    """Build both dictionaries from ``counts``, which has one (non-toxic, toxic) row per form."""
    class_totals = counts.sum(axis=0) + 1
    g_statistics = _compute_g_statistics(counts, class_totals)
    is_discriminative = g_statistics.any(axis=1)
    g_statistics *= (
        _compute_g_statistics(
            forms.without_words(counts, is_discriminative), class_totals
        )
        > 0
    )

    def select_top_codes(mask: np.ndarray, scores: np.ndarray, k: int) -> bytes:
        return forms.codes[mask][np.argsort(scores[mask], kind="stable")[-k:]].tobytes()

    class_codes = [
        select_top_codes(
            forms.strongest(class_scores), class_scores, _MAX_DISCRIMINATIVE_FORMS
        )
        for class_scores in g_statistics.T
    ]
    # Zstandard adapts its search to the dictionary size, so pad both to the same length.
    padding = np.random.default_rng(0).bytes(max(map(len, class_codes)))
    # Match offsets are relative to the end, so shared codes go last to cost the same in both.
    shared_codes = select_top_codes(
        ~is_discriminative, counts.sum(axis=1), _MAX_COMMON_FORMS
    ) + bytes(16)
    return Dictionaries(
        *(
            bytes(8) + padding[len(codes) :] + codes + shared_codes
            for codes in class_codes
        )
    )


def _compute_g_statistics(counts: np.ndarray, class_totals: np.ndarray) -> np.ndarray:
    """Return the G statistic per form and class, or 0 where the form does not indicate the class."""
    expected = counts.sum(axis=1, keepdims=True) * class_totals / class_totals.sum()
    observed_to_expected = np.divide(
        counts, expected, out=np.ones(counts.shape), where=counts > 0
    )
    g_statistics = 2 * (counts * np.log(observed_to_expected)).sum(
        axis=1, keepdims=True
    )
    rates = counts / class_totals
    is_discriminative = (rates > _MARKING_RATIO * rates[:, ::-1]) & (
        g_statistics > _MARKING_SIGNIFICANCE
    )
    return g_statistics * is_discriminative


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of codes per word (stems, then the full word) and each text's row offset.

    Words are lowercased runs of letters and digits.
    """
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    is_word_byte = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    # U+0080 to U+00BF and U+2000 to U+2FFF are punctuation and symbols, such as curly quotes.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        is_word_byte[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = (
            False
        )
    starts, ends = arrays.find_runs(is_word_byte, offsets)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    stem_ends = char_offsets.take(
        np.searchsorted(char_offsets, starts)[:, None] + _STEM_LENGTHS, mode="clip"
    )
    form_ends = np.column_stack([np.minimum(stem_ends, ends[:, None]), ends])
    hashes = arrays.hash_spans(data, starts[:, None], form_ends)
    # Salt with the form index so a short word and its identical stems get different codes.
    codes = arrays.splitmix64_finalize(
        hashes + np.arange(_FORMS_PER_WORD, dtype=np.uint64)
    )
    return codes, np.searchsorted(starts, offsets)


def _extract_word_forms(texts: pa.Array) -> pa.ListArray:
    codes, offsets = _encode_words(texts)
    forms = arrays.as_lists(
        codes.view(np.int64).ravel(), np.arange(len(codes) + 1) * _FORMS_PER_WORD
    )
    return arrays.as_lists(forms, offsets)


def _extract_word_contexts(texts: pa.Array) -> pa.ListArray:
    codes, offsets = _encode_words(texts)
    text_indices, _ = arrays.list_indices_and_positions(np.diff(offsets))
    word_codes = codes[:, -1]
    word_indices = np.arange(len(codes))
    starts = np.maximum(word_indices - 1, offsets[text_indices])
    ends = np.minimum(word_indices + 2, offsets[text_indices + 1])
    context_hashes = arrays.hash_spans(word_codes, starts, ends).view(np.int64)
    return arrays.as_lists(
        arrays.as_structs(word=word_codes.view(np.int64), context=context_hashes),
        offsets,
    )


def _build_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded windows of word codes and each text's offset into them."""
    codes, word_offsets = _encode_words(texts)
    word_counts = np.diff(word_offsets)
    window_offsets = arrays.lengths_to_offsets(-(-word_counts // WINDOW_WORDS))
    text_indices, positions = arrays.list_indices_and_positions(word_counts)
    rows, columns = np.divmod(positions, WINDOW_WORDS)
    windows = np.zeros(
        (window_offsets[-1], WINDOW_WORDS + 2 * _PADDING_WORDS, _FORMS_PER_WORD),
        np.uint64,
    )
    windows[window_offsets[text_indices] + rows, _PADDING_WORDS + columns] = codes
    return windows, window_offsets


def _compressed_lengths(windows: np.ndarray, dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        ),
        compression_params=zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY, min_match=6, search_log=4, window_log=17
        ),
    ).compress
    return np.array([len(compress(window)) for window in windows], np.int32)


def _calibration_features(savings: pa.ListArray, threshold: int) -> np.ndarray:
    """Build per-text features: intercept, log max passage savings (in words), log passage length."""
    bytes_saved = savings.flatten().to_numpy()
    window_counts = savings.value_lengths().to_numpy()
    text_indices, positions = arrays.list_indices_and_positions(window_counts)
    prefix_sums = arrays.lengths_to_offsets(bytes_saved * (bytes_saved >= threshold))
    passage_starts = np.arange(len(bytes_saved)) - np.minimum(
        positions, PASSAGE_WINDOWS - 1
    )
    max_savings = np.zeros(len(window_counts), np.int64)
    np.maximum.at(
        max_savings, text_indices, prefix_sums[1:] - prefix_sums[passage_starts]
    )
    passage_lengths = np.minimum(window_counts, PASSAGE_WINDOWS)
    return np.column_stack(
        [
            np.ones(len(window_counts)),
            np.log1p(max_savings / 8),
            np.log1p(passage_lengths),
        ]
    )
