"""Word shingling (n-grams), MinHash LSH banding and exact Jaccard similarity.

Text is lowercased and split on ASCII whitespace. A text with fewer than n words produces a single
shingle containing all of them. A text with no words produces no shingles.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm import arrays
from martwright.llm.corpus import iter_text_slices

_SLICE_BYTES = 2**18
_SHINGLES_PER_MATMUL = 4096


@dataclass(frozen=True)
class Banding:
    """LSH banding: two texts are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at similarity ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall_at(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall_at(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def hashes(self, texts: pa.Array, n: int) -> pa.ListArray:
        """Return one hash per band for each text, or an empty list if the text has no words."""
        shingles, offsets = hash_shingles(texts, n)
        has_words = np.diff(offsets) > 0
        starts = offsets[:-1][has_words]
        values = shingles.astype(np.uint32)
        seeds = arrays.splitmix64_finalize(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        )
        multipliers = seeds.astype(np.uint32) | 1
        signatures = np.stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ],
            1,
        )
        band_hashes = (
            arrays.splitmix64_finalize(signatures + seeds)
            .reshape(-1, self.rows)
            .sum(axis=1)
        )
        return arrays.as_lists(
            band_hashes.view(np.int64),
            arrays.lengths_to_offsets(has_words * self.bands),
        )


def hash_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles in order, and each text's offset into them."""
    data, text_offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    word_starts, word_ends = arrays.find_runs(~arrays.is_space(data), text_offsets)
    word_hashes = arrays.hash_spans(data, word_starts, word_ends)
    word_offsets = np.searchsorted(word_starts, text_offsets)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - n + 1, word_counts > 0)
    text_indices, positions = arrays.list_indices_and_positions(shingle_counts)
    starts = word_offsets[text_indices] + positions
    ends = starts + np.minimum(word_counts, n)[text_indices]
    return arrays.hash_spans(word_hashes, starts, ends), arrays.lengths_to_offsets(
        shingle_counts
    )


def jaccard_matrix(texts: pa.Array, n: int) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity for a few hundred texts. Each must contain words."""
    shingle_sets = []
    for batch in iter_text_slices(texts, _SLICE_BYTES):
        shingles, offsets = hash_shingles(batch, n)
        shingle_sets += map(_distinct, np.split(shingles, offsets[1:-1]))
    set_sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), set_sizes)[
        shingles.argsort()
    ]
    shingles.sort()

    # Only shingles shared by multiple texts contribute to intersections. Give them dense ids from 0.
    is_first = _is_run_start(shingles)
    is_shared = ~(is_first & np.roll(is_first, -1))
    shingle_ids = np.cumsum(is_first[is_shared], dtype=np.int32) - 1
    text_indices = text_indices[is_shared]
    num_shared = shingle_ids.max(initial=-1) + 1
    intersections = np.zeros((len(texts), len(texts)))
    for start in range(0, num_shared, _SHINGLES_PER_MATMUL):
        width = min(_SHINGLES_PER_MATMUL, num_shared - start)
        batch = slice(*np.searchsorted(shingle_ids, [start, start + width]))
        incidence = np.zeros((len(texts), width), np.float32)
        incidence[text_indices[batch], shingle_ids[batch] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, set_sizes)
    return intersections / (set_sizes[:, None] + set_sizes - intersections)


def _is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    return np.append(True, sorted_values[1:] != sorted_values[:-1])


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[_is_run_start(sorted_values)]
