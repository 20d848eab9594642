"""A byte-level BPE vocabulary that batch-encodes pre-tokens to ids and decodes ids to bytes.

A pre-token found in the vocabulary is encoded as a single token. Any other is split into bytes,
and the lowest-ranked adjacent pair is merged, leftmost first, until no merge applies.
"""

import base64
import heapq
import re
from collections.abc import Mapping
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from martwright.llm import arrays

# The GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The code points that became letters or digits after Unicode 16, in hexadecimal.
_NEWER_UNICODE_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_RANGES = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_CODE_POINTS
)
# Match one enclosing range first, which rules out most characters without checking the full list.
_NEWER_UNICODE_PATTERN = re.compile(
    f"[{_NEWER_UNICODE_RANGES[0]}-{_NEWER_UNICODE_RANGES[-1]}](?<=[{_NEWER_UNICODE_RANGES}])"
)

# The vectorized merge is quadratic in pre-token length, so longer pre-tokens use a heap.
_MAX_VECTORIZED_LENGTH = 48


class Vocabulary:
    """BPE token ranks, which also serve as token ids, and the pre-tokenization pattern.

    The pattern's matches must cover every character, and it must not use lookbehind. Letters and
    digits follow Unicode 16, as in tiktoken; those added later are treated as other symbols.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._pattern = regex.compile(pattern)
        self._ranks = dict(ranks)
        self._none = max(ranks.values()) + 1
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(id_to_token.get, range(self._none)), pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._joined_ids = np.array([*merges.values(), self._none], np.int32)

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a local file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def pre_tokens(self, text: str) -> list[str]:
        masked, num_replaced = _NEWER_UNICODE_PATTERN.subn(
            "\N{REPLACEMENT CHARACTER}", text
        )
        # By default, the GIL is released and reacquired for every match.
        pieces = self._pattern.findall(masked, concurrent=False)
        if not num_replaced:
            return pieces
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, pieces), initial=0))
        ]

    def encode(self, pre_tokens: list[list[str]]) -> pa.ListArray:
        """Return the token ids for each pre-token list, encoding each distinct pre-token once."""
        lists = pa.array(pre_tokens, pa.list_(pa.binary()))
        dict_encoded = lists.flatten().dictionary_encode()
        ids = self._encode_each(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(lists.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self._none))
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        decoded = pc.binary_join(arrays.as_lists(tokens, offsets), b"")
        return pc.if_else(ids.is_valid(), decoded, None)

    def _encode_each(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = arrays.flatten_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # A piece never has more ids than bytes, so its ids can be written at its byte offset.
        output = np.full(len(data), -1, np.int32)
        output[starts] = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        needs_merge = output[starts] < 0
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        short = needs_merge & is_short
        long = needs_merge & ~is_short
        self._merge_side_by_side(
            self._byte_ids[data], starts[short], lengths[short], output
        )
        for start, length in zip(starts[long], lengths[long], strict=True):
            ids = self._merge_by_heap(data[start : start + length].tobytes())
            output[start : start + len(ids)] = ids
        filled = np.flatnonzero(output >= 0)
        return arrays.as_lists(output[filled], np.searchsorted(filled, offsets))

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left.astype(np.int64) << 32 | right).ravel()
        return self._joined_ids[self._pairs.get_indexer(pairs)].reshape(left.shape)

    def _merge_side_by_side(
        self,
        byte_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        output: np.ndarray,
    ) -> None:
        """Apply vectorized BPE merges and write the resulting token ids to ``output``.

        Pieces with the same token count form the rows of a matrix, padded by one column on each
        side. Each iteration merges one pair per row, then the pieces one byte shorter are added.
        """
        max_len = lengths.max(initial=0)
        offsets = np.empty(0, np.int64)
        ids = np.empty((0, max_len + 2), np.int32)
        ranks = np.empty((0, max_len + 1), np.int32)
        for width in range(max_len, 0, -1):
            new_offsets = starts[lengths == width]
            new_ids = np.full((len(new_offsets), width + 2), self._none, np.int32)
            new_ids[:, 1:-1] = byte_ids[new_offsets[:, None] + np.arange(width)]
            offsets = np.concatenate([offsets, new_offsets])
            ids = np.concatenate([ids, new_ids])
            ranks = np.concatenate(
                [ranks, self._joined(new_ids[:, :-1], new_ids[:, 1:])]
            )

            best_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(offsets)), best_pos]
            done = merged_ids == self._none
            output[offsets[done, None] + np.arange(width)] = ids[done, 1:-1]
            keep_mask = (np.arange(width + 2) != best_pos[:, None]) & ~done[:, None]
            ids = ids[keep_mask].reshape(-1, width + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, width)
            offsets = offsets[~done]
            best_pos = best_pos[~done]
            merged_ids = merged_ids[~done]
            rows = np.arange(len(offsets))
            ids[rows, best_pos] = merged_ids
            ranks[rows, best_pos - 1] = self._joined(
                ids[rows, best_pos - 1], merged_ids
            )
            ranks[rows, best_pos] = self._joined(merged_ids, ids[rows, best_pos + 1])

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Apply BPE merges using a min-heap of pairs and a doubly linked list of token spans."""
        size, ranks = len(piece), self._ranks
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if (
                start >= 0
                and (end := ends[ends[start]]) <= size
                and piece[start:end] in ranks
            ):
                heapq.heappush(heap, (ranks[piece[start:end]], start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            if (middle := ends[start]) and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(start)
                push_candidate(prev_starts[start])
        return [
            ranks[piece[start : ends[start]]] for start in range(size) if ends[start]
        ]
