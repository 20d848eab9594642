"""Byte-level BPE encoding and decoding, with long documents distributed across tasks.

A long text is split into overlapping chunks that are pre-tokenized independently. A chunk may
start in the middle of a pre-token, so its first boundaries may be wrong, but once two scans share
a boundary they stay in sync. Adjacent chunks are therefore merged at a shared boundary in their
overlap (a sync point), and each chunk encodes the pre-tokens between its two sync points.

If the scans fail to sync, for example inside a pre-token longer than the overlap, the rest of the
text is re-encoded from the last valid sync point. The ids always match an unchunked encoding.
"""

from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import as_lists, as_structs, lengths_to_offsets
from martwright.llm.corpus import (
    pack_row,
    fingerprint,
    map_texts,
    sanitized_text,
    unpack_row_with_results,
)
from martwright.llm.vocabulary import Vocabulary
from martwright.operators.joins import lookup_join

_SLICE_BYTES = 2**22
# Truncation can change this many trailing pre-tokens: without its last letter, 'll becomes ' and l.
_UNSTABLE_TAIL_LENGTH = 2


@dataclass(frozen=True)
class ChunkedEncoder:
    """BPE encoder for chunks that start every ``step`` characters and overlap by ``overlap``."""

    vocabulary: Vocabulary
    step: int
    overlap: int

    def encode_whole(self, texts: pa.Array) -> pa.ListArray:
        return self.vocabulary.encode(
            list(map(self.vocabulary.pre_tokens, texts.to_pylist()))
        )

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into full-size overlapping chunks followed by one shorter final chunk."""
        size = self.step + self.overlap
        chunks = [
            [
                text[pos : pos + size]
                for pos in range(0, len(text) - self.overlap + 1, self.step)
            ]
            for text in texts.to_pylist()
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    def encode_chunks(
        self, chunk_indices: pa.Array, chunks: pa.Array
    ) -> pa.StructArray:
        """Encode each chunk between its sync points; ``meets`` is true if the next is in sync."""
        pre_tokens, in_sync = [], []
        for chunk_index, chunk in zip(
            chunk_indices.to_pylist(), chunks.to_pylist(), strict=True
        ):
            is_last = len(chunk) < self.step + self.overlap
            begin = self._seam(chunk[: self.overlap]) if chunk_index else 0
            end = len(chunk) if is_last else self.step + self._seam(chunk[self.step :])
            boundaries = self._boundaries(chunk)
            in_sync.append(is_last or end in boundaries[:-_UNSTABLE_TAIL_LENGTH])
            offsets = [begin, *(pos for pos in boundaries if begin < pos < end), end]
            pre_tokens.append([chunk[start:stop] for start, stop in pairwise(offsets)])
        return as_structs(
            meets=pa.array(in_sync), ids=self.vocabulary.encode(pre_tokens)
        )

    def stitch(self, chunks_by_text: pa.ListArray) -> pa.ListArray:
        """Concatenate each text's chunk ids in order, re-encoding from the first sync failure."""
        merged = []
        for chunks in chunks_by_text:
            in_sync, ids = chunks.values.field(
                "meets"
            ).to_pylist(), chunks.values.field("ids")
            if not all(in_sync):
                num_valid = in_sync.index(False)
                tail_text = b"".join(
                    self.vocabulary.decode(ids[num_valid:]).to_pylist()
                ).decode()
                tail_ids = self.encode_whole(pa.array([tail_text])).cast(ids.type)
                ids = pa.concat_arrays([ids[:num_valid], tail_ids])
            merged.append(ids.flatten())
        return as_lists(
            pa.concat_arrays(merged), lengths_to_offsets([len(ids) for ids in merged])
        )

    def _boundaries(self, text: str) -> list[int]:
        return list(accumulate(map(len, self.vocabulary.pre_tokens(text)), initial=0))

    def _seam(self, overlap_text: str) -> int:
        """Return the sync point: the overlap's last stable boundary, identical for both chunks."""
        return max(self._boundaries(overlap_text)[:-_UNSTABLE_TAIL_LENGTH], default=0)


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 2**16,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of each document's full text.

    Null or empty text yields no tokens, and no special tokens are added. All rows are encoded,
    including duplicates and rows without an id. Texts shorter than a chunk are not shuffled.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    encoder = ChunkedEncoder(vocabulary, chunk_chars, overlap_chars)
    size = chunk_chars + overlap_chars
    # Check byte length first: it is cheap and rules out most texts before counting characters.
    is_long = (F.zeroifnull(F.octet_length("text")) >= size) & (
        F.length(sanitized_text()) >= size
    )
    ids = map_texts(docs, encoder.encode_whole, "array<int>", _SLICE_BYTES)
    short_docs = docs.filter(~is_long).select(pack_row(), ids.alias("ids"))
    long_docs = docs.filter(is_long).select(
        pack_row(), fingerprint().alias("fingerprint")
    )
    long_docs = lookup_join(
        long_docs, _encode_in_chunks(docs.filter(is_long), encoder), "fingerprint"
    )
    return unpack_row_with_results(short_docs, "ids").union(
        unpack_row_with_results(long_docs, "ids")
    )


def decode_tokens(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode ids to raw bytes. Return null if the list is null or has a null or unknown id."""
    return F.arrow_udf(lambda id_lists: vocabulary.decode(id_lists), "binary")(ids)


def _encode_in_chunks(docs: DataFrame, encoder: ChunkedEncoder) -> DataFrame:
    """Encode each distinct text in chunks and return its ``fingerprint`` and ``ids``."""

    @F.arrow_udf("struct<meets:boolean, ids:array<int>>")
    def encode_chunks(chunk_indices: pa.Array, chunks: pa.Array) -> pa.Array:
        return encoder.encode_chunks(chunk_indices, chunks)

    @F.arrow_udf("array<int>")
    def merge_chunks(chunks_by_text: pa.Array) -> pa.Array:
        return encoder.stitch(chunks_by_text)

    text_chunks = map_texts(docs, encoder.cut, "array<string>")
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("number", "part.meets", "part.ids"))
    )
    return (
        docs.select(fingerprint().alias("fingerprint"), text_chunks.alias("chunks"))
        .select("fingerprint", F.posexplode_outer("chunks").alias("number", "chunk"))
        .distinct()
        .withColumn("part", encode_chunks("number", "chunk"))
        .groupBy("fingerprint")
        .agg(sorted_chunks.alias("parts"))
        .select("fingerprint", merge_chunks("parts").alias("ids"))
    )
