import base64
import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.llm import queries
from martwright.llm.bpe import ChunkedEncoder, decode_tokens, encode_documents
from martwright.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from tests.support import assert_rows

FRAGMENTS = [*"'s \n\x1c\xa0é漢🙂!", "ll", "  ", "the", "12", "aaaa"]
MIXED_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
LONG_WORDS = st.text("abehnt", min_size=40, max_size=200)


@pytest.fixture(scope="module")
def rank_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)


@pytest.fixture(scope="module")
def vocabulary(rank_file):
    return Vocabulary.from_rank_file(rank_file)


@pytest.fixture(scope="module")
def expected_ids(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None)
@given(st.lists(LONG_WORDS | MIXED_TEXTS))
def test_short_and_long_pre_token_merges_match_tiktoken(
    vocabulary, expected_ids, texts
):
    ids = ChunkedEncoder(vocabulary, 1, 1).encode_whole(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("kind, member", [(r"\p{L}", "a"), (r"\p{N}", "1")])
def test_unicode_letter_and_number_classes_match_tiktoken(vocabulary, kind, member):
    characters = [*map(chr, range(0xD800)), *map(chr, range(0xE000, 0x110000))]
    ranks = {bytes([byte]): byte for byte in range(256)}
    class_filter = tiktoken.Encoding(
        "", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    matched = [
        char
        for char in characters
        if vocabulary.pre_tokens(member + char) != [member, char]
    ]
    assert set(matched) == set(
        class_filter.decode(class_filter.encode_ordinary("".join(characters)))
    )


@pytest.mark.parametrize("chunk, overlap", [(1, 1), (7, 3), (16, 16), (100, 40)])
def test_chunking_does_not_change_token_ids(
    documents, vocabulary, expected_ids, chunk, overlap
):
    rng = random.Random(chunk)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(300))) for _ in range(40)]
    texts += [
        f"one two {fragment * 250} three" * 2
        for fragment in ("ab", " ", "\n", "7", "'s")
    ]
    encoded = encode_documents(documents(texts), vocabulary, chunk, overlap).orderBy(
        "doc_id"
    )
    assert [row.ids for row in encoded.collect()] == [
        expected_ids(text) for text in texts
    ]


def test_prose_tokenization_aligns_at_every_chunk_boundary(vocabulary):
    encoder = ChunkedEncoder(vocabulary, step=50, overlap=30)
    chunks = encoder.cut(pa.array(["They'll say it's 42, or so.\n\n" * 40])).flatten()
    encoded_chunks = encoder.encode_chunks(pa.array(range(len(chunks))), chunks)
    assert len(encoded_chunks) > 20 and all(encoded_chunks.field("meets").to_pylist())


def test_sample_corpus_matches_tiktoken(spark, medium_dir, expected_ids):
    expected = []
    for doc in queries.read_table(spark, medium_dir, "documents").collect():
        ids = expected_ids(doc.text)
        texts = ",".join(map(str, ids)), doc.text or ""
        digests = (sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc.doc_id, len(ids), *digests))
    assert_rows(queries.token_digests(spark, medium_dir), expected)


def test_handles_edge_cases_and_empty_input(
    odd_docs, no_docs, vocabulary, expected_ids
):
    encoded = encode_documents(odd_docs, vocabulary)
    assert sorted(encoded.columns) == sorted(odd_docs.columns)
    rows = encoded.select(
        "text", "ids", decode_tokens(F.col("ids"), vocabulary)
    ).collect()
    assert len(rows) == odd_docs.count()
    for text, ids, decoded in rows:
        assert ids == expected_ids(text) and decoded == (text or "").encode()
    assert encode_documents(no_docs, vocabulary).isEmpty()


def test_decode_returns_raw_bytes_or_null(frame, vocabulary, expected_ids):
    partial_char_ids = expected_ids("\U00010348")[:2]
    id_lists = [partial_char_ids, [], None, [None], [-1], [10**6]]
    actual = frame("ids array<int>", *zip(id_lists)).select(
        decode_tokens(F.col("ids"), vocabulary)
    )
    assert_rows(actual, zip([b"\xf0\x90", b"", None, None, None, None]))
