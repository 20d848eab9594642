from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.llm import queries
from martwright.llm.packing import pack_best_fit, pack_documents
from tests.support import assert_rows

BITS = st.sampled_from([0, 1, 2, 4, 2**70])


def assert_valid_packing(pieces, capacity):
    bins = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.position, piece.size)):
        assert piece.position == sum(other.size for other in bins[piece.bin_id])
        assert piece.position + piece.size <= capacity
        for conflict_col in ("source", "cluster"):
            used_values = {other[conflict_col] for other in bins[piece.bin_id]} - {None}
            assert piece[conflict_col] not in used_values
        bins[piece.bin_id].append(piece)


def assert_all_words_packed(pieces, docs):
    packed_sizes = Counter()
    expected_sizes = Counter()
    for piece in pieces:
        packed_sizes[piece.doc_id] += piece.size
    for doc in docs.collect():
        expected_sizes[doc.doc_id] += len((doc.text or "").encode().split()) + 1
    assert packed_sizes == expected_sizes


@given(st.lists(st.tuples(st.integers(0, 10), BITS, BITS), min_size=1, max_size=40))
def test_best_fit_assigns_each_item_to_fullest_compatible_bin(items):
    bins, expected = [], []
    for size, source, cluster in items:
        candidates = [
            (-used, bin_id)
            for bin_id, bin_items in enumerate(bins)
            if (used := sum(item[0] for item in bin_items)) + size <= 10
            and not any(item[1] & source or item[2] & cluster for item in bin_items)
        ]
        negative_used, bin_id = min(candidates, default=(0, len(bins)))
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -negative_used))
    assert list(pack_best_fit(10, *zip(*items))) == expected


def test_splits_only_oversized_documents_and_skips_conflicting_bins(frame):
    rows = [
        (1, 28, "a", 1),
        (2, 7, "b", 2),
        (3, 6, "c", 3),
        (4, 2, "b", 1),
        (5, None, None, None),
    ]
    docs = frame(
        "doc_id long, tokens int, site string, copy_of long", *rows, (6, 9, "a", 6)
    )
    packed = pack_documents(docs, 10, F.col("tokens"), F.col("site"), F.col("copy_of"))
    site_a_rows = [
        (1, 0, 10, 0, 0),
        (1, 10, 10, 1, 0),
        (6, 0, 9, 2, 0),
        (1, 20, 8, 3, 0),
    ]
    other_rows = [(2, 0, 7, 4, 0), (3, 0, 6, 5, 0), (4, 0, 2, 5, 6), (5, 0, 0, 0, 10)]
    assert_rows(packed.drop("source", "cluster"), site_a_rows + other_rows)


def test_small_pieces_from_dominant_source_share_bins_with_other_sources(spark):
    docs = spark.range(60).toDF("doc_id")
    size = F.expr("IF(doc_id < 20, 2, 4)")
    source = F.expr("IF(doc_id < 20, -1, doc_id)")
    packed = pack_documents(docs, 12, size, source, F.col("doc_id"))
    assert packed.select("bin_id").distinct().count() == 20


def test_skewed_source_and_cluster_are_distributed_across_batches(spark):
    docs = spark.range(3000).toDF("doc_id")
    source, cluster = (
        F.expr(f"IF(doc_id % 3 = {remainder}, -1, doc_id)") for remainder in (0, 1)
    )
    size = F.pmod(F.xxhash64("doc_id"), F.lit(90)) + 1
    pieces = pack_documents(
        docs, 100, size, source, cluster, batch_pieces=500
    ).collect()
    assert_valid_packing(pieces, 100)
    assert sorted(piece.doc_id for piece in pieces) == list(range(3000))
    assert max(Counter(piece.bin_id >> 32 for piece in pieces).values()) < 600
    assert sum(piece.size for piece in pieces) > 95 * len(
        {piece.bin_id for piece in pieces}
    )


def test_sample_corpus_is_packed_without_token_loss(spark, medium_dir):
    pieces = queries.packed_sequences(spark, medium_dir).collect()
    assert_valid_packing(pieces, queries.SEQUENCE_TOKENS)
    assert_all_words_packed(pieces, queries.read_table(spark, medium_dir, "documents"))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    pieces = queries.pack_by_words(odd_docs).collect()
    assert_valid_packing(pieces, queries.SEQUENCE_TOKENS)
    assert_all_words_packed(pieces, odd_docs)
    assert queries.pack_by_words(no_docs).isEmpty()
