import random
from itertools import combinations

import pytest

from martwright.llm import queries
from martwright.llm.jaccard_join import drop_near_duplicates, jaccard_join
from martwright.llm.shingles import Banding
from tests.llm.made_up import random_words
from tests.support import assert_rows, configured, executed_plan


def brute_force(rows, n=5, threshold=0.8):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").lower().encode().split()
        starts = range(max(len(tokens) - n + 1, bool(tokens)))
        shingles[doc_id] = {tuple(tokens[start : start + n]) for start in starts}
    class_ids, link_counts = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (left_id, left_set), (right_id, right_set) in combinations(shingles.items(), 2):
        overlap = len(left_set & right_set)
        if (
            overlap
            and overlap / (len(left_set) + len(right_set) - overlap) >= threshold
        ):
            link_counts[left_id] += 1
            link_counts[right_id] += 1
            low, high = sorted((class_ids[left_id], class_ids[right_id]))
            class_ids = {
                doc_id: low if root == high else root
                for doc_id, root in class_ids.items()
            }
    return [(doc_id, class_ids[doc_id], link_counts[doc_id]) for doc_id in shingles]


def apply_random_edits(rng, tokens, num_edits):
    tokens = list(tokens)
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.random()}"
    return tokens


def test_banding_meets_target_recall_with_max_rows_per_band():
    banding = Banding.for_recall(0.8, 0.9999, max_hashes=300)
    assert banding == Banding(bands=40, rows=7)
    assert Banding(39, 7).recall_at(0.8) < 0.9999 <= banding.recall_at(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, max_hashes=10)


def test_dense_cluster_and_long_chain_match_brute_force(documents):
    rng = random.Random(1)
    original = random_words(rng, 200)
    chain_tokens = random_words(rng, 120)
    texts = [apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(120)]
    for _ in range(25):
        texts.append(chain_tokens := apply_random_edits(rng, chain_tokens, 2))
    texts += [original[:70] + random_words(rng, 30) for _ in range(30)]
    texts = [" ".join(tokens) for tokens in rng.sample(texts, len(texts))]
    joined = jaccard_join(documents(texts), block_size=8)
    assert_rows(joined.drop("fingerprint"), expected := brute_force(enumerate(texts)))
    classes = jaccard_join(
        documents(texts), block_size=50, block_bytes=9000, count_links=False
    )
    assert_rows(classes.drop("fingerprint"), [row[:2] for row in expected])


def test_texts_larger_than_a_block_match_brute_force(documents):
    rng = random.Random(3)
    original = random_words(rng, 9000)
    texts = [
        " ".join(apply_random_edits(rng, original, num_edits))
        for num_edits in range(0, 300, 25)
    ]
    joined = jaccard_join(documents(texts), block_bytes=10_000)
    assert_rows(joined.drop("fingerprint"), brute_force(enumerate(texts)))


def test_counts_many_near_duplicates_without_comparing_all_pairs(spark):
    prefix = " ".join(random_words(random.Random(2), 60))
    num_docs = 30_000
    docs = spark.range(num_docs).selectExpr(
        "id AS doc_id", f"'{prefix} ' || id AS text"
    )
    joined = jaccard_join(docs, block_size=8).groupBy("class_id", "n_links").count()
    assert_rows(joined, [(0, num_docs - 1, num_docs)])


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(documents):
    texts = [
        "a b c d e f g h i",
        "a b c d e f g h",
        "a b c d e f g",
        "Too  short",
        "too short\n",
    ]
    expected = [(0, 0, 1), (1, 0, 1), (2, 2, 0), (3, 3, 1), (4, 3, 1), (5, 5, 0)]
    assert_rows(jaccard_join(documents([*texts, "too"])).drop("fingerprint"), expected)


def test_sample_corpus_matches_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows(queries.near_duplicate_classes(spark, small_dir), brute_force(rows))


def test_handles_edge_cases(odd_docs):
    singletons = [(doc_id, doc_id, 0) for doc_id in (1, 2, 3, None, None, 6, 7, -8)]
    duplicates = [(4, 4, 2), (4, 4, 2), (5, 4, 2)]
    assert_rows(jaccard_join(odd_docs).drop("fingerprint"), singletons + duplicates)


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.dtypes == odd_docs.dtypes
    expected = [(doc_id, "mine") for doc_id in (1, 2, 3, 4, None, None, 6, 7, -8)]
    assert_rows(deduplicated.select("doc_id", "fingerprint"), expected)


def test_deduplication_avoids_sort_when_rows_are_distinct(spark, documents):
    deduplicated = drop_near_duplicates(
        documents(["one two", "One two", "three", "one two"])
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Sort" not in executed_plan(deduplicated)
    assert_rows(deduplicated, [(0, "one two"), (2, "three")])


def test_handles_empty_input(no_docs):
    assert jaccard_join(no_docs).isEmpty()
