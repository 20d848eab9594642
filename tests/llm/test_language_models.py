import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from martwright.llm import queries
from martwright.llm.additive import score_texts
from martwright.llm.context_tree import fit_context_tree
from martwright.llm.unigram import fit_unigram
from tests.llm.made_up import edge_case_documents


def bit_contexts(text, depth):
    """Yield (higher bits of the same byte, context, bit value) for each bit of the text."""
    padded = b"\xff" * depth + text.encode() + b"\xff"
    for offset in range(depth, len(padded)):
        bits = f"{padded[offset]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], padded[offset - depth : offset][::-1], int(
                bits[bit_index]
            )


def weighted_probability(observed):
    """Compute the exact context tree weighting probability of (remaining context, bit) pairs."""
    estimate, bit_counts = Fraction(1), [0, 0]
    children = defaultdict(list)
    for context, bit in observed:
        estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * sum(bit_counts) + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return estimate
    return (estimate + math.prod(map(weighted_probability, children.values()))) / 2


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end of text"]


@pytest.mark.parametrize("depth, in_place", [(0, 3), (2, 0), (4, 20), (6, 10_000)])
def test_context_tree_matches_exact_recursion(documents, depth, in_place):
    rng = random.Random(depth)
    texts = [
        "".join(rng.choices(["ab", "abc", "b ", "é"], k=rng.randrange(12)))
        for _ in range(9)
    ]
    texts += ["unseen 漢", ""]
    trees = defaultdict(list)
    for text in texts[:6]:
        for prefix, context, bit in bit_contexts(text, depth):
            trees[prefix].append((context, bit))
    expected = [
        sum(
            math.log10(
                weighted_probability([*trees[prefix], obs])
                / weighted_probability(trees[prefix])
            )
            for prefix, *obs in bit_contexts(text, depth)
        )
        for text in texts
    ]
    docs = documents(texts)
    scored = score_texts(
        docs, in_place, tree=fit_context_tree(docs, F.col("doc_id") < 6, depth)
    )
    actual = [row.tree.log10_probability for row in scored.orderBy("doc_id").collect()]
    assert actual == pytest.approx(expected, rel=1e-9)


def test_unigram_scores_and_context_tree_compression_on_sample_corpus(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents").collect()
    texts = {doc.doc_id: doc.text for doc in docs}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokenize(texts[doc_id])
    )
    denominator = counts.total() + len(counts) + 1
    rows = queries.language_model_scores(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        freqs = [counts[token] for token in tokenize(texts[row.doc_id])]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(freqs),
            sum(map(bool, freqs)),
            counts.total(),
        )
        base_score = sum(math.log10((count + 1) / denominator) for count in freqs)
        assert row.base_score == pytest.approx(base_score, rel=1e-12)
    assert sum(row.bits_per_byte for row in rows if row.held_out) < 3.5 * len(held_out)


def test_untrained_model_scores_edge_cases_at_eight_bits_per_byte(odd_docs):
    null_predicate = F.lit(None).cast("boolean")
    unigram, num_training_tokens = fit_unigram(odd_docs, null_predicate)
    scored = score_texts(
        odd_docs, 100, unit=unigram, score=fit_context_tree(odd_docs, null_predicate)
    )
    actual = Counter(
        (
            row.doc_id,
            row.row_id,
            *row.unit,
            round(row.score.log10_probability / -math.log10(2)),
        )
        for row in scored.collect()
    )
    assert num_training_tokens == 0
    assert actual == Counter(
        (doc_id, "mine", len(tokenize(text)), 0, 0, 8 * len((text or "").encode()) + 8)
        for doc_id, text, _ in edge_case_documents()
    )


def test_handles_empty_input(no_docs):
    unigram, _ = fit_unigram(no_docs, F.lit(True))
    assert score_texts(
        no_docs, words=unigram, tree=fit_context_tree(no_docs, F.lit(True))
    ).isEmpty()
