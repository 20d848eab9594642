import random
from itertools import product

import numpy as np
import pytest

from martwright.llm import queries
from martwright.llm.chain_crf import ChainCrf
from martwright.llm.corpus import labelled_sample
from martwright.llm.quality import fit_quality_model, label_lines, quality_score
from tests.llm.made_up import junk, prose

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(frame, documents):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    texts = [
        (prose if is_good else junk)(rng, rng.randint(1, 6)) for _, is_good in labels
    ]
    return fit_quality_model(documents(texts), frame(LABELS_SCHEMA, *labels))


def scores(docs, model):
    return [score for (score,) in docs.select(quality_score(docs, model)).collect()]


def labelling_probabilities(crf, features):
    labellings = np.array(list(product((0, 1), repeat=len(features))))
    agreements = (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
    weights = np.exp(labellings @ features @ crf.weights + crf.coupling * agreements)
    return labellings, weights / weights.sum()


def test_crf_marginals_and_loss_match_enumeration_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 7, 0, 2, 5])
    params = rng.normal(size=4)
    features = rng.normal(size=(15, 3))
    labels = rng.integers(0, 2, 15)
    crf, marginals, loss = ChainCrf(params[:3], params[3]), [], 0.0
    for chain in np.split(np.arange(15), [1, 8, 10]):
        labellings, probabilities = labelling_probabilities(crf, features[chain])
        marginals.extend(probabilities @ labellings)
        loss -= np.log(probabilities[(labellings == labels[chain]).all(axis=1)].item())
    assert crf.marginals(features, lengths) == pytest.approx(marginals)

    perturbed_crfs = [
        ChainCrf(theta[:3], theta[3]) for theta in params + 1e-7 * np.eye(4)
    ]
    numerical_grad = [
        (perturbed.loss(features, labels, lengths)[0] - loss) / 1e-7
        for perturbed in perturbed_crfs
    ]
    assert crf.loss(features, labels, lengths)[1] == pytest.approx(
        numerical_grad, abs=1e-4
    )


def test_mixed_document_is_labelled_per_line_and_scored_by_weighted_mean(
    documents, model
):
    rng = random.Random(1)
    docs = documents([f"{prose(rng, 4)}\n\n{junk(rng, 4)}\n {prose(rng, 4)}"])
    lines = label_lines(docs, model).orderBy("start").collect()
    assert [line.is_good for line in lines] == [True] * 4 + [False] * 4 + [True] * 4
    assert " ".join(line.line for line in lines).split() == docs.first().text.split()
    sizes = [len(line.line.encode()) for line in lines]
    weighted_mean = np.average([line.probability for line in lines], weights=sizes)
    assert scores(docs, model) == pytest.approx([weighted_mean])


def test_long_text_is_scored_without_truncation(documents, model):
    rng = random.Random(2)
    assert scores(documents([f"{prose(rng, 3000)}\n{junk(rng, 6000)}"]), model)[0] < 0.5


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    labels = queries.read_table(spark, medium_dir, "labels")
    rows = queries.document_quality(spark, medium_dir).join(labels, "doc_id").collect()
    for label in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_labelled_sample_respects_doc_and_byte_limits(frame, documents):
    docs = documents(f"{doc_id:010}" for doc_id in range(100))
    labels = frame(LABELS_SCHEMA, *((doc_id, 1) for doc_id in range(100)))
    with labelled_sample(
        docs, labels, "quality", max_docs=30, max_bytes=10_000
    ) as sample:
        assert sample.count() == 30
    with labelled_sample(docs, labels, "quality", max_docs=30, max_bytes=125) as sample:
        assert sample.count() == 12


def test_handles_edge_cases(odd_docs, model):
    actual = scores(odd_docs, model)
    assert [actual[i] for i in (0, 1, 2, 7)] == [0, 0, 0, 0]
    assert actual[3] == actual[4] == actual[5]
    assert min(actual[3], actual[6], actual[8]) > 0.7
    assert all(0 <= score <= 1 for score in actual)


def test_handles_dirty_labels_and_empty_input(frame, odd_docs, no_docs):
    dirty_labels = frame(
        LABELS_SCHEMA, (1, 0), (4, 1), (4, 1), (5, None), (None, 0), (7, 0), (99, 1)
    )
    for docs, labels in ((odd_docs, dirty_labels), (no_docs, frame(LABELS_SCHEMA))):
        model = fit_quality_model(docs, labels)
        assert scores(odd_docs, model)[3] > 0.7
        assert scores(no_docs, model) == []
