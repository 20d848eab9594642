import random

import pyarrow as pa
import pytest

from martwright.llm import queries
from martwright.llm.toxicity import fit_toxicity_model, toxicity_score
from tests.llm.made_up import abusive, prose, random_words

LABELS_SCHEMA = "doc_id long, toxic int"
# The insults in this file are synthetic test data.
DUPLICATED_TEXT = "You dolt and nitwit, the quarterly rhubarb harvest is late"


@pytest.fixture(scope="module")
def model(frame, documents):
    rng = random.Random(0)
    examples = [(abusive(rng, rng.randint(1, 9)), 1) for _ in range(80)]
    examples += [(prose(rng, rng.randint(1, 9)), 0) for _ in range(500)]
    examples += [(f"{DUPLICATED_TEXT} {i}", 1) for i in range(60)]
    texts, labels = zip(*examples)
    return fit_toxicity_model(
        documents(texts), frame(LABELS_SCHEMA, *enumerate(labels))
    )


def scores(docs, model):
    return [score for (score,) in docs.select(toxicity_score(docs, model)).collect()]


def test_classifies_unseen_texts(documents, model):
    rng = random.Random(1)
    actual = scores(documents([gen(rng) for gen in [abusive, prose] * 100]), model)
    assert max(actual[1::2]) < 0.3 <= min(actual[::2])


def test_matches_only_whole_words_regardless_of_case_or_position(documents, model):
    rng = random.Random(2)
    benign = ["a loaf of doltish oafs", "the quarterly rhubarb harvest"]
    toxic = ["“Dolt”, OAF!", f"{prose(rng, 3000)} {'dolt oaf nitwit ' * 3}"]
    toxic += [
        " ".join([*random_words(rng, offset), "oaf dolt", *random_words(rng, 9)])
        for offset in range(70)
    ]
    actual = scores(documents(benign + toxic), model)
    assert max(actual[:2]) < 0.3 <= min(actual[2:])


def test_learns_stem_from_inflections_that_each_occur_once(frame, documents):
    rng = random.Random(3)

    def make_inflected_text(infix):
        return f"{prose(rng)} blöd{infix}er {prose(rng)} Blöd{infix}es {prose(rng)}"

    texts = [
        *map(make_inflected_text, range(100, 1000, 25)),
        *(prose(rng, 9) for _ in range(300)),
    ]
    labels = frame(
        LABELS_SCHEMA,
        *((doc_id, int("blöd" in text)) for doc_id, text in enumerate(texts)),
    )
    model = fit_toxicity_model(documents(texts), labels)
    unseen_score, benign_score = scores(
        documents([make_inflected_text("sinnig"), f"{prose(rng, 9)} blau"]), model
    )
    assert benign_score < 0.3 <= unseen_score


def test_frequent_inflections_of_one_stem_count_separately_within_a_window(
    frame, documents
):
    rng = random.Random(5)
    insults = ["blöde", "blöder", "blödmann"]
    texts = [f"{prose(rng)} {insult} {prose(rng)}" for insult in insults * 20]
    texts += [prose(rng, 6) for _ in range(300)]
    labels = frame(
        LABELS_SCHEMA, *((doc_id, int(doc_id < 60)) for doc_id in range(360))
    )
    dictionaries = fit_toxicity_model(documents(texts), labels).dictionaries
    single_savings, combined_savings = (
        dictionaries.savings(pa.array(["blöde", " ".join(insults)]))
        .flatten()
        .to_pylist()
    )
    assert combined_savings > 2 * single_savings > 0


def test_large_toxic_vocabulary_rarely_improves_compression_of_benign_windows(
    frame, documents
):
    rng = random.Random(4)
    insults = ["".join(rng.choices("bcfgjqwxz0123456789", k=3)) for _ in range(8000)]
    texts = [" ".join(rng.choices(insults, k=400)) for _ in range(250)]
    texts += [prose(rng, 100) for _ in range(250)]
    labels = frame(
        LABELS_SCHEMA, *((doc_id, int(doc_id < 250)) for doc_id in range(500))
    )
    dictionaries = fit_toxicity_model(documents(texts), labels).dictionaries
    assert len(dictionaries.ordinary) == len(dictionaries.toxic) > 30_000
    savings = dictionaries.savings(pa.array([prose(rng, 1000)])).flatten().to_numpy()
    assert (savings > 0).mean() < 0.01


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = queries.read_table(spark, data_dir, "labels")
    rows = queries.document_toxicity(spark, data_dir).join(labels, "doc_id").collect()
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        predictions = [
            row.predicted for row in rows if row.held_out and row.toxic == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_handles_edge_cases(odd_docs, model):
    actual = scores(odd_docs, model)
    assert [actual[i] for i in (0, 1, 2, 7)] == [0, 0, 0, 0]
    assert actual[3] == actual[4] == actual[5]
    assert all(0 <= score < 0.3 for score in actual)


def test_handles_dirty_labels_and_empty_input(frame, odd_docs, no_docs):
    dirty_labels = frame(
        LABELS_SCHEMA, (1, 0), (4, 0), (4, 0), (5, None), (None, 1), (6, 0), (99, 1)
    )
    for docs, labels in ((odd_docs, dirty_labels), (no_docs, frame(LABELS_SCHEMA))):
        model = fit_toxicity_model(docs, labels)
        assert max(scores(odd_docs, model)) < 0.3
        assert scores(no_docs, model) == []
