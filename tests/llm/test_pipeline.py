import random

import pytest

import corpus_pipeline
from martwright.llm import queries
from martwright.sources.scratch import materialize
from tests.llm.made_up import DOCUMENTS_SCHEMA, abusive, junk, prose
from tests.support import row_multiset

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
TEXT_GENERATORS = [prose, prose, prose, junk, abusive] * 60


@pytest.fixture(scope="module")
def corpus_dir(frame, tmp_path_factory):
    """Write labelled documents of each type, plus an exact and a near duplicate of the first."""
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("corpus")
    texts = [gen(rng, 5) for gen in TEXT_GENERATORS]
    texts += [texts[0], f"{texts[0]} Lomi."]
    docs = ((doc_id, text, f"site{doc_id % 7}") for doc_id, text in enumerate(texts))
    labels = (
        (doc_id, int(gen is not junk), int(gen is abusive))
        for doc_id, gen in enumerate(TEXT_GENERATORS)
    )
    frame(DOCUMENTS_SCHEMA, *docs).write.parquet(f"{folder}/documents.parquet")
    frame(LABELS_SCHEMA, *labels).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline_packs_exactly_the_clean_deduplicated_documents(spark, corpus_dir):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
    }
    assert packed_ids == {
        doc_id for doc_id, gen in enumerate(TEXT_GENERATORS) if gen is prose
    }


def test_held_out_labels_do_not_leak_into_scores(spark, corpus_dir, tmp_path):
    docs, labels = (
        queries.read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    flip_mask = "int(crc32(string(doc_id)) % 4 = 2)"
    labels = labels.selectExpr(
        "doc_id", f"quality ^ {flip_mask} AS quality", f"toxic ^ {flip_mask} AS toxic"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for query in (queries.document_quality, queries.document_toxicity):
        assert row_multiset(query(spark, corpus_dir)) == row_multiset(
            query(spark, str(tmp_path))
        )


def test_every_stage_handles_edge_cases(spark, odd_docs, corpus_dir):
    docs = odd_docs.filter("doc_id IS NULL OR doc_id BETWEEN 1 AND 6")
    expected = {
        "quality": [None, 4, 4, 5, 6],
        "toxicity": [None, None, 1, 2, 3, 4, 4, 5, 6],
        "near_duplicates": [None, None, 1, 2, 3, 4, 6],
    }
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered = materialize(stage(spark, docs, corpus_dir))
        assert filtered.dtypes == docs.dtypes
        assert [row.doc_id for row in filtered.orderBy("doc_id").collect()] == expected[
            name
        ]
    assert pack(spark, docs, corpus_dir).filter("start = 0").count() == docs.count()


def test_every_stage_handles_empty_input(spark, no_docs, corpus_dir):
    assert all(
        stage(spark, no_docs, corpus_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
