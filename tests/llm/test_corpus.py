from martwright.llm.corpus import labelled_sample


def test_labelled_sample_selects_lowest_draws_within_doc_and_byte_limits(
    frame, documents
):
    docs = documents([*(f"{doc_id:010}" for doc_id in range(40)), "far too long" * 10])
    labels = frame(
        "doc_id long, good int", *((doc_id, doc_id % 2) for doc_id in range(41))
    )

    def collect_draws(max_docs, max_bytes):
        with labelled_sample(
            docs.union(docs), labels, "good", max_docs, max_bytes
        ) as sample:
            return sorted(row.draw for row in sample.collect())

    assert len(short_doc_draws := collect_draws(100, 800)) == 40
    assert collect_draws(100, 125) == short_doc_draws[:12]
    assert collect_draws(7, 8000) == collect_draws(100, 8000)[:7]
