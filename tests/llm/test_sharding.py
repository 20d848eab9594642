import zlib
from collections import Counter

from martwright.llm import queries
from martwright.llm.expected import DOCUMENT_SHARDS_SQL
from martwright.llm.sharding import assign_shards, write_shards
from tests.llm.made_up import edge_case_documents
from tests.support import assert_matches_sql, assert_rows, executed_plan


def assert_contiguous_slots(rows):
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_sample_corpus_matches_reference_sql_without_python_udfs(spark, medium_dir):
    shards = queries.document_shards(spark, medium_dir)
    assert "Python" not in executed_plan(shards)
    assignments = shards.select("doc_id", "size", "shard", "slot")
    assert_matches_sql(assignments, DOCUMENT_SHARDS_SQL, medium_dir)
    docs = queries.read_table(spark, medium_dir, "documents").collect()
    expected = [(doc.doc_id, zlib.crc32((doc.text or "").encode())) for doc in docs]
    assert_rows(shards.select("doc_id", "text_crc32"), expected)


def test_written_shards_are_balanced_and_contiguous_with_skewed_ids(spark, tmp_path):
    docs = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, NULL, id * id * id) AS doc_id",
        "repeat('é', id % 50) || id AS text",
    )
    write_shards(docs, 7, str(tmp_path / "shards"))
    rows = (
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot").collect()
    )
    assert_contiguous_slots(rows)
    ids = [row.doc_id or 0 for row in rows]
    assert len(ids) == 3000 and ids == sorted(ids)
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(7)]
    assert max(abs(size - sum(sizes) / 7) for size in sizes) <= max(
        row.size for row in rows
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = assign_shards(odd_docs, 4).collect()
    assert_contiguous_slots(rows)
    assert Counter(
        (row.doc_id, row.size, row.key, row["a.b"]) for row in rows
    ) == Counter(
        (doc_id, len((text or "").encode()) + 1, "mine", "mine")
        for doc_id, text, _ in edge_case_documents()
    )
    assert assign_shards(no_docs, 4).isEmpty()
