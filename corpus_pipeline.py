"""Prepare training sequences: quality and toxicity filtering, near-deduplication and packing.

Each stage consumes the full output of the previous one. Filters preserve all input columns,
including extra ones, and empty input produces empty output. The classifiers are trained on the
labelled documents in ``sf_dir``, not on the stage's input.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.llm import queries
from martwright.llm.jaccard_join import drop_near_duplicates
from martwright.sources.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null, empty and blank text. Duplicates are kept."""
    return docs.filter(
        queries.fit_and_score_quality(docs, sf_dir) >= queries.QUALITY_THRESHOLD
    )


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Text with no words is never toxic, and duplicates are kept."""
    return docs.filter(
        queries.fit_and_score_toxicity(docs, sf_dir) < queries.TOXICITY_THRESHOLD
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the smallest id in each cluster of exact and near duplicates.

    Documents with no words or a null id are not clustered.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences. Null or empty text counts as one end-of-document token."""
    return queries.pack_by_words(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
