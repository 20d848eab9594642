"""Preconfigured queries for each corpus operator, all callable with ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``pages``.
"""

import math
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.additive import score_texts
from martwright.llm.bpe import decode_tokens, encode_documents
from martwright.llm.context_tree import fit_context_tree
from martwright.llm.corpus import fingerprint, in_fold, map_texts
from martwright.llm.inner_products import top_inner_products
from martwright.llm.jaccard_join import jaccard_join
from martwright.llm.nearest_neighbours import nearest_neighbours
from martwright.llm.packing import pack_documents
from martwright.llm.page_labels import is_low_quality_page
from martwright.llm.quality import fit_quality_model, quality_score
from martwright.llm.sharding import assign_shards
from martwright.llm.toxicity import fit_toxicity_model, toxicity_score
from martwright.llm.unigram import fit_unigram, word_tokens
from martwright.llm.url_filter import UrlRule, classify_urls
from martwright.llm.vectors import is_finite
from martwright.llm.vocabulary import Vocabulary

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 1024
NUM_SHARDS = 8
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at 0.8 Jaccard similarity on word 5-grams."""
    return jaccard_join(read_table(spark, data_dir, "documents")).drop("fingerprint")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 10 nearest neighbours of every 100th vector, excluding zero vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.filter(F.exists("embedding", lambda value: value != 0))
    return nearest_neighbours(vectors, _select_query_vectors(vectors))


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner products for every 100th vector, quantized in steps of 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings").filter(
        is_finite(F.col("embedding"))
    )
    quantized = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * 1024)
    )
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    return top_inner_products(vectors, _select_query_vectors(vectors))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    return _classify(docs, fit_and_score_quality(docs, data_dir), QUALITY_THRESHOLD)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    return _classify(docs, fit_and_score_toxicity(docs, data_dir), TOXICITY_THRESHOLD)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL rule, falling back to its path template's low-quality rate."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, is_low_quality_page(F.col("html")), URL_RULES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_by_words(read_table(spark, data_dir, "documents"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    vocabulary = Vocabulary.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode_tokens(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document log10 probabilities under context-tree weighting and a unigram baseline.

    Both models are trained on six of seven folds. The end-of-text marker counts as one byte.
    """
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", in_fold(2, of=7).alias("held_out"), "text")
    unigram_model, train_tokens = fit_unigram(docs, ~F.col("held_out"))
    tree_model = fit_context_tree(docs, ~F.col("held_out"))
    bits = F.col("tree.log10_probability") / -math.log10(2)
    return score_texts(docs, words=unigram_model, tree=tree_model).select(
        "doc_id",
        "held_out",
        F.col("words.n_units").alias("n_tokens"),
        F.col("words.n_known").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.col("words.log10_probability").alias("base_score"),
        F.col("tree.log10_probability").alias("score"),
        (bits / F.col("tree.n_units")).alias("bits_per_byte"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight size-balanced shards and include a checksum of each text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        F.crc32(F.nvl("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def fit_and_score_quality(docs: DataFrame, data_dir: str) -> Column:
    """Fit a quality model on the labelled documents in ``data_dir`` and score ``docs``."""
    return quality_score(
        docs, fit_quality_model(*_load_training_data(docs.sparkSession, data_dir))
    )


def fit_and_score_toxicity(docs: DataFrame, data_dir: str) -> Column:
    """Fit a toxicity model on the labelled documents in ``data_dir`` and score ``docs``."""
    return toxicity_score(
        docs, fit_toxicity_model(*_load_training_data(docs.sparkSession, data_dir))
    )


def pack_by_words(docs: DataFrame) -> DataFrame:
    """Pack sequences of 1024 word and end-of-text tokens, each with distinct sources and texts."""
    token_count = map_texts(
        docs, lambda texts: word_tokens(texts).value_lengths(), "int"
    )
    return pack_documents(
        docs, SEQUENCE_TOKENS, token_count, F.col("source"), F.hex(fingerprint())
    )


def _is_holdout() -> Column:
    return in_fold(2, of=4)


def _load_training_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return read_table(spark, data_dir, "documents"), labels


def _classify(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % 100 == 0)
