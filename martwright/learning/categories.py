"""Predict a product's category from the words in its name using naive Bayes.

The model is a table with one row per word, so it scales with the catalogue and has no hash
collisions. An empty token is appended to every name, and its row stores the class priors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.arithmetic import zero_if_null
from martwright.learning.holdout import is_holdout
from martwright.operators.joins import lookup_join
from martwright.sources.feeds import CATEGORY_NAMES
from martwright.sources.scratch import materialize

_CATEGORY_INDICES = range(len(CATEGORY_NAMES))
# Match letters only, since model numbers do not help predict the category.
_WORD_PATTERN = r"\p{L}+"


def label_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one row per product id, labelled if the product has exactly one valid category."""
    names = products.groupBy("product_id").agg(
        F.min("product_name").alias("product_name")
    )
    min_category = F.min("category_name")
    max_category = F.max("category_name")
    labels = (
        categories.filter(F.col("category_name").isin(*CATEGORY_NAMES))
        .groupBy("product_id")
        .agg(F.when(min_category == max_category, min_category).alias("known_category"))
    )
    labelled = names.join(labels, "product_id", "left")
    return labelled.withColumn("is_holdout", is_holdout("product_id"))


def fit_categories(labelled: DataFrame) -> DataFrame:
    """Fit log-probability ``weights`` per ``word`` on labelled products outside the holdout set."""
    training = labelled.filter("known_category IS NOT NULL AND NOT is_holdout")
    counts = F.array(
        *(F.count_if(F.col("known_category") == name) for name in CATEGORY_NAMES)
    )
    words = (
        training.select("known_category", _explode_words())
        .groupBy("word")
        .agg(counts.alias("uses"))
    )
    words = materialize(words.withColumn("is_prior", F.col("word") == ""))
    smoothed = [F.col("uses")[category] + 1 for category in _CATEGORY_INDICES]
    totals = words.groupBy("is_prior").agg(
        F.array(*map(F.sum, smoothed)).alias("totals")
    )
    weights = F.zip_with(
        F.array(*smoothed), "totals", lambda count, total: F.log(count / total)
    )
    # Decimal sums are order-independent, which keeps predictions deterministic.
    decimal_weights = weights.cast("array<decimal(12,8)>").alias("weights")
    return words.join(F.broadcast(totals), "is_prior").select("word", decimal_weights)


def predict_categories(products: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_category``, based only on ``product_name`` (case-insensitive).

    Out-of-vocabulary words are ignored. Ties resolve to the earliest entry in ``CATEGORY_NAMES``.
    """
    keyed = products.withColumn("_name", F.coalesce("product_name", F.lit("")))
    words = keyed.select("_name").distinct().select("_name", _explode_words("_name"))
    scores = F.array(
        *(F.sum(F.col("weights")[category]) for category in _CATEGORY_INDICES)
    )
    best_index = (
        (F.array_position(scores, F.array_max(scores)) - 1).cast("int").alias("_best")
    )
    predictions = (
        lookup_join(words, model, "word", "inner").groupBy("_name").agg(best_index)
    )
    category = F.get(F.lit(list(CATEGORY_NAMES)), zero_if_null("_best")).alias(
        "predicted_category"
    )
    return lookup_join(keyed, predictions, "_name").select(*products.columns, category)


def evaluate_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the number of labelled holdout products and the prediction accuracy on them."""
    is_correct = F.col("predicted_category") == F.col("known_category")
    return predictions.filter("is_holdout").agg(
        F.count("known_category").alias("holdout_products"),
        F.avg(is_correct.cast("double")).alias("accuracy"),
    )


def _explode_words(column: str = "product_name") -> Column:
    # Uppercasing, unlike lowercasing, normalises the German sharp s and "ss" to the same string.
    uppercased = F.upper(F.coalesce(column, F.lit("")))
    words = F.array_distinct(F.regexp_extract_all(uppercased, F.lit(_WORD_PATTERN), 0))
    return F.explode(F.array_append(words, "")).alias("word")
