"""Estimate each customer's cancellation probability from their order history.

The model is a logistic regression, stored as a table with one weight per feature.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.arithmetic import zero_if_null
from martwright.functions.dates import day_literal
from martwright.learning.holdout import is_holdout
from martwright.operators.series import with_total_above
from martwright.sources.feeds import CUSTOMER_STATUSES
from martwright.sources.literal import literal_frame
from martwright.sources.scratch import materialize

MODEL_SCHEMA = "feature string, weight double"
FEATURES = (
    "has_orders",
    "orders",
    "recency",
    "tenure",
    "recent_orders",
    "missed_orders",
)

_INTERCEPT = "intercept"
_RECENT_DAYS = 90


def build_cancellation_features(
    customers: DataFrame, sales: DataFrame, today: date
) -> DataFrame:
    """Return one row per customer id with its label, if any, and features based only on orders."""
    status = F.col("status")
    label = F.max(F.when(status.isin(*CUSTOMER_STATUSES), status == "cancelled"))
    labels = customers.groupBy("customer_id").agg(label.alias("is_cancelled"))

    days_ago = F.datediff(day_literal(today), "order_date")
    order_age = F.when(days_ago >= 0, days_ago)
    num_orders = F.count(order_age)
    recency = F.min(order_age)
    tenure = F.max(order_age)
    aggs = {
        "has_orders": F.least(num_orders, F.lit(1)),
        "orders": num_orders,
        "recency": recency,
        "tenure": tenure,
        "recent_orders": F.count_if(order_age < _RECENT_DAYS),
        # Expected number of orders since the last one, at the customer's historical order rate.
        "missed_orders": num_orders * recency / (tenure - recency + _RECENT_DAYS),
    }
    features = sales.groupBy("customer_id").agg(
        *(aggs[name].alias(name) for name in FEATURES)
    )
    return labels.join(features, "customer_id", "left").select(
        "customer_id",
        "is_cancelled",
        is_holdout("customer_id").alias("is_holdout"),
        *(F.log1p(zero_if_null(name)).alias(name) for name in FEATURES),
    )


def fit_cancellation(features: DataFrame) -> DataFrame:
    """Fit the model weights on labelled customers outside the holdout set.

    If either class is missing from the training data, return a model that always scores 0.5.
    """
    training = features.filter("is_cancelled IS NOT NULL AND NOT is_holdout").select(
        F.col("is_cancelled").cast("double").alias("label"),
        array_to_vector(F.array(*FEATURES)).alias("features"),
    )
    weights = {_INTERCEPT: 0.0}
    if training.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.001, tol=1e-4, maxIter=30).fit(training)
        weights = dict(zip(FEATURES, model.coefficients.tolist(), strict=True))
        weights[_INTERCEPT] = model.intercept
    # Round for reproducible scores: the remaining digits depend on task completion order.
    rows = [(name, round(weight, 5)) for name, weight in weights.items()]
    return literal_frame(features.sparkSession, rows, MODEL_SCHEMA)


def score_cancellation(features: DataFrame, model: DataFrame) -> DataFrame:
    """Replace the feature columns with ``score``, the estimated cancellation probability."""
    weights = dict(model.collect())
    log_odds: Column = F.lit(weights.pop(_INTERCEPT))
    for name, weight in weights.items():
        log_odds += F.col(name) * weight
    return features.withColumn("score", 1 / (1 + F.exp(-log_odds))).drop(*FEATURES)


def evaluate_holdout_auc(scores: DataFrame) -> DataFrame:
    """Return the number of labelled holdout customers and their exact ROC AUC."""
    # Scaling by a power of two spreads scores across many buckets and preserves order and ties.
    counts_by_score = materialize(
        scores.filter("is_holdout AND is_cancelled IS NOT NULL")
        .groupBy((F.col("score") * 2**30).alias("level"))
        .agg(
            F.count_if("is_cancelled").alias("cancelled"),
            F.count_if(~F.col("is_cancelled")).alias("active"),
        )
    )
    concordant_pairs = F.col("active") * (
        F.col("cancelled_above") + F.col("cancelled") / 2
    )
    total_pairs = F.sum("cancelled").cast("double") * F.sum("active")
    return with_total_above(
        counts_by_score, "level", "cancelled", "cancelled_above"
    ).agg(
        zero_if_null(F.sum("cancelled") + F.sum("active")).alias("holdout_customers"),
        F.try_divide(F.sum(concordant_pairs), total_pairs).alias("roc_auc"),
    )
