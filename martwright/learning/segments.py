"""Segment customers with k-means on recency, frequency and monetary value (RFM).

The model is a table with one row per segment. ``centre`` is the centroid in ln(1 + feature) space,
and ``spread`` holds the per-feature scales used to standardise distances.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import day_literal
from martwright.models.marts import order_count, revenue
from martwright.sources.literal import literal_frame

Point = Sequence[float]

FEATURES = ("recency_days", "total_orders", "total_spend")
MODEL_SCHEMA = "segment int, centre array<double>, spread array<double>"


def build_rfm_features(sales: DataFrame, today: date) -> DataFrame:
    """Compute RFM features per customer from sales with a positive amount through ``today``."""
    is_eligible = (F.col("order_amount") > 0) & (
        F.col("order_date") <= day_literal(today)
    )
    return (
        sales.filter(F.isnotnull("customer_id") & is_eligible)
        .groupBy("customer_id")
        .agg(
            F.datediff(day_literal(today), F.max("order_date")).alias("recency_days"),
            order_count().alias("total_orders"),
            revenue(sales).alias("total_spend"),
        )
    )


def fit_segments(
    customers: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Fit the model on materialized features. Segments are numbered by ascending mean spend."""
    spark = customers.sparkSession
    count, *stddevs = customers.agg(
        F.count("*"), *map(F.stddev_pop, _log_features())
    ).first()
    if not count:
        return literal_frame(spark, [], MODEL_SCHEMA)
    scales = [stddev or 1.0 for stddev in stddevs]
    scaled = F.array(
        *(value / scale for value, scale in zip(_log_features(), scales, strict=True))
    )
    model = KMeans(k=num_segments, seed=seed, tol=0.01).fit(
        customers.select(array_to_vector(scaled).alias("features"))
    )
    centroids = [(centroid * scales).tolist() for centroid in model.clusterCenters()]
    centroids = _get_nonempty_centroids(customers, centroids, scales, num_segments)
    rows = [
        (segment_id, centroid, scales) for segment_id, centroid in enumerate(centroids)
    ]
    return literal_frame(spark, rows, MODEL_SCHEMA)


def assign_segments(customers: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each customer, including unseen ones, to the segment with the nearest centroid."""
    rows = sorted(model.collect(), key=lambda row: row.segment)
    if not rows:
        return customers.withColumn("segment", F.lit(None).cast("int"))
    nearest = _nearest_centroid([row.centre for row in rows], rows[0].spread)
    return customers.withColumn("segment", nearest["segment"])


def _log_features() -> list[Column]:
    return [F.log1p(name) for name in FEATURES]


def _nearest_centroid(centroids: Sequence[Point], scales: Point) -> Column:
    def squared_distance(centroid: Point) -> Column:
        dimensions = zip(_log_features(), centroid, scales, strict=True)
        return sum(((value - mean) / scale) ** 2 for value, mean, scale in dimensions)

    candidates = (
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))


def _get_nonempty_centroids(
    customers: DataFrame, centroids: list[Point], scales: Point, num_segments: int
) -> list[Point]:
    """Return the centroids of non-empty clusters, ordered by ascending mean spend.

    K-means can return too few clusters when most customers are similar. The point farthest from
    its nearest centroid then seeds a new cluster, until there are enough or no such point remains.
    """
    while True:
        farthest = F.max(
            F.struct("nearest.distance", F.array(*_log_features()).alias("point"))
        )
        clusters = (
            customers.withColumn("nearest", _nearest_centroid(centroids, scales))
            .groupBy("nearest.segment")
            .agg(F.avg("total_spend").alias("spend"), farthest.alias("furthest"))
            .collect()
        )
        centroids = [
            centroids[row.segment]
            for row in sorted(clusters, key=lambda row: row.spend)
        ]
        outlier = max(row.furthest for row in clusters)
        if len(centroids) == num_segments or outlier.distance < 1e-24:
            return centroids
        centroids.append(outlier.point)
