"""DataFrame size estimates from the Spark optimizer, based on input file sizes."""

from pyspark.sql import DataFrame

from martwright.sources.scratch import materialize


def estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def with_size_stats(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for accurate size statistics, unless it is already broadcastable.

    Use this before joining a result that is likely small but derived from a large input. Spark
    estimates an aggregate's size from its input. By the time it finds the result small enough to
    broadcast, it has already shuffled the other side of the join.
    """
    return df if fits_broadcast(df) else materialize(df)
