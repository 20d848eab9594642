"""Deterministic train/holdout split for model evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_holdout(id_column: str) -> Column:
    """Flag about 25% of ids as holdout by hash, so assignments stay stable as the data grows."""
    return F.md5(id_column).rlike("^[0-3]")
