"""Type aliases and helpers for normalizing column arguments."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Names = str | Sequence[str]


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def as_names(names: Names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
