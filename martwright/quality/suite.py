"""Run a suite of data quality checks with as few scans of each table as possible.

Checks that define a ``Tally`` share one scan and one shuffle per table. All other
checks, such as cross-table comparisons and custom checks, run individually.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark import errors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.arithmetic import zero_if_null
from martwright.functions.keys import key_bytes
from martwright.session import parallel_map
from martwright.sources.literal import literal_frame

_log = logging.getLogger(__name__)

# Errors specific to one check's columns or expression. Others would recur on individual retries.
CHECK_EXCEPTIONS = (
    errors.AnalysisException,
    errors.ArithmeticException,
    errors.DateTimeException,
    errors.IllegalArgumentException,
    errors.SparkRuntimeException,
    ValueError,
)
_OUTCOMES_ENTRY = -1

REPORT_SCHEMA = "table_name string, column_name string, check_name string, violations bigint, passed boolean"


class Tables(Protocol):
    """A lookup of DataFrames by table name, such as a dictionary or a catalog."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Tally:
    """Defines how to count a check's violations in a shared aggregation.

    By default, each row matching ``condition`` is one violation. With ``group_by``, each group
    with at least ``min_rows`` matching rows is one violation. With ``table_fails``, the whole
    table counts as one violation if that predicate is true. It receives the number of matching
    rows and the number of rows where the condition is not null.
    """

    condition: Callable[[], Column]
    group_by: tuple[str, ...] = ()
    min_rows: int = 1
    table_fails: Callable[[Column, Column], Column] | None = None


@dataclass(frozen=True)
class Measure:
    """The columns that identify a violation, and the column or expression for its magnitude."""

    subject: tuple[str, ...] = ()
    magnitude: str | Callable[[], Column] | None = None

    def size(self) -> Column:
        if callable(self.magnitude):
            return self.magnitude()
        return F.abs(self.magnitude) if self.magnitude else F.lit(1)


@dataclass(frozen=True, eq=False)
class Check:
    """A check bound to a table. ``violations`` takes a table lookup and returns failing rows."""

    table: str
    column: str
    name: str
    violations: Callable[[Tables], DataFrame]
    tally: Tally | None = None
    measure: Measure = Measure()


@dataclass(frozen=True)
class CheckResult:
    """A check's violation count, or ``None`` with ``error`` set if the check could not run."""

    check: Check
    violations: int | None
    error: Exception | None = None

    @property
    def passed(self) -> bool:
        return self.violations == 0


@dataclass(frozen=True)
class Report:
    """The results of a check suite, in declaration order."""

    results: Sequence[CheckResult]

    @property
    def failures(self) -> list[CheckResult]:
        return [result for result in self.results if not result.passed]

    @property
    def passed(self) -> bool:
        return not self.failures

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (r.check.table, r.check.column, r.check.name, r.violations, r.passed)
            for r in self.results
        ]
        return literal_frame(spark, rows, REPORT_SCHEMA)


def quality_report(
    spark: SparkSession, tables: Tables, suite: Iterable[Check]
) -> Report:
    """Run every check in ``suite``, continuing after failures and errors."""
    checks = list(suite)
    batches: dict[object, list[Check]] = defaultdict(list)
    for check in checks:
        batches[check.table if check.tally else check].append(check)
    batch_results = parallel_map(
        spark, lambda batch: _run_batch(tables, batch), batches.values()
    )
    results_by_check = {
        result.check: result for results in batch_results for result in results
    }
    return Report([results_by_check[check] for check in checks])


def log_check_error(check: Check, error: Exception) -> None:
    _log.error(
        "%s on %s.%s could not run: %s", check.name, check.table, check.column, error
    )


def count_violations(df: DataFrame, counters: Sequence[Tally]) -> DataFrame:
    """Return a single row with the violation count for each counter.

    Each input row is exploded into one entry per grouping with a matching condition, carrying
    only that grouping's key columns. One more entry holds the results of all ungrouped
    conditions. These results have few distinct combinations, so partial aggregation collapses
    nearly all of those entries before the shuffle.
    """
    grouped = {idx: counter for idx, counter in enumerate(counters) if counter.group_by}
    ungrouped_indices = [idx for idx in range(len(counters)) if idx not in grouped]
    entry_id = F.col("_entry")
    row_count = F.col("_size")
    # Counters with the same grouping share the first one's entry but count matches separately.
    indices_by_keys: dict[tuple[str, ...], list[int]] = defaultdict(list)
    for idx, counter in grouped.items():
        indices_by_keys[counter.group_by].append(idx)
    match_cols = {
        idx: f"_picked_{idx}"
        for idx, counter in grouped.items()
        if len(indices_by_keys[counter.group_by]) > 1
    }

    def build_group_key(column: str) -> Column:
        counter_indices = [
            idx for idx, counter in grouped.items() if column in counter.group_by
        ]
        is_hashed = column.endswith("_sk") and (column, "string") in df.dtypes
        value = key_bytes(column) if is_hashed else F.col(column)
        return F.when(entry_id.isin(counter_indices), value).alias(column)

    def build_count_expr(idx: int, counter: Tally) -> Column:
        if counter.group_by:
            meets_min_rows = F.col(match_cols.get(idx, "_size")) >= max(
                counter.min_rows, 1
            )
            return F.count_if(
                (entry_id == indices_by_keys[counter.group_by][0]) & meets_min_rows
            )
        is_match = F.col("_outcomes")[ungrouped_indices.index(idx)]
        match_count, non_null_count = (
            zero_if_null(F.sum(F.when(cond, row_count)))
            for cond in (is_match, is_match.isNotNull())
        )
        if counter.table_fails:
            return F.when(
                counter.table_fails(match_count, non_null_count), 1
            ).otherwise(0)
        return match_count

    group_entries = (
        F.when(reduce(or_, (counters[idx].condition() for idx in indices)), indices[0])
        for indices in indices_by_keys.values()
    )
    group_cols = sorted(
        {column for counter in grouped.values() for column in counter.group_by}
    )
    return (
        df.select(
            *group_cols,
            *(
                counters[idx].condition().alias(name)
                for idx, name in match_cols.items()
            ),
            F.array(*(counters[idx].condition() for idx in ungrouped_indices)).alias(
                "_outcomes"
            ),
            F.array(F.lit(_OUTCOMES_ENTRY), *group_entries).alias("_entries"),
        )
        .withColumn("_entry", F.explode_outer("_entries"))
        .filter(entry_id.isNotNull())
        .groupBy(
            entry_id,
            F.when(entry_id == _OUTCOMES_ENTRY, F.col("_outcomes")).alias("_outcomes"),
            *map(build_group_key, group_cols),
        )
        .agg(
            F.count("*").alias("_size"),
            *(F.count_if(name).alias(name) for name in match_cols.values()),
        )
        .agg(
            *(
                build_count_expr(*indexed_counter)
                for indexed_counter in enumerate(counters)
            )
        )
    )


def _run_batch(tables: Tables, batch: Sequence[Check]) -> list[CheckResult]:
    try:
        return [
            CheckResult(*pair)
            for pair in zip(batch, _count_batch_violations(tables, batch), strict=True)
        ]
    except Exception as error:
        if len(batch) > 1 and isinstance(error, CHECK_EXCEPTIONS):
            return [result for check in batch for result in _run_batch(tables, [check])]
        for check in batch:
            log_check_error(check, error)
        return [CheckResult(check, None, error) for check in batch]


def _count_batch_violations(tables: Tables, batch: Sequence[Check]) -> Sequence[int]:
    first_check = batch[0]
    if first_check.tally is None:
        return [first_check.violations(tables).count()]
    return count_violations(
        tables[first_check.table], [check.tally for check in batch]
    ).first()
