"""Fluent API for checks: ``TableChecks("silver_sales").not_null("order_id").positive("order_amount")``.

Each method is named after the check that it declares and takes that check's arguments.
"""

import tomllib
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from decimal import Decimal
from functools import partial
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.arithmetic import (
    PERCENT_TYPE,
    Number,
    decimal_literal,
    percent,
)
from martwright.functions.columns import as_names
from martwright.functions.dates import count_hour_boundaries, utc_timestamp
from martwright.quality import checks, comparisons, group_sums
from martwright.quality.suite import Check, Measure, Tables, Tally

# The second table of a comparison: its name, or a function that derives it from the tables.
OtherTable = str | Callable[[Tables], DataFrame]


class TableChecks:
    """Iterable builder for one table's checks, with ``as_of`` as the current time."""

    def __init__(self, table: str, as_of: datetime | None = None) -> None:
        self._table = table
        self._as_of = as_of
        self._checks: list[Check] = []

    def __iter__(self) -> Iterator[Check]:
        return iter(self._checks)

    def custom(
        self, name: str, column: str, violations: Callable[[DataFrame], DataFrame]
    ) -> Self:
        """Add a custom check from a function that takes the table and returns its violations."""
        return self._add(
            name, column, lambda tables: violations(tables[self._table]), Measure()
        )

    def not_null(self, *columns: str) -> Self:
        for column in columns:
            self._single(
                checks.check_not_null,
                Tally(partial(F.isnull, column)),
                Measure(),
                column,
            )
        return self

    def unique(self, *columns: str) -> Self:
        measure = Measure(("repeated_value",), "n_records")
        for column in columns:
            counter = Tally(partial(F.isnotnull, column), (column,), min_rows=2)
            self._single(checks.check_unique, counter, measure, column)
        return self

    def accepted_values(self, column: str, values: Sequence[object]) -> Self:
        counter = Tally(partial(checks.is_unaccepted, column, values), (column,))
        measure = Measure(("rejected_value",), "n_records")
        return self._single(
            checks.check_accepted_values, counter, measure, column, values
        )

    def accepted_range(
        self,
        column: str,
        min_value: Number | None = None,
        max_value: Number | None = None,
    ) -> Self:
        args = (column, min_value, max_value)
        return self._single(
            checks.check_accepted_range, *_range_counter_and_measure(*args), *args
        )

    def fraction(self, column: str) -> Self:
        return self._single(
            checks.check_fraction, *_range_counter_and_measure(column, 0, 1), column
        )

    def positive(self, *columns: str) -> Self:
        for column in columns:
            counter = Tally(partial(checks.is_not_positive, column), (column,))
            self._single(
                checks.check_positive,
                counter,
                Measure((column,), "failing_rows"),
                column,
            )
        return self

    def not_blank(self, column: str, extra_placeholders: Sequence[str] = ()) -> Self:
        counter = Tally(partial(checks.is_blank, column, extra_placeholders), (column,))
        measure = Measure(("blank_value",), "affected_rows")
        return self._single(
            checks.check_not_blank, counter, measure, column, extra_placeholders
        )

    def no_future_dates(
        self, column: str, grace_days: int = 0, as_of: datetime | None = None
    ) -> Self:
        args = (column, grace_days, as_of or self._as_of)
        counter = Tally(partial(checks.is_in_future, *args))
        measure = Measure(
            (column,), partial(checks.days_ahead, column, as_of or self._as_of)
        )
        return self._single(checks.check_no_future_dates, counter, measure, *args)

    def null_rate(
        self, column: str, max_null_pct: Number = 0, min_row_threshold: int = 1
    ) -> Self:
        def exceeds_null_rate(null_count: Column, row_count: Column) -> Column:
            return (row_count >= min_row_threshold) & (
                percent(null_count, row_count, PERCENT_TYPE)
                > decimal_literal(max_null_pct)
            )

        counter = Tally(partial(F.isnull, column), table_fails=exceeds_null_rate)
        args = (column, max_null_pct, min_row_threshold)
        return self._single(
            checks.check_null_rate, counter, Measure((), "null_pct"), *args
        )

    def metric_consistency(
        self,
        column: str,
        formula: Column | str,
        tolerance: Number = 0.01,
        label_column: str | None = None,
    ) -> Self:
        counter = Tally(
            lambda: checks.metric_deviation(column, formula)
            > decimal_literal(tolerance)
        )
        measure = Measure(("group_value",) if label_column else (), "absolute_diff")
        args = (column, formula, tolerance, label_column)
        return self._single(checks.check_metric_consistency, counter, measure, *args)

    def freshness(
        self,
        column: str,
        error_after_hours: int = 48,
        as_of: datetime | None = None,
        warn_after_hours: int = 24,
        include_warnings: bool = False,
    ) -> Self:
        as_of = as_of or self._as_of
        max_age_hours = (
            min(warn_after_hours, error_after_hours)
            if include_warnings
            else error_after_hours
        )
        counter = Tally(
            lambda: count_hour_boundaries(F.col(column), utc_timestamp(as_of))
            > max_age_hours,
            table_fails=lambda stale_count, non_null_count: (stale_count > 0)
            & (stale_count == non_null_count),
        )
        measure = Measure((), "hours_since_latest")
        args = (column, warn_after_hours, error_after_hours, as_of, include_warnings)
        return self._single(checks.check_freshness, counter, measure, *args)

    def null_keys(self, column: str) -> Self:
        counter = Tally(
            partial(F.isnull, column), table_fails=lambda null_count, _: null_count > 0
        )
        return self._single(
            checks.check_null_keys, counter, Measure((), "affected_rows"), column
        )

    def duplicate_keys(self, column: str, natural_key: str) -> Self:
        counter = _duplicate_counter(column, natural_key)
        measure = Measure(("natural_key_value",), "occurrence_count")
        return self._single(
            checks.check_duplicate_keys, counter, measure, column, natural_key
        )

    def grain_unique(self, *grain: str) -> Self:
        def find_violations(tables: Tables) -> DataFrame:
            return checks.check_grain_unique(tables[self._table], grain)

        measure = Measure(grain, "occurrence_count")
        return self._add(
            "grain_unique",
            ",".join(grain),
            find_violations,
            measure,
            _duplicate_counter(*grain),
        )

    def dependency(self, column: str, determinant: str) -> Self:
        measure = Measure(("key_value", "actual_value"), "affected_rows")
        return self._single(checks.check_dependency, None, measure, column, determinant)

    def group_sums(self, column: str, group_column: str, **options: Any) -> Self:
        check = group_sums.check_group_sums
        measure = Measure(("group_value",), "total_sum")
        return self._single(check, None, measure, column, group_column, **options)

    def group_sum_drift(self, column: str, group_column: str, **options: Any) -> Self:
        check = group_sums.check_group_sum_drift
        measure = Measure(("group_value",), "pct_deviation")
        return self._single(check, None, measure, column, group_column, **options)

    def orphan_keys(
        self, column: str, other: OtherTable, other_column: str, **options: Any
    ) -> Self:
        check = comparisons.check_orphan_keys
        measure = Measure(("orphaned_fk",), "affected_rows")
        return self._pair(check, measure, column, other, other_column, **options)

    def no_overlap(self, column: str, other: OtherTable, other_column: str) -> Self:
        check = comparisons.check_no_overlap
        measure = Measure(("key_value",))
        return self._pair(check, measure, column, other, other_column)

    def join_fanout(
        self, column: str, other: OtherTable, other_column: str, **options: Any
    ) -> Self:
        check = comparisons.check_join_fanout
        measure = Measure((), "row_multiplier")
        return self._pair(check, measure, column, other, other_column, **options)

    def no_data_loss(
        self, column: str, other: OtherTable, other_column: str, **options: Any
    ) -> Self:
        check = comparisons.check_no_data_loss
        measure = Measure(("period",), "rows_lost")
        return self._pair(check, measure, column, other, other_column, **options)

    def row_counts(
        self, column: str, other: OtherTable, other_column: str, **options: Any
    ) -> Self:
        check = comparisons.check_row_counts
        measure = Measure(("period",), "row_diff")
        return self._pair(check, measure, column, other, other_column, **options)

    def _single(
        self,
        check: Callable[..., DataFrame],
        counter: Tally | None,
        measure: Measure,
        column: str,
        *args: Any,
        **options: Any,
    ) -> Self:
        def find_violations(tables: Tables) -> DataFrame:
            return check(tables[self._table], column, *args, **options)

        return self._add(
            _get_check_name(check), column, find_violations, measure, counter
        )

    def _pair(
        self,
        check: Callable[..., DataFrame],
        measure: Measure,
        column: str,
        other: OtherTable,
        other_column: str,
        **options: Any,
    ) -> Self:
        def find_violations(tables: Tables) -> DataFrame:
            other_df = tables[other] if isinstance(other, str) else other(tables)
            return check(tables[self._table], column, other_df, other_column, **options)

        return self._add(_get_check_name(check), column, find_violations, measure)

    def _add(
        self,
        name: str,
        column: str,
        find_violations: Callable[[Tables], DataFrame],
        measure: Measure,
        counter: Tally | None = None,
    ) -> Self:
        self._checks.append(
            Check(self._table, column, name, find_violations, counter, measure)
        )
        return self


def suite_from_toml(text: str, as_of: datetime | None = None) -> list[Check]:
    """Parse a check suite from TOML. Additional keys are passed to the check as keyword arguments.

    ::

        [[silver_sales]]
        check = "accepted_range"
        columns = "order_quantity"
        max_value = 100
    """
    suite: list[Check] = []
    for table, entries in tomllib.loads(text, parse_float=Decimal).items():
        table_checks = TableChecks(table, as_of)
        for entry in entries:
            try:
                options = dict(entry)
                add_check = getattr(table_checks, options.pop("check"))
                add_check(*as_names(options.pop("columns")), **options)
            except (AttributeError, KeyError, TypeError, ValueError) as error:
                raise ValueError(
                    f"cannot read the check {entry} on {table}: {error!r}"
                ) from error
        suite += table_checks
    return suite


def _get_check_name(check: Callable[..., DataFrame]) -> str:
    return check.__name__.removeprefix("check_")


def _range_counter_and_measure(
    column: str, min_value: Number | None, max_value: Number | None
) -> tuple[Tally, Measure]:
    counter = Tally(partial(checks.is_outside, column, min_value, max_value))
    return counter, Measure(
        (column,), partial(checks.distance_outside, column, min_value, max_value)
    )


def _duplicate_counter(*columns: str) -> Tally:
    return Tally(lambda: F.lit(True), columns, min_rows=2)
