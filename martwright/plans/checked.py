"""Data quality jobs: persisted reports, a quality-gated build and row-level quarantine."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import astuple, dataclass
from decimal import Decimal
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.arithmetic import Number
from martwright.models.catalog import MODELS, SALES_LAYOUT, STAGES, Catalog
from martwright.plans.build import build_models, write_cleaned
from martwright.quality.row_rules import with_failed_columns
from martwright.quality.standard_suite import standard_suite
from martwright.quality.suite import Check, CheckResult, Report, Tally, quality_report
from martwright.session import run_concurrently
from martwright.sources.feeds import FEEDS, SALES
from martwright.sources.literal import literal_frame
from martwright.sources.tables import Table
from martwright.sources.warehouse import Warehouse

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class TableStatus:
    """The status of a table in a quality-gated build. Skipped tables have no counts."""

    table_name: str
    status: str
    row_count: int | None = None
    blocking_checks: int | None = None


@dataclass(frozen=True)
class BuildOutcome:
    """The status of every raw table and model, and the results of the checks that were run."""

    tables: Sequence[TableStatus]
    report: Report

    @property
    def passed(self) -> bool:
        return all(table.status == PASSED for table in self.tables)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = (
            "table_name string, status string, row_count bigint, blocking_checks bigint"
        )
        return literal_frame(spark, map(astuple, self.tables), schema)


def report_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the results of the latest check run."""
    return warehouse.table("quality", "check_results")


def valid_sales_table(warehouse: Warehouse) -> Table:
    return warehouse.table("silver", "valid_sales", SALES_LAYOUT)


def quarantined_sales_table(warehouse: Warehouse) -> Table:
    return warehouse.table("quality", "quarantined_sales")


def filter_checks_by_table(
    suite: Iterable[Check], table_names: Collection[str]
) -> list[Check]:
    return [check for check in suite if check.table in table_names]


def run_checks(catalog: Catalog, suite: Iterable[Check] | None = None) -> Report:
    """Run ``suite`` (default: the standard suite) and write the report. Models are not modified."""
    checks = standard_suite(catalog.settings.as_of) if suite is None else suite
    return _write_report(catalog, quality_report(catalog.spark, catalog, checks))


def build_with_checks(
    catalog: Catalog,
    suite: Iterable[Check] | None = None,
    tolerated_pct: Number = 0,
    full_refresh: bool = False,
) -> BuildOutcome:
    """Build and validate each stage in turn so that bad data does not propagate downstream.

    A check is blocking if it cannot run or its violations exceed ``tolerated_pct`` percent of the
    table's row count. Models downstream of a failed table are skipped and keep their existing
    data; all other branches run to completion.
    """
    checks = standard_suite(catalog.settings.as_of) if suite is None else list(suite)
    stages = [
        [feed.raw for feed in FEEDS],
        *([model.name for model in stage] for stage in STAGES),
    ]
    statuses: dict[str, TableStatus] = {}
    results: list[CheckResult] = []
    for table_names in stages:
        ready = [name for name in table_names if _is_ready(name, statuses)]
        build_models(catalog, [name for name in ready if name in MODELS], full_refresh)
        count_checks = [_row_count_check(name) for name in ready]
        stage_results = quality_report(
            catalog.spark, catalog, count_checks + filter_checks_by_table(checks, ready)
        ).results
        results += stage_results[len(count_checks) :]
        statuses |= {name: TableStatus(name, SKIPPED) for name in table_names}
        for count_result in stage_results[: len(count_checks)]:
            statuses[count_result.check.table] = _evaluate_table_status(
                count_result, results, Decimal(str(tolerated_pct))
            )
    return BuildOutcome(
        list(statuses.values()), _write_report(catalog, Report(results))
    )


def quarantine_sales(catalog: Catalog) -> None:
    """Apply the row rules to sales and overwrite the valid and quarantine tables.

    Valid rows are cleaned; rejected rows are quarantined in their raw form.
    """
    checked_df = with_failed_columns(catalog[SALES.bronze], catalog.settings.as_of)
    is_valid = F.col("failed_columns") == ""
    valid_df = checked_df.filter(is_valid).drop("failed_columns")
    rejected_df = checked_df.filter(~is_valid).drop("load_ts")
    run_concurrently(
        catalog.spark,
        lambda: write_cleaned(
            catalog, SALES, valid_df, valid_sales_table(catalog.warehouse)
        ),
        lambda: quarantined_sales_table(catalog.warehouse).replace(rejected_df),
    )


def _write_report(catalog: Catalog, report: Report) -> Report:
    metadata = {"checked_at": catalog.settings.as_of.isoformat()}
    report_table(catalog.warehouse).replace(
        report.to_frame(catalog.spark), notes=metadata
    )
    return report


def _is_ready(name: str, statuses: dict[str, TableStatus]) -> bool:
    upstream = MODELS[name].depends_on if name in MODELS else ()
    return all(statuses[table].status == PASSED for table in upstream)


def _row_count_check(table: str) -> Check:
    """Build a check that counts a table's rows in the same pass as its other checks."""
    return Check(table, "*", "row_count", itemgetter(table), Tally(lambda: F.lit(True)))


def _evaluate_table_status(
    count_result: CheckResult, results: Iterable[CheckResult], tolerated_pct: Decimal
) -> TableStatus:
    table = count_result.check.table
    num_rows = count_result.violations
    num_blocking = sum(
        result.violations is None
        or result.violations * 100 > tolerated_pct * (num_rows or 0)
        for result in results
        if result.check.table == table
    )
    return TableStatus(
        table,
        FAILED if num_blocking or count_result.error else PASSED,
        num_rows,
        num_blocking,
    )
