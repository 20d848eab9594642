"""The command line. A command exits with 1 if checks fail, and with 2 if it is refused."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from martwright.models.catalog import MODELS, Catalog
from martwright.plans import training
from martwright.plans.build import build_models, control_totals, select_models
from martwright.plans.checked import (
    build_with_checks,
    filter_checks_by_table,
    run_checks,
)
from martwright.plans.deliveries import audit_against_extract, scheduled_build
from martwright.plans.files import build_from_files, new_lines
from martwright.quality.declare import suite_from_toml
from martwright.quality.ranking import ranked_violations, sort_violations_by_severity
from martwright.quality.standard_suite import standard_suite
from martwright.quality.suite import Check, Report
from martwright.queries.index import discover_queries
from martwright.session import create_session
from martwright.settings import Settings
from martwright.sources.feeds import CUSTOMERS, FEED_BY_SILVER_TABLE, SALES
from martwright.sources.names import has_metastore
from martwright.sources.tables import publish_view
from martwright.sources.warehouse import Warehouse
from martwright.streaming import ingest, totals
from martwright.streaming.landing import parquet_stream, text_stream

Options = argparse.Namespace
Command = Callable[[Catalog, Options], int]

OK, CHECKS_FAILED, REFUSED = 0, 1, 2

# Each streaming job, and the feeds whose deliveries it reads.
_STREAMS = {
    "merge-sales": (ingest.merge_sales_stream, [SALES]),
    "drop-resends": (ingest.drop_resent_sales, [SALES]),
    "flagged-orders": (ingest.queue_flagged_orders, [SALES]),
    "daily-revenue": (totals.track_daily_revenue, [SALES]),
    "customer-segments": (totals.track_customer_segments, [SALES, CUSTOMERS]),
    "quality": (totals.monitor_quality, [SALES]),
}
_TRAININGS = {
    "segments": training.train_segments,
    "cancellation": training.train_cancellation,
    "categories": training.train_categories,
}


def number(text: str) -> Decimal:
    try:
        return Decimal(text)
    except ArithmeticError as error:
        raise ValueError(text) from error


_SETTING_TYPES = {
    "as_of": datetime.fromisoformat,
    "raw_loaded_at": datetime.fromisoformat,
    "start_date": date.fromisoformat,
    "end_date": date.fromisoformat,
    "tier_high_value": number,
    "tier_medium_value": number,
    "flag_discount_threshold": number,
    "flag_shipping_pct": number,
    "sk_delimiter": str,
}


def main(arguments: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    given = {
        name: value for name, value in vars(options).items() if name in _SETTING_TYPES
    }
    try:
        settings = Settings(**given)
        spark = create_session(options.local_cores)
        warehouse = (
            Warehouse.at(spark, options.warehouse) if "warehouse" in options else None
        )
        return options.command(
            Catalog(spark, options.data, warehouse, settings), options
        )
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        reason = str(error).partition("\n")[0]
        parser.exit(REFUSED, f"{parser.prog}: {reason}\n")


def _run(catalog: Catalog, options: Options) -> int:
    """Build all models, or the selected ones, without checking them."""
    names = select_models(options.select, options.with_upstream)
    build_models(catalog, names, options.full_refresh)
    print("built", ", ".join(names))
    return OK


def _build(catalog: Catalog, options: Options) -> int:
    """Build and check stage by stage, skipping what is downstream of a failed table."""
    suite = _get_check_suite(catalog, options)
    outcome = build_with_checks(
        catalog, suite, options.tolerated_pct, options.full_refresh
    )
    outcome.to_frame(catalog.spark).show(len(outcome.tables), truncate=False)
    return OK if outcome.passed else CHECKS_FAILED


def _check(catalog: Catalog, options: Options) -> int:
    """Run the checks on all tables, or on the named ones."""
    suite = _get_check_suite(catalog, options)
    chosen = filter_checks_by_table(suite, options.tables) if options.tables else suite
    if unchecked := set(options.tables) - {check.table for check in chosen}:
        raise ValueError(f"no checks are declared on {', '.join(sorted(unchecked))}")
    report = run_checks(catalog, chosen)
    if options.show_violations:
        for check in (result.check for result in report.failures if not result.error):
            print(f"{check.name} on {check.table}.{check.column}")
            _print_rows(sort_violations_by_severity(check, catalog), options)
    return _summarize(report)


def _violations(catalog: Catalog, options: Options) -> int:
    """List the violations of all checks in one report, the worst of each first."""
    report = ranked_violations(
        catalog.spark, catalog, _get_check_suite(catalog, options)
    )
    _print_rows(report.orderBy("violation_rank", "check_name", "column_name"), options)
    return OK if report.filter("status != 'WARN'").isEmpty() else CHECKS_FAILED


def _reconcile(catalog: Catalog, options: Options) -> int:
    """List the keys in which a silver table differs from the source's later extract."""
    feed = FEED_BY_SILVER_TABLE[options.table]
    return _print_rows(
        audit_against_extract(catalog, feed, options.archived_before), options
    )


def _update(catalog: Catalog, options: Options) -> int:
    """Merge new deliveries into silver, replace the marts and run the checks."""
    return _summarize(
        scheduled_build(catalog, _get_check_suite(catalog, options), options.new_fields)
    )


def _load(catalog: Catalog, options: Options) -> int:
    """Load new CSV files into the raw layer and rebuild all models from it."""
    with new_lines(options.files, catalog.warehouse) as lines:
        built = build_from_files(lines, catalog.warehouse, catalog.settings)
    return _print_rows(control_totals(built), options)


def _ingest(catalog: Catalog, options: Options) -> int:
    """Merge the sales CSV files that have arrived since the last time."""
    files = text_stream(catalog.spark, options.files)
    return _print_rows(ingest.ingest_sales_files(files, catalog), options)


def _stream(catalog: Catalog, options: Options) -> int:
    """Run a streaming job over the delivery files that have arrived since the last time."""
    job, feeds = _STREAMS[options.job]
    streams = (
        parquet_stream(
            catalog.spark, f"{options.landing}/{feed.deliveries}", feed.delivery_schema
        )
        for feed in feeds
    )
    return _print_rows(job(*streams, catalog), options)


def _train(catalog: Catalog, options: Options) -> int:
    """Learn a model from silver and store it."""
    return _print_rows(_TRAININGS[options.model](catalog), options)


def _show(catalog: Catalog, options: Options) -> int:
    """Print a model, a mart in its reading order."""
    return _print_rows(catalog.report(options.model), options)


def _sql(catalog: Catalog, options: Options) -> int:
    """Print the result of a SQL query over the models, by their names with or without layer."""
    if not has_metastore(catalog.spark):
        catalog.publish(MODELS)
    for name, rows in zip(MODELS, catalog.several(*MODELS), strict=True):
        publish_view(rows, name)
    return _print_rows(catalog.spark.sql(options.statement), options)


def _query(catalog: Catalog, options: Options) -> int:
    """Print the result of a ready-made run over the source tables. Nothing is kept."""
    return _print_rows(
        discover_queries()[options.name](catalog.spark, options.data), options
    )


def _superseded(catalog: Catalog, _options: Options) -> int:
    """List the folders that no stored table uses any more. Nothing is removed."""
    for table in catalog.warehouse.tables():
        for path in table.superseded_paths():
            print(path)
    return OK


def _get_check_suite(catalog: Catalog, options: Options) -> list[Check]:
    if options.suite:
        return suite_from_toml(options.suite.read_text(), catalog.settings.as_of)
    return standard_suite(catalog.settings.as_of)


def _print_rows(rows: DataFrame, options: Options) -> int:
    rows.show(options.rows, truncate=40)
    return OK


def _summarize(report: Report) -> int:
    for result in report.failures:
        check = result.check
        outcome = (
            f"could not run: {result.error}"
            if result.error
            else f"{result.violations} found"
        )
        print(f"FAILED {check.name} on {check.table}.{check.column}: {outcome}")
    print(
        f"{len(report.results) - len(report.failures)} of {len(report.results)} checks passed"
    )
    return OK if report.passed else CHECKS_FAILED


def _build_parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument("--local-cores", type=int, help="run on this machine")
    session.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    stored = argparse.ArgumentParser(add_help=False, parents=[session])
    stored.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    stored.add_argument(
        "--data", help="folder of the source tables; by default the raw layer"
    )
    settings = stored.add_argument_group("settings")
    for name, read in _SETTING_TYPES.items():
        settings.add_argument(
            f"--{name.replace('_', '-')}", type=read, default=argparse.SUPPRESS
        )

    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Command, parent: argparse.ArgumentParser = stored
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        subparser = commands.add_parser(
            name, parents=[parent], help=purpose, description=purpose
        )
        subparser.set_defaults(command=command)
        return subparser

    run = add(_run)
    build = add(_build)
    check = add(_check)
    update = add(_update)
    run.add_argument(
        "--select", nargs="+", default=list(MODELS), help="models or layers"
    )
    run.add_argument(
        "--with-upstream", action="store_true", help="also build what they read"
    )
    build.add_argument(
        "--tolerated-pct", type=number, default=0, help="of a table's rows"
    )
    check.add_argument("--tables", nargs="+", default=[], metavar="TABLE")
    check.add_argument(
        "--show-violations", action="store_true", help="print the worst of each"
    )
    update.add_argument(
        "--new-fields", nargs="+", default=[], help="added fields to store too"
    )
    for subparser in (run, build):
        subparser.add_argument(
            "--full-refresh", action="store_true", help="discard stored silver"
        )
    for subparser in (build, check, update, add(_violations)):
        subparser.add_argument("--suite", type=Path, help="TOML checks to run instead")
    for subparser in (add(_load), add(_ingest)):
        subparser.add_argument(
            "--files", required=True, help="folder of uploaded CSV files"
        )

    stream = add(_stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--landing", required=True, help="has a folder for each delivery table"
    )
    reconcile = add(_reconcile)
    reconcile.add_argument("table", choices=FEED_BY_SILVER_TABLE)
    reconcile.add_argument(
        "--archived-before", type=date.fromisoformat, default=date.min
    )
    add(_train).add_argument("model", choices=_TRAININGS)
    add(_show).add_argument("model", choices=MODELS, metavar="MODEL")
    add(_sql).add_argument("statement")
    add(_superseded)

    query = add(_query, session)
    runs = discover_queries()
    query.add_argument(
        "name", choices=runs, metavar="NAME", help="one of the runs below"
    )
    query.add_argument("--data", required=True, help="folder of the source tables")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in runs.items()
    )
    return parser
