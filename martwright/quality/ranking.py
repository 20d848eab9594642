"""Rank check violations by descending severity."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.arithmetic import zero_if_null
from martwright.operators.joins import union_all
from martwright.operators.series import with_total_above
from martwright.quality.checks import FORMULA_RESULT
from martwright.quality.suite import CHECK_EXCEPTIONS, Check, Tables, log_check_error
from martwright.session import parallel_map
from martwright.sources.literal import literal_frame
from martwright.sources.scratch import materialize

_MEASURE_SCHEMA = (
    f"subject string, magnitude {FORMULA_RESULT.simpleString()}, status string"
)
_LABEL_SCHEMA = "declaration int, check_name string, column_name string"


def sort_violations_by_severity(check: Check, tables: Tables) -> DataFrame:
    """Return a check's violations with all their columns, most severe first, for previewing."""
    return check.violations(tables).orderBy(check.measure.size().desc())


def ranked_violations(
    spark: SparkSession, tables: Tables, suite: Iterable[Check]
) -> DataFrame:
    """Return all violations, ranked by severity within each check. Ties share a rank.

    A check that cannot run does not stop the others. It produces one row with status ``BROKEN``.
    """

    def run_check(indexed_check: tuple[int, Check]) -> DataFrame:
        index, check = indexed_check
        try:
            violations = materialize(_measure_violations(check, tables))
        except CHECK_EXCEPTIONS as error:
            log_check_error(check, error)
            violations = literal_frame(spark, [(None, 0, "BROKEN")], _MEASURE_SCHEMA)
        labels = {
            "declaration": index,
            "check_name": check.name,
            "column_name": check.column,
        }
        return violations.withColumns(
            {name: F.lit(label) for name, label in labels.items()}
        )

    empty_df = literal_frame(spark, [], f"{_LABEL_SCHEMA}, {_MEASURE_SCHEMA}")
    all_violations = union_all(
        [empty_df, *parallel_map(spark, run_check, enumerate(suite))]
    )
    return with_total_above(
        all_violations, "magnitude", F.lit(1), "worse", within="declaration"
    ).select(
        "check_name",
        "column_name",
        (F.col("worse") + 1).alias("violation_rank"),
        "subject",
        "magnitude",
        "status",
    )


def _measure_violations(check: Check, tables: Tables) -> DataFrame:
    violations = check.violations(tables)
    status = (
        F.col("freshness_status")
        if "freshness_status" in violations.columns
        else F.lit("ERROR")
    )
    return violations.select(
        _subject(check.measure.subject).alias("subject"),
        zero_if_null(check.measure.size()).cast(FORMULA_RESULT).alias("magnitude"),
        status.alias("status"),
    )


def _subject(columns: tuple[str, ...]) -> Column:
    string_columns = [F.col(name).cast("string") for name in columns]
    if len(string_columns) > 1:
        return F.concat_ws(
            "|", *(F.nvl(column, F.lit("NULL")) for column in string_columns)
        )
    return string_columns[0] if string_columns else F.lit(None).cast("string")
