"""Expected results of the predefined queries, written in DuckDB SQL over the same source tables.

The statements in ``sql/`` are reference implementations that the tests compare with the Spark
jobs. They use none of the jobs' optimizations, such as row weights, partial rewrites or shared
scans. A statement may select from another by its file name, and may use the ``@macros`` below.
"""

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
)
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def expected_sql(name: str) -> str:
    """Build a self-contained SELECT for the statement ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_expected_sql(name: str) -> bool:
    return name in _load_statements()


def _resolve_dependencies(name: str) -> list[str]:
    sources = re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_statements()[name])
    dependencies = [
        dep
        for source in sources
        if source in _load_statements()
        for dep in _resolve_dependencies(source)
    ]
    return list(dict.fromkeys([*dependencies, name]))


@cache
def _load_statements() -> dict[str, str]:
    def expand_macro(match: re.Match) -> str:
        return _MACROS[match[1]](
            *(argument.strip() for argument in match[2].split(","))
        )

    files = (Path(__file__).parent / "sql").rglob("*.sql")
    return {
        file.stem: re.sub(r"@(\w+)\(([^()]*)\)", expand_macro, file.read_text())
        for file in files
    }


def _try_cast(text: str, pattern: str, sql_type: str) -> str:
    trimmed = f"trim({text}, ' ')"
    return f"if(regexp_full_match({trimmed}, '{pattern}'), TRY_CAST({trimmed} AS {sql_type}), NULL)"


def _timestamp(text: str) -> str:
    return f"if(trim({text}, ' ') LIKE '0000%', NULL, {_try_cast(text, _TIMESTAMP_PATTERN, 'TIMESTAMP')})"


def _surrogate_key(*texts: str) -> str:
    fields = ", ".join(f"coalesce({text}, 'NULL')" for text in texts)
    return f"md5(concat_ws('||', {fields}))"


def _ratio(numerator: str, denominator: str, digits: str, places: str) -> str:
    """Build a ratio from integer cents, because DuckDB divides decimals in floating point."""
    num_cents, denom_cents = map(
        "(({})::DECIMAL(38, 2) * 100)::HUGEINT".format, (numerator, denominator)
    )
    scale_factor = 10 ** int(places)
    abs_unscaled = f"(2 * abs({num_cents}) * {scale_factor} + abs({denom_cents})) // nullif(2 * abs({denom_cents}), 0)"
    rounding_unit = f"{1 / scale_factor:.{places}f}"
    unscaled = (
        f"(sign({num_cents}) * sign({denom_cents}) * ({abs_unscaled}))::DECIMAL(38, 0)"
    )
    return f"({unscaled} * {rounding_unit})::DECIMAL({digits}, {places})"


def _make_check_macro(check_name: str, violation_clause: str) -> Callable[..., str]:
    """Create a macro that applies a check to the given columns, with one report row per column."""
    return lambda table, *columns: "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{check_name}' AS check_name, "
        f"count(*) AS violations FROM (SELECT 1 FROM {table} {violation_clause.format(column)})"
        for column in columns
    )


_MACROS: dict[str, Callable[..., str]] = {
    "trim": lambda text: f"trim({text}, ' ')",
    "lower": lambda text: f"lower(trim({text}, ' '))",
    "key": _surrogate_key,
    "date": lambda text: f"{_timestamp(text)}::DATE",
    "timestamp": _timestamp,
    "decimal": lambda text, digits, places: _try_cast(
        text, _NUMBER_PATTERN, f"DECIMAL({digits}, {places})"
    ),
    "integer": lambda text: f"TRY_CAST({_try_cast(text, _NUMBER_PATTERN, 'DECIMAL(38, 0)')} AS BIGINT)",
    "ratio": _ratio,
    "tier": lambda spend: (
        f"CASE WHEN {spend} >= 1000 THEN 'High Value' WHEN {spend} >= 500 THEN 'Medium Value' "
        "ELSE 'Low Value' END"
    ),
    "not_null": _make_check_macro("not_null", "WHERE {0} IS NULL"),
    "unique": _make_check_macro("unique", "GROUP BY {0} HAVING count({0}) > 1"),
    "positive": _make_check_macro("positive", "WHERE {0} <= 0 GROUP BY {0}"),
    "fraction": _make_check_macro("fraction", "WHERE {0} NOT BETWEEN 0 AND 1"),
    "percentage": _make_check_macro(
        "accepted_range", "WHERE {0} NOT BETWEEN 0 AND 100"
    ),
    "not_negative": _make_check_macro("accepted_range", "WHERE {0} < 0"),
    "accepted_values": _make_check_macro(
        "accepted_values",
        "WHERE {0} NOT IN (SELECT word FROM accepted_words WHERE field = '{0}') GROUP BY {0}",
    ),
    "not_blank": _make_check_macro(
        "not_blank",
        "WHERE {0} IS NULL OR trim({0}, ' ') = '' OR {0} IN (FROM placeholder_words) GROUP BY {0}",
    ),
    "freshness": _make_check_macro(
        "freshness",
        "HAVING date_diff('hour', max({0}), TIMESTAMP '2025-01-06 06:00:00') > 48",
    ),
}
