"""Date and UTC ``TIMESTAMP_NTZ`` helpers. Results are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName, as_column

PERIODS = ("day", "week", "month", "quarter", "year")


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def utc_timestamp(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` in UTC, defaulting to query time. Naive values are treated as UTC."""
    if timestamp is None:
        return F.convert_timezone(None, F.lit("UTC"), F.current_timestamp())
    return F.expr(utc_timestamp_sql(timestamp))


def utc_timestamp_sql(timestamp: datetime) -> str:
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"


def day_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def parse_date_range(start: date | str, end: date | str) -> tuple[date, date]:
    """Parse an inclusive date range, raising ``ValueError`` if ``start`` is after ``end``."""
    start_date, end_date = (
        date.fromisoformat(day) if isinstance(day, str) else day for day in (start, end)
    )
    if start_date > end_date:
        raise ValueError(
            f"the date range starts on {start_date}, after its end on {end_date}"
        )
    return start_date, end_date


def period_start(column: ColumnOrName, period: str) -> Column:
    """Truncate ``column`` to the start date of its day, week, month, quarter or year."""
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; choose from {', '.join(PERIODS)}")
    day = as_column(column).cast("date")
    return day if period == "day" else F.trunc(day, period)


def count_hour_boundaries(start: Column, end: Column) -> Column:
    """Count the hour boundaries crossed between two timestamps, e.g. 1 for 10:59 to 11:01."""
    return F.datediff(end, start).cast("bigint") * 24 + F.hour(end) - F.hour(start)
