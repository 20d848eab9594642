"""Test the reusable operators on non-sales tables."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType

from martwright.operators import transforms
from martwright.operators.history import join_as_of
from martwright.operators.merge import latest_per_key
from martwright.operators.series import fill_missing_days, with_total_above
from tests.support import assert_rows


def day(day_of_month):
    return date(2024, 3, day_of_month)


def test_chained_cleaning_transforms_preserve_all_rows(frame):
    raw_df = frame(
        "name string, kind string, since string, size string",
        (" \tA b ", " ÄB ", "2024-03-01", "2.5"),
        ("  ", None, "soon", "3000000000"),
    )
    cleaned_df = (
        raw_df.transform(transforms.normalize_text, trim="name", lower="kind")
        .transform(
            transforms.cast_lenient, {"since": DateType(), "size": IntegerType()}
        )
        .transform(transforms.fill_with_indicator, "size", -1, "size_was_null")
        .transform(transforms.with_load_ts, datetime(2025, 1, 1))
    )
    assert dict(cleaned_df.dtypes)["size"] == "int"
    assert_rows(
        cleaned_df,
        [
            ("\tA b", "äb", day(1), 3, False, datetime(2025, 1, 1)),
            ("", None, None, -1, True, datetime(2025, 1, 1)),
        ],
    )


def test_safe_ratio_uses_default_only_for_zero_or_null_denominator(frame):
    df = frame("top int, bottom int", (1, 3), (None, 3), (1, 0), (None, None))
    ratios_df = transforms.with_safe_ratio(df, "ratio", "top", "bottom", default=-1)
    assert_rows(ratios_df.select("ratio"), [[Decimal("0.333333")], [None], [-1], [-1]])


def test_filter_date_range_includes_entire_end_date(frame):
    timestamps = [
        datetime(2024, 2, 29, 23, 59),
        datetime(2024, 3, 1),
        datetime(2024, 3, 2, 23, 59),
    ]
    df = frame("at timestamp_ntz", *([ts] for ts in timestamps), [None])
    filtered_df = transforms.filter_date_range(df, "at", "2024-03-01", day(2))
    assert_rows(filtered_df, [[ts] for ts in timestamps[1:]])


def test_calendar_columns_for_sunday_in_leap_year(frame):
    calendar_df = transforms.with_calendar(
        frame("day date", [day(31)], [None]), "day", "sold"
    )
    assert_rows(
        calendar_df,
        [(day(31), day(1), date(2024, 1, 1), 2024, 3, 1, 0, 91), [None] * 8],
    )


def test_latest_per_key_does_not_mix_values_across_rows(frame):
    df = frame(
        "key int, at int, note string", (1, 2, None), (1, 1, "z"), (1, None, "y")
    )
    assert_rows(latest_per_key(df, "key", "at", count_as="versions"), [(1, 2, None, 3)])


def test_fill_missing_days_fills_leading_interior_and_trailing_gaps(frame):
    df = frame("shop string, day date, sold int", ("a", day(2), 5), ("a", day(4), None))
    assert_rows(
        fill_missing_days(df, "shop", "day", "sold", day(1), day(5)),
        [
            ("a", day(day_of_month), 5 if day_of_month == 2 else 0)
            for day_of_month in range(1, 6)
        ],
    )


def test_total_above_handles_multiple_buckets_ties_and_negative_values(frame):
    values = [-(10**15), -3, 0, 0, 1, 1000, 1001, 1001, 1002, 10**15]
    totals_df = with_total_above(
        frame("n bigint", *([n] for n in values)), "n", F.lit(1), "above"
    )
    assert_rows(totals_df, [(n, sum(other > n for other in values)) for n in values])


def test_as_of_join_matches_effective_version(frame):
    versions_df = frame(
        "key int, effective_from date, price int", (1, day(5), 10), (1, day(9), 20)
    )
    df = frame("key int, day date", (1, day(1)), (1, day(8)), (1, day(9)), (2, day(9)))
    assert_rows(
        join_as_of(df, versions_df, "key", F.col("day")),
        [(1, day(1), 10), (1, day(8), 10), (1, day(9), 20), (2, day(9), None)],
    )
