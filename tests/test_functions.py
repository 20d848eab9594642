from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction
from hashlib import md5

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, TimestampNTZType

from martwright.functions.arithmetic import (
    MONEY_TYPE,
    TOTAL_TYPE,
    UNIT_PRICE_TYPE,
    percent,
    safe_divide,
    fast_safe_divide,
)
from martwright.functions.dates import (
    parse_date_range,
    count_hour_boundaries,
    period_start,
    utc_timestamp,
)
from martwright.functions.keys import fingerprint, surrogate_key
from martwright.functions.parsing import parse
from tests.support import assert_rows, configured

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)

# Synthetic input strings, many of them malformed, and their expected parsed values.
PARSE_CASES = {
    MONEY_TYPE: {
        " 12 ": Decimal("12.00"),
        "+.5e+1": Decimal("5.00"),
        "3.": Decimal("3.00"),
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0.004999999999999999999999999999999999999999": Decimal("0.00"),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        "1E-2147483647": Decimal("0.00"),
        f"1{'0' * 10_000}e-10000": Decimal("1.00"),
        f"0.{'0' * 9_999}1e10000": Decimal("1.00"),
        f"1{'0' * 20_000}e-10000": None,
        "5e-100": Decimal("0.00"),
        "0E100": Decimal("0.00"),
        "0E99999": Decimal("0.00"),
    }
    | dict.fromkeys(
        ["9999999999999999.995", "1E99999", "9,99", "\t5", "5\n", "٥", "NaN", ".", ""]
    ),
    LongType(): {
        "3.0": 3,
        "2.5": 3,
        "-2.5": -3,
        "1e2": 100,
        "9223372036854775807": 2**63 - 1,
    }
    | dict.fromkeys(["9223372036854775808", "two", None]),
    DateType(): {
        " 2024-02-29 ": date(2024, 2, 29),
        "2024-02-29T23:59:59.999999": date(2024, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
    }
    | dict.fromkeys(
        ["2023-02-29", "0000-01-01", "2024", "2024-1-5", "2024-01-15 25:00:00"]
    ),
    TimestampNTZType(): {
        "2024-03-10": datetime(2024, 3, 10),
        "2024-03-10 02:30:00.25": datetime(2024, 3, 10, 2, 30, 0, 250000),
    }
    | dict.fromkeys(
        ["2024-03-10 02:30", "2024-03-10 02:30:00Z", "2024-03-10 02:30:00.1234567"]
    ),
}


def rounded(quotient, places):
    unscaled = int(abs(quotient) * 10**places + Fraction(1, 2))
    return Decimal(f"{-unscaled if quotient < 0 else unscaled}e-{places}")


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "data_type", PARSE_CASES, ids=lambda data_type: data_type.simpleString()
)
def test_parse_is_strict_and_returns_null_for_invalid_input(
    spark, frame, data_type, ansi
):
    raw_df = frame("text string", *zip(PARSE_CASES[data_type], strict=True))
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows(
            raw_df.select("text", parse("text", data_type)),
            PARSE_CASES[data_type].items(),
        )


def test_parse_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="boolean"):
        parse("text", BooleanType())


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(
            st.integers(1 - 10**18, 10**18 - 1),
            st.integers(-(2**63), 2**63 - 1) | st.sampled_from([0, 32, -64, 20000]),
        ),
        min_size=60,
        max_size=60,
    )
)
def test_safe_divide_matches_exact_fraction_rounded_once(frame, pairs):
    rows = [(Decimal(cents).scaleb(-2), units) for cents, units in pairs]
    quotients_df = frame("amount decimal(18,2), units bigint", *rows).select(
        safe_divide("amount", "units", UNIT_PRICE_TYPE),
        fast_safe_divide("amount", "units", UNIT_PRICE_TYPE),
    )
    expected = [
        rounded(Fraction(amount) / units, 6) if units else None
        for amount, units in rows
    ]
    assert_rows(quotients_df, zip(expected, expected, strict=True))


def test_percent_avoids_double_rounding_just_below_midpoint(frame):
    amounts = (Decimal("100499.96"), Decimal(10**7))
    totals_df = frame("part decimal(38,2), whole decimal(38,2)", amounts)
    assert_rows(
        totals_df.select(percent("part", "whole", TOTAL_TYPE)), [[Decimal("1.00")]]
    )


def test_surrogate_key_hashes_untrimmed_text_and_null_placeholder(frame):
    df = frame("id string, day date", (" Ä", date(2024, 1, 5)), (None, None))
    keys_df = df.select(surrogate_key("id"), surrogate_key(["id", "day"], "~"))
    hash_inputs = [(" Ä", " Ä~2024-01-05"), ("NULL", "NULL~NULL")]
    assert_rows(
        keys_df,
        [[md5(text.encode()).hexdigest() for text in row] for row in hash_inputs],
    )


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_positions(frame):
    ambiguous_rows = [(None, "x"), ("x", None), ("null", "x"), ("", "x"), ("x", "")]
    df = frame("a string, b string", *ambiguous_rows)
    assert df.select(fingerprint(["a", "b"])).distinct().count() == 5


def test_timestamps_are_independent_of_session_time_zone(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 59)
    tz_aware_ts = datetime(2025, 3, 9, 5, 1, tzinfo=timezone(timedelta(hours=2)))
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        start = utc_timestamp(dst_gap_ts)
        end = utc_timestamp(tz_aware_ts)
        row = (
            spark.range(1)
            .select(start, count_hour_boundaries(start, end), utc_timestamp())
            .first()
        )
    assert row[:2] == (dst_gap_ts, 1)
    assert abs(row[2].replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


def test_period_start_truncates_to_first_day(spark):
    starts = {
        "day": (5, 15),
        "week": (5, 13),
        "month": (5, 1),
        "quarter": (4, 1),
        "year": (1, 1),
    }
    periods_df = spark.range(1).select(
        *(period_start(F.lit("2024-05-15"), period) for period in starts)
    )
    assert_rows(periods_df, [[date(2024, *start) for start in starts.values()]])
    with pytest.raises(ValueError, match="fortnight"):
        period_start("day", "fortnight")


def test_parse_date_range_rejects_start_after_end():
    assert parse_date_range("2024-06-01", date(2024, 6, 1)) == (date(2024, 6, 1),) * 2
    with pytest.raises(ValueError, match="after its end"):
        parse_date_range("2024-06-02", "2024-06-01")
