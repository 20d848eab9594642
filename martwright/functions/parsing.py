"""Parse strings as dates, timestamps and numbers, returning null for malformed input.

Spark's casts are too permissive for source data (``2024`` and ``2024-01-15 junk`` both become
dates), so a regex validates the format and the cast only does the conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
)

from martwright.functions.columns import ColumnOrName, as_column

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_TIMESTAMP_PATTERN = rf"^ *+{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})? *+\z"

_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?+\d*+|\.\d++)"
# The cost of the cast grows with the exponent, so a huge one would stall the task. Accept an n-digit
# exponent only if the string is long enough for the smallest one, 10^(n-1), to leave a digit within
# 40 places of the decimal point. Anything else overflows or rounds to zero in every type.
_BOUNDED_SCIENTIFIC_PATTERN = "|".join(
    rf"(?=.{{{max(10 ** (n - 1) - 40, 0)}}}){_MANTISSA_PATTERN}[eE][+-]?0*\d{{1,{n}}}"
    for n in range(2, 10)
)
_NUMBER_PATTERN = rf"^ *+(?:{_MANTISSA_PATTERN}|{_BOUNDED_SCIENTIFIC_PATTERN}) *+\z"
_ZERO_MANTISSA_PATTERN = r" *+[+-]?(?:0++\.?+0*+|\.0++)[eE][+-]?"
_ZERO_PATTERN = rf"^(?:{_ZERO_MANTISSA_PATTERN}|(?!{_NUMBER_PATTERN}) *+{_MANTISSA_PATTERN}[eE]-)\d++ *+\z"


def parse(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse ``text`` as a date, ``TIMESTAMP_NTZ``, decimal or integer.

    Leading and trailing spaces are ignored. Dates and timestamps are ISO dates with an optional
    time. Numbers may have a sign, decimal point and exponent, and are rounded half away from zero
    to the target type. Invalid dates and numeric overflow return null.
    """
    text = as_column(text)
    if isinstance(data_type, DateType | TimestampNTZType):
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        number = text.try_cast(data_type)
    elif isinstance(data_type, IntegralType):
        number = text.try_cast(DecimalType(19, 0)).try_cast(data_type)
    else:
        raise ValueError(f"text cannot be read as {data_type.simpleString()}")
    zero = F.lit(0).cast(data_type)
    return F.coalesce(
        F.when(text.rlike(_NUMBER_PATTERN), number),
        F.when(text.rlike(_ZERO_PATTERN), zero),
    )
