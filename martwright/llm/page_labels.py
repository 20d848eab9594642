"""Heuristic quality labels for unlabelled web pages, derived from their visible text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_VISIBLE_HTML_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)"
)
# A word with an optional leading capital and trailing punctuation that is not immediately repeated.
_PROSE_WORD_PATTERN = (
    r"(?<!\S)(\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+[.,;:?!]?)(?!\S)(?!\s++\1(?!\S))"
)


def is_low_quality_page(html: Column, min_prose_ratio: float = 0.7) -> Column:
    """Flag pages with a low ratio of prose words. Return null if a page has no visible words."""

    def has_low_prose_ratio(text: Column) -> Column:
        prose_count, word_count = (
            F.regexp_count(text, F.lit(pattern))
            for pattern in (_PROSE_WORD_PATTERN, r"\S+")
        )
        return F.try_divide(prose_count, word_count) < min_prose_ratio

    # Bind the text to a lambda variable so the markup is stripped once rather than once per count.
    return F.transform(
        F.array(F.regexp_replace(html, _NON_VISIBLE_HTML_PATTERN, " ")),
        has_low_prose_ratio,
    )[0]
