"""Hash-based surrogate keys and record fingerprints."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.columns import Names, as_names

# Field delimiter and null placeholder for surrogate keys.
# Changing either invalidates every stored key.
KEY_DELIMITER = "||"
NULL_PLACEHOLDER = "NULL"
# Prefixes that mark whether a compact key holds the natural id or the full surrogate key.
_AS_ID, _AS_KEY = "=", "#"


def surrogate_key(columns: Names, delimiter: str = KEY_DELIMITER) -> Column:
    """Return a non-null hex MD5 of the columns cast to strings, without trimming or escaping."""
    names = as_names(columns)
    if not names:
        raise ValueError("a surrogate key needs at least one column")
    fields = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_PLACEHOLDER))
        for name in names
    ]
    return F.md5(F.concat_ws(delimiter, *fields) if len(fields) > 1 else fields[0])


def compact_key(key_column: str, id_column: str) -> Column:
    """Encode a single-column surrogate key compactly to reduce shuffle size.

    Uses the id if it hashes to the key, and the key itself otherwise (e.g. for a padded id).
    Cleaned rows with equal keys have equal ids, so compact keys match exactly when the keys do.
    """
    return F.expr(compact_key_sql(key_column, id_column))


def compact_key_sql(key_column: str, id_column: str) -> str:
    """Return the :func:`compact_key` expression as SQL, for use in views."""
    id_sql = f"coalesce(string({id_column}), '{NULL_PLACEHOLDER}')"
    return f"if({key_column} = md5({id_sql}), '{_AS_ID}' || {id_sql}, '{_AS_KEY}' || {key_column})"


def expand_key(compact_column: str) -> Column:
    """Decode a :func:`compact_key` back to its surrogate key."""
    payload = F.substr(compact_column, F.lit(2))
    return F.when(F.col(compact_column).startswith(_AS_ID), F.md5(payload)).otherwise(
        payload
    )


def key_bytes(key_column: str) -> Column:
    """Encode a string key as binary without collisions, halving the size of a hex MD5."""
    padded_bytes = F.concat(F.lit(bytes(17)), F.col(key_column).cast("binary"))
    # Padding makes non-MD5 keys longer than 16 bytes, so they cannot collide with a digest.
    return F.when(
        F.col(key_column).rlike(r"\A[0-9a-f]{32}\z"), F.unhex(key_column)
    ).otherwise(padded_bytes)


def fingerprint(text_columns: Names) -> Column:
    """Return a SHA-256 row hash that, unlike a surrogate key, distinguishes null from any string."""
    return F.unhex(F.sha2(F.to_json(F.array(*as_names(text_columns))), 256))
