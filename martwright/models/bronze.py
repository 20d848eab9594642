"""Bronze layer: the raw tables as ingested, with a load timestamp."""

from pyspark.sql import DataFrame

from martwright.functions.dates import utc_timestamp_sql
from martwright.operators.transforms import with_load_ts
from martwright.settings import Settings
from martwright.sources.feeds import Feed


def bronze(feed: Feed, raw: DataFrame, settings: Settings) -> DataFrame:
    """Select the feed's declared columns and add ``load_ts``. Raise if any column is missing."""
    missing = [name for name in feed.fields if name not in raw.columns]
    if missing:
        raise ValueError(f"{feed.raw} lacks the declared columns {', '.join(missing)}")
    return with_load_ts(
        raw.select(*feed.fields), settings.raw_loaded_at or settings.as_of
    )


def bronze_sql(feed: Feed, raw: str, settings: Settings) -> str:
    """Return the SQL for a view equivalent to :func:`bronze` over the relation ``raw``."""
    load_ts = utc_timestamp_sql(settings.raw_loaded_at or settings.as_of)
    return f"SELECT {', '.join(feed.fields)}, {load_ts} AS load_ts FROM {raw}"
