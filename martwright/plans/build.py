"""Build models layer by layer."""

import logging
from collections.abc import Collection, Iterable, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.arithmetic import TOTAL_TYPE
from martwright.models.catalog import (
    ENRICHED,
    ENRICHED_TOTALS,
    MODELS,
    STAGES,
    WEIGHTED,
    Catalog,
    Model,
)
from martwright.models.silver import layout_column_expressions, cast_fields
from martwright.operators.incremental import has_merged_deliveries, incremental_load
from martwright.operators.joins import union_all
from martwright.session import parallel_map
from martwright.sources.feeds import FEED_BY_SILVER_TABLE, Feed
from martwright.sources.literal import literal_frame
from martwright.sources.names import published_kind
from martwright.sources.tables import Table, publish_view

_log = logging.getLogger(__name__)

_TOTALS_COLUMNS = ("model", "layer", "row_count", "revenue")
# Revenue column names used across the models.
_REVENUE_COLUMNS = (
    "order_amount",
    "total_revenue",
    "revenue_by_method",
    "total_purchase_amount",
    "monthly_revenue",
)


def select_models(names: Iterable[str], with_upstream: bool = False) -> list[str]:
    """Resolve model or layer names to a list of model names in build order."""
    selected: set[str] = set()
    for name in names:
        matches = {
            model.name for model in MODELS.values() if name in (model.name, model.layer)
        }
        if not matches:
            raise ValueError(f"{name} is neither a model nor a layer")
        selected |= matches
    if with_upstream:
        for model in reversed(MODELS.values()):
            if model.name in selected:
                selected.update(model.depends_on)
    return [name for name in MODELS if name in selected]


def build_models(
    catalog: Catalog, names: Collection[str] = tuple(MODELS), full_refresh: bool = False
) -> None:
    """Publish the selected views and write the selected tables, leaving other models unchanged.

    Marts are overwritten. Raw rows are merged into existing silver tables unless
    ``full_refresh`` is set, which overwrites those too. An interrupted build is safe to rerun.

    A merge keeps the latest raw row per key and logs the number of duplicates dropped. Merging
    into a silver table that already contains deliveries requires the ``raw_loaded_at`` setting.
    """
    selected = select_models(names)
    if not full_refresh and catalog.settings.raw_loaded_at is None:
        for name in FEED_BY_SILVER_TABLE.keys() & selected:
            if has_merged_deliveries(catalog.table(name)):
                raise ValueError(
                    f"{name} holds deliveries, so a merge into it needs raw_loaded_at"
                )
    for stage in STAGES:
        _build_stage(
            catalog, [model for model in stage if model.name in selected], full_refresh
        )


def write_cleaned(catalog: Catalog, feed: Feed, df: DataFrame, table: Table) -> None:
    """Clean a feed's rows and overwrite ``table`` with the result."""
    clean = catalog.cleaner(feed)
    keys = table.layout.keys
    exprs = layout_column_expressions(feed)
    if not keys or not exprs.keys() >= set(keys):
        table.replace(clean(df))
        return
    # Keys and derived columns triple the size of a sales row, and numbers are larger as strings.
    # To minimize shuffle size, shuffle and sort after casting but before the remaining cleaning.
    partitioned_df = table.layout.group(
        cast_fields(feed, df), [exprs[name] for name in keys]
    )
    sort_columns = {f"_place_{name}": exprs[name] for name in keys}
    cleaned_df = clean(
        partitioned_df.withColumns(sort_columns).sortWithinPartitions(*sort_columns)
    )
    # Reuse the sort columns as the layout columns so that the writer skips a redundant sort.
    sorted_df = cleaned_df.withColumns(
        dict(zip(keys, map(F.col, sort_columns), strict=True))
    )
    table.replace(sorted_df.drop(*sort_columns), is_sorted=True)


def write_initial_load(catalog: Catalog, feed: Feed) -> None:
    """Create a feed's silver table from its raw table if it does not already exist."""
    table = catalog.table(feed.silver)
    if not table.exists():
        write_cleaned(catalog, feed, catalog[feed.bronze], table)


def control_totals(catalog: Catalog) -> DataFrame:
    """Return each model's row count and revenue for reconciliation across layers and runs."""

    def get_model_totals(model: Model) -> DataFrame:
        is_enriched = model.name == ENRICHED
        totals_df = (
            catalog[ENRICHED_TOTALS]
            if is_enriched
            else _totals(model, catalog[model.name])
        )
        return totals_df.select(F.lit(model.name), F.lit(model.layer), "*").toDF(
            *_TOTALS_COLUMNS
        )

    return union_all(parallel_map(catalog.spark, get_model_totals, MODELS.values()))


def published_totals(spark: SparkSession) -> DataFrame:
    """Compute control totals by querying each published model by name from a new session."""
    session = spark.newSession()

    def get_model_totals(model: Model) -> tuple:
        is_view = published_kind(session, model.layer, model.name) == "view"
        df = session.sql(f"SELECT * FROM {model.layer}.{model.name}")
        return model.name, model.layer, is_view, *_totals(model, df).first()

    schema = "model string, layer string, is_view boolean, row_count bigint, revenue decimal(28,2)"
    return literal_frame(
        spark, parallel_map(session, get_model_totals, MODELS.values()), schema
    )


def _build_stage(catalog: Catalog, models: Sequence[Model], full_refresh: bool) -> None:
    share_weighted_sales = sum(WEIGHTED in model.inputs for model in models) > 1
    with catalog.sharing_weighted_sales() if share_weighted_sales else nullcontext():
        parallel_map(catalog.spark, partial(_build, catalog, full_refresh), models)
    catalog.refresh([model.name for model in models])


def _build(catalog: Catalog, full_refresh: bool, model: Model) -> None:
    if model.layout is None:
        publish_view(catalog[model.name], model.name)
        return
    table = catalog.table(model.name)
    feed = FEED_BY_SILVER_TABLE.get(model.name)
    if feed is None:
        table.replace(catalog.compute(model.name))
    elif full_refresh or not table.exists():
        write_cleaned(catalog, feed, catalog[feed.bronze], table)
    else:
        df = catalog[feed.bronze]
        clean = catalog.cleaner(feed)
        num_dropped = incremental_load(
            df, table, clean, feed.key, version_order=feed.version_order
        )
        if num_dropped:
            _log.warning(
                "%s: left out %d older rows of repeated keys", model.name, num_dropped
            )


def _totals(model: Model, df: DataFrame) -> DataFrame:
    revenue_cols = [name for name in _REVENUE_COLUMNS if name in df.columns]
    revenue = (
        F.sum(revenue_cols[0])
        if revenue_cols and model.layer != "bronze"
        else F.lit(None)
    )
    return df.agg(
        F.count("*").alias("row_count"), revenue.cast(TOTAL_TYPE).alias("revenue")
    )
