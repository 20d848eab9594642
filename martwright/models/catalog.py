"""Model definitions, with their inputs and storage layouts, and a catalog to look them up."""

from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.arithmetic import zero_if_null
from martwright.models import enriched, marts, silver
from martwright.models.bronze import bronze, bronze_sql
from martwright.operators.weights import weighted_count
from martwright.session import parallel_map
from martwright.settings import Settings
from martwright.sources.feeds import CATEGORIES, CUSTOMERS, FEEDS, PRODUCTS, SALES, Feed
from martwright.sources.folders import Folder
from martwright.sources.literal import literal_frame
from martwright.sources.names import quoted
from martwright.sources.scratch import materialized
from martwright.sources.tables import UNORDERED, Layout, Table
from martwright.sources.warehouse import Warehouse

ENRICHED = "sales_enriched"
# Not a model: the weighted form of the enriched sales, read by the aggregate marts.
WEIGHTED = "weighted_sales"
# Not a model: a single row with the ``row_count`` and ``revenue`` of the enriched sales.
ENRICHED_TOTALS = "enriched_totals"

_SILVER_TABLES = tuple(feed.silver for feed in FEEDS)
_FEED_BY_BRONZE_NAME = {feed.bronze: feed for feed in FEEDS}


@dataclass(frozen=True)
class Model:
    """The definition of a named table or view.

    Attributes:
        name: The name used in SQL and in the warehouse.
        layer: ``bronze``, ``silver`` or ``gold``.
        compute: Builds the model. Called with the input DataFrames followed by the settings.
        inputs: The names of the upstream relations.
        layout: The storage layout, or ``None`` for a view.
    """

    name: str
    layer: str
    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    layout: Layout | None = None

    @property
    def depends_on(self) -> tuple[str, ...]:
        """The upstream raw tables and models that this model depends on."""
        return tuple(ENRICHED if name == WEIGHTED else name for name in self.inputs)


def _table(
    layer: str, compute: Callable[..., DataFrame], layout: Layout, *inputs: str
) -> Model:
    return Model(compute.__name__, layer, compute, inputs, layout)


def _enrich(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    _: Settings,
) -> DataFrame:
    return enriched.sales_enriched(sales, customers, products, categories)


SALES_LAYOUT = Layout(
    ("order_date", "customer_id"),
    partition_by="order_month",
    formulas=silver.sales_formulas,
)
_MONTH_CATEGORY_LAYOUT = Layout(("order_month", "category_name"))
_DAILY_LAYOUT = Layout(("order_date",))

BRONZE = tuple(
    Model(feed.bronze, "bronze", partial(bronze, feed), (feed.raw,)) for feed in FEEDS
)
SILVER = (
    _table("silver", silver.silver_sales, SALES_LAYOUT, SALES.bronze),
    _table("silver", silver.silver_customers, Layout(("status",)), CUSTOMERS.bronze),
    _table("silver", silver.silver_products, UNORDERED, PRODUCTS.bronze),
    _table(
        "silver",
        silver.silver_product_category,
        Layout(("category_name",)),
        CATEGORIES.bronze,
    ),
)
STAR = (Model(ENRICHED, "silver", _enrich, _SILVER_TABLES),)
GOLD = (
    _table("gold", marts.revenue_by_category_monthly, _MONTH_CATEGORY_LAYOUT, WEIGHTED),
    _table("gold", marts.revenue_payment_mix, _MONTH_CATEGORY_LAYOUT, WEIGHTED),
    _table(
        "gold",
        marts.customer_segments,
        Layout(("customer_tier",)),
        WEIGHTED,
        CUSTOMERS.silver,
    ),
    _table("gold", marts.payment_analysis, UNORDERED, WEIGHTED),
    _table("gold", marts.flagged_orders, _DAILY_LAYOUT, ENRICHED),
    _table(
        "gold",
        marts.seasonal_patterns,
        Layout(("category_name", "order_year")),
        WEIGHTED,
    ),
    _table("gold", marts.daily_revenue, _DAILY_LAYOUT, WEIGHTED),
)

# Marts that need only each sale's category count, not the category names.
_CROSS_CATEGORY_MARTS = ("customer_segments", "payment_analysis", "daily_revenue")

# The display sort order of each mart. Nulls sort as the largest value.
_DISPLAY_SORT_ORDERS = {
    "revenue_by_category_monthly": "order_month NULLS LAST, total_revenue DESC NULLS FIRST",
    "revenue_payment_mix": "order_month, category_name, pct_revenue_by_payment DESC NULLS FIRST",
    "customer_segments": "customer_tier, total_purchase_amount DESC",
    "payment_analysis": "total_revenue DESC NULLS FIRST",
    "flagged_orders": "order_date NULLS LAST",
    "seasonal_patterns": "category_name, order_month",
    "daily_revenue": "order_date",
}

# Stages in build order. Models within a stage do not depend on each other.
STAGES = (BRONZE, SILVER, STAR, GOLD)
MODELS = {model.name: model for stage in STAGES for model in stage}


class Catalog:
    """Resolves source tables and models by name for a single run: ``catalog["silver_sales"]``.

    A model is read from the warehouse if it is stored there, and is otherwise computed from
    its inputs. Any other name is a source table: ``<data_dir>/<name>.parquet`` or, if
    ``data_dir`` is not set, a table in the warehouse's raw layer.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        warehouse: Warehouse | None = None,
        settings: Settings | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.warehouse = warehouse
        self.settings = settings or Settings()
        self._relations: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}
        self._is_sharing = False

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self._relations:
                self._relations[name] = self._resolve(name)
            return self._relations[name]

    def several(self, *names: str) -> list[DataFrame]:
        """Resolve multiple relations concurrently to parallelize file listing."""
        return parallel_map(self.spark, self.__getitem__, names)

    def report(self, name: str) -> DataFrame:
        """Return a model for display. Marts are sorted, as stored tables have no total order."""
        sort_order = _DISPLAY_SORT_ORDERS.get(name)
        if sort_order is None:
            return self[name]
        return self.spark.sql(
            f"SELECT * FROM {{mart}} ORDER BY {sort_order}", mart=self[name]
        )

    def table(self, name: str) -> Table:
        """Return the warehouse table for a model, or for a raw table loaded from files."""
        if self.warehouse is None:
            raise ValueError(
                f"{name} cannot be stored or found: the catalog has no warehouse"
            )
        model = MODELS.get(name)
        if model is None:
            return self.warehouse.table("raw", name)
        if model.layout is None:
            raise ValueError(f"{name} is a view and is never stored")
        return self.warehouse.table(model.layer, name, model.layout)

    def compute(self, name: str) -> DataFrame:
        """Compute a model from its current inputs, ignoring any stored version of it."""
        model = MODELS[name]
        inputs = parallel_map(self.spark, partial(self._input, model), model.inputs)
        return model.compute(*inputs, self.settings)

    def cleaner(self, feed: Feed) -> Callable[[DataFrame], DataFrame]:
        """Return a function that applies the feed's silver transformation to a DataFrame."""
        return lambda df: MODELS[feed.silver].compute(df, self.settings)

    def refresh(self, built_models: Collection[str]) -> None:
        """Invalidate cached built models and their dependents, then publish the built models."""
        stale = set(built_models)
        for model in MODELS.values():
            if stale.intersection(model.depends_on):
                stale.add(model.name)
        if ENRICHED in stale:
            stale |= {WEIGHTED, ENRICHED_TOTALS}
        for name in stale:
            self._relations.pop(name, None)
        self.publish(built_models)

    def publish(self, models: Iterable[str]) -> None:
        """Expose the current rows of these models to other sessions as ``<layer>.<name>``.

        Tables that have not been written, and views over such tables, are skipped.
        """
        if self.warehouse is None or not self.warehouse.publishes:
            return
        registry = self.warehouse.names
        selected = set(models)
        is_star_stored = all(self.table(name).exists() for name in _SILVER_TABLES)
        # Republish the enriched view along with silver sales to pick up any schema change.
        publish_enriched = is_star_stored and not selected.isdisjoint(
            [ENRICHED, SALES.silver]
        )
        with self._locks.setdefault("publishing", Lock()):
            for name in selected.union(_SILVER_TABLES if publish_enriched else ()):
                if feed := _FEED_BY_BRONZE_NAME.get(name):
                    query = bronze_sql(feed, self._raw_in_sql(feed), self.settings)
                    registry.publish_query(MODELS[name].layer, name, query)
                elif MODELS[name].layout and self.table(name).exists():
                    registry.publish_table(MODELS[name].layer, name, self.table(name))
            if publish_enriched:
                tables = (f"{MODELS[name].layer}.{name}" for name in _SILVER_TABLES)
                query = enriched.sales_enriched_sql(*tables, self[SALES.silver].columns)
                registry.publish_query(MODELS[ENRICHED].layer, ENRICHED, query)

    @contextmanager
    def sharing_weighted_sales(self) -> Iterator[None]:
        """Materialize the join of sales and dimensions once for all marts built in this context."""
        tables = self.several(*_SILVER_TABLES)
        weighted = enriched.weighted_sales(
            *tables, blank_lone_keys=True, short_keys=True
        )
        with materialized(weighted.drop("product_id")) as shared:
            self._relations[WEIGHTED], self._is_sharing = shared, True
            try:
                yield
                totals = _totals(shared)
                cached_totals = literal_frame(
                    self.spark, totals.collect(), totals.schema.toDDL()
                )
                self._relations[ENRICHED_TOTALS] = cached_totals
            finally:
                self._relations.pop(WEIGHTED, None)
                self._is_sharing = False

    def _input(self, model: Model, name: str) -> DataFrame:
        """Resolve a model input. Unless shared, weighted sales include only what the mart needs."""
        if name != WEIGHTED or self._is_sharing:
            return self[name]
        tables = self.several(*_SILVER_TABLES)
        by_category = model.name not in _CROSS_CATEGORY_MARTS
        return enriched.weighted_sales(
            *tables, by_category=by_category, short_keys=True
        )

    def _resolve(self, name: str) -> DataFrame:
        if name == WEIGHTED:
            return enriched.weighted_sales(*self.several(*_SILVER_TABLES))
        if name == ENRICHED_TOTALS:
            return _totals(self[WEIGHTED])
        if name in MODELS:
            is_stored = (
                self.warehouse and MODELS[name].layout and self.table(name).exists()
            )
            return self.table(name).read() if is_stored else self.compute(name)
        if self.data_dir:
            return self.spark.read.parquet(self._source(name).path)
        return self.table(name).read()

    def _raw_in_sql(self, feed: Feed) -> str:
        if self.data_dir:
            return f"parquet.{quoted(self._source(feed.raw).uri())}"
        self.warehouse.names.publish_table("raw", feed.raw, self.table(feed.raw))
        return f"raw.{feed.raw}"

    def _source(self, name: str) -> Folder:
        source = Folder(self.spark, str(self.data_dir)) / f"{name}.parquet"
        if not source.exists():
            raise FileNotFoundError(f"there is no source table at {source.path}")
        return source


def _totals(sales: DataFrame) -> DataFrame:
    row_count = zero_if_null(weighted_count(sales))
    return sales.agg(
        row_count.alias("row_count"), marts.revenue(sales).alias("revenue")
    )
