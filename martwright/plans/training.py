"""Train ML models on silver tables, save them with their metrics, and run batch inference."""

from pyspark.sql import DataFrame

from martwright.learning import cancellation, categories, segments
from martwright.models.catalog import Catalog
from martwright.sources.feeds import CATEGORIES, CUSTOMERS, PRODUCTS, SALES
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Warehouse

LAYER = "learned"


def train_segments(catalog: Catalog) -> DataFrame:
    """Train and save the segmentation model, and return each customer's segment assignment."""
    as_of_date = catalog.settings.as_of.date()
    features_df = materialize(
        segments.build_rfm_features(catalog[SALES.silver], as_of_date)
    )
    catalog.warehouse.table(LAYER, "segment_centres").replace(
        segments.fit_segments(features_df)
    )
    return with_stored_segments(features_df, catalog.warehouse)


def with_stored_segments(features_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Assign customers to segments using their features and the latest saved centroids."""
    return segments.assign_segments(
        features_df, warehouse.table(LAYER, "segment_centres").read()
    )


def train_cancellation(catalog: Catalog) -> DataFrame:
    """Train the cancellation model, save it with its holdout AUC, and score every customer."""
    customers_df, sales_df = catalog.several(CUSTOMERS.silver, SALES.silver)
    as_of_date = catalog.settings.as_of.date()
    features_df = materialize(
        cancellation.build_cancellation_features(customers_df, sales_df, as_of_date)
    )
    model = cancellation.fit_cancellation(features_df)
    scores_df = cancellation.score_cancellation(features_df, model)
    metrics_df = cancellation.evaluate_holdout_auc(scores_df)
    catalog.warehouse.table(LAYER, "cancellation_weights").replace(model)
    catalog.warehouse.table(LAYER, "cancellation_quality").replace(metrics_df)
    return scores_df


def with_stored_scores(features_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Score customer features with the latest saved cancellation model."""
    model = warehouse.table(LAYER, "cancellation_weights").read()
    return cancellation.score_cancellation(features_df, model)


def train_categories(catalog: Catalog) -> DataFrame:
    """Train the category model, save it with its holdout accuracy, and classify every product."""
    silver_dfs = catalog.several(PRODUCTS.silver, CATEGORIES.silver)
    products_df = materialize(categories.label_products(*silver_dfs))
    catalog.warehouse.table(LAYER, "category_words").replace(
        categories.fit_categories(products_df)
    )
    predictions_df = materialize(with_stored_categories(products_df, catalog.warehouse))
    metrics_df = categories.evaluate_holdout_accuracy(predictions_df)
    catalog.warehouse.table(LAYER, "category_quality").replace(metrics_df)
    return predictions_df


def with_stored_categories(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Predict a category for each ``product_name`` with the latest saved model."""
    return categories.predict_categories(
        df, warehouse.table(LAYER, "category_words").read()
    )
