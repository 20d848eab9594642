"""Per-delivery diagnostics: column changes, early-arriving facts and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.arithmetic import PERCENT_TYPE, zero_if_null, percent
from martwright.models.marts import revenue
from martwright.operators.joins import lookup_join, union_all
from martwright.operators.merge import latest_per_key, semi_join
from martwright.sources.feeds import Feed
from martwright.sources.scratch import materialize


def changed_columns(
    target_df: DataFrame, deliveries_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Count the updated keys whose value changed, per delivery and column."""
    matched_df = semi_join(target_df, deliveries_df.select(key).distinct(), key)
    df = union_all([matched_df, deliveries_df]).select(
        key, "load_ts", "record_id", *columns
    )
    previous_values = F.lag(F.struct(*columns)).over(
        Window.partitionBy(key).orderBy("load_ts")
    )
    changes = (
        F.count_if(~F.equal_null(name, f"earlier.{name}")).alias(name)
        for name in columns
    )
    return (
        latest_per_key(df, [key, "load_ts"], "record_id")
        .withColumn("earlier", previous_values)
        .filter(F.isnotnull("earlier"))
        .groupBy("load_ts")
        .agg(F.count("*").alias("keys_updated"), *changes)
        .unpivot(
            ["load_ts", "keys_updated"], list(columns), "column_name", "values_changed"
        )
    )


def find_early_arriving_sales(
    sales_df: DataFrame, dim_df: DataFrame, dim_feed: Feed
) -> DataFrame:
    """Summarize sales loaded before their dimension row, with the longest delay, per delivery.

    Until the dimension row arrives, marts show these sales without a customer or category. IDs are
    compared after trimming, so a join miss caused by padding does not count as an early arrival.
    """
    first_seen_df = dim_df.groupBy(dim_feed.id_field).agg(
        F.min("load_ts").alias("known_since")
    )
    keyed_sales_df = sales_df.filter(F.isnotnull(dim_feed.id_field))
    return (
        lookup_join(keyed_sales_df, first_seen_df, dim_feed.id_field)
        .filter("known_since IS NULL OR known_since > load_ts")
        .groupBy("load_ts")
        .agg(
            F.count("*").alias("early_rows"),
            revenue(sales_df).alias("early_revenue"),
            F.count_if(F.isnull("known_since")).alias("still_waiting_rows"),
            F.max(F.datediff("known_since", "load_ts")).alias("longest_wait_days"),
        )
    )


def distribution_shift(
    baseline_df: DataFrame, deliveries_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure each delivery's distribution drift from ``baseline_df``, per column.

    ``shifted_pct`` is the total variation distance: the percentage of a delivery's rows that would
    have to change value for the two distributions to match. Null is treated as a distinct value.
    """
    # Baseline rows get a null load_ts. Values are JSON-encoded to make the join null-safe.
    json_columns = [F.to_json(F.array(name)).alias(name) for name in columns]
    counts_df = materialize(
        union_all(
            [
                deliveries_df.select("load_ts", *json_columns),
                baseline_df.select(*json_columns),
            ]
        )
        .unpivot("load_ts", list(columns), "column_name", "value")
        .groupBy("load_ts", "column_name", "value")
        .agg(F.count("*").cast("decimal(18,0)").alias("rows"))
    )
    totals_df = counts_df.groupBy("load_ts", "column_name").agg(
        F.sum("rows").alias("size")
    )
    delivery_counts_df = lookup_join(
        counts_df.filter("load_ts IS NOT NULL"), totals_df, ["load_ts", "column_name"]
    )
    baseline_counts_df = counts_df.filter("load_ts IS NULL").selectExpr(
        "column_name", "value", "rows AS usual_rows"
    )
    baseline_totals_df = totals_df.filter("load_ts IS NULL").selectExpr(
        "column_name", "size AS usual_size"
    )
    comparison_df = lookup_join(
        delivery_counts_df, baseline_counts_df, ["column_name", "value"]
    )
    excess = F.col("rows") * F.col("usual_size") - zero_if_null("usual_rows") * F.col(
        "size"
    )
    denominator = F.max(F.col("size") * F.col("usual_size"))
    return (
        lookup_join(comparison_df, baseline_totals_df, "column_name")
        .groupBy("load_ts", "column_name")
        .agg(
            F.count_if(F.isnull("usual_rows")).alias("new_values"),
            percent(
                F.sum(F.greatest(excess, F.lit(0))), denominator, PERCENT_TYPE
            ).alias("shifted_pct"),
        )
    )
