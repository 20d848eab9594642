"""Classify URLs with allow/block rules and path template trees, using only built-in functions.

One tree is built per host, one path level at a time:

1. Numbers in a segment are normalized to ``<n>``, and long hexadecimal ids to ``<id>``.
2. A segment with too few pages is treated as variable and replaced with the wildcard ``*``.
3. A branch whose bad-page rate does not differ significantly from its siblings' also becomes ``*``.
   Branches that do differ keep their name, or are merged if their rates are similar. The next
   level is built under the merged branch, which pools the subtrees.

A template is blocked if its smoothed bad-page rate reaches a threshold. The rate is smoothed
towards the host's rate, which is in turn smoothed towards the global rate. All steps operate on
aggregated counts, so host skew adds no extra cost.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join
from martwright.sources.scratch import LoopState, materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = r"(?i)(?<![0-9a-z])[0-9a-f][0-9a-f-]{15,127}+(?![0-9a-z])"
_COUNT_COLUMNS = ("pages", "labelled", "bad")
_NODE_KEYS = ["host", "template"]
_SHARE_BANDS = 5


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeOptions:
    """Options for building and classifying path templates.

    To stay literal, a segment needs at least ``min_pages`` pages and a two-proportion z-score of at
    least ``min_z`` against its siblings. Segments beyond ``max_depth`` collapse into one ``**``.
    Smoothing adds ``prior_pages`` pseudo-counts at the next coarser level's rate. Templates with a
    purity (smoothed bad-page rate) of at least ``reject_from`` are blocked.
    """

    min_pages: int = 5
    min_z: float = 3.0
    max_depth: int = 6
    prior_pages: float = 5.0
    reject_from: float = 0.7


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    options: TreeOptions = TreeOptions(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``is_bad`` is the page's label, or null for an unlabelled page that only needs a verdict. The
    longest matching rule takes precedence, with ties broken by rule order. If no rule matches, the
    template determines the verdict. A URL that is null or lacks ``://`` gets an empty host and
    path. Every row is counted and classified, including duplicates and rows with null ids. With no
    labels, no template is blocked.
    """
    url = F.nvl("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    urls = pages.select(
        "page_id", host.alias("host"), path.alias("path"), is_bad.alias("is_bad")
    )
    urls = materialize(
        urls.withColumn("segments", _split_path(F.col("path"), options.max_depth))
    )
    path_stats = _build_template_trees(urls, options)
    scored_paths = lookup_join(
        path_stats.drop(*_COUNT_COLUMNS),
        _compute_template_purity(path_stats, options.prior_pages),
        _NODE_KEYS,
    )
    template_verdict = F.when(
        F.col("purity") >= options.reject_from, "block"
    ).otherwise("allow")
    return (
        lookup_join(urls, scored_paths, ["host", "segments"])
        .withColumn("fit", _longest_matching_rule(rules))
        .withColumns(
            {
                "rule": F.col("fit")[0],
                "verdict": F.nvl(F.col("fit")[1], template_verdict),
            }
        )
        .select("page_id", "host", "path", "rule", "verdict", "template", "purity")
    )


def _split_path(path: Column, max_depth: int) -> Column:
    normalized = F.regexp_replace(
        F.regexp_replace(path, _HEX_ID_PATTERN, "<id>"), "[0-9]+", "<n>"
    )
    segments = F.array_remove(F.split(normalized, "/"), "")
    truncated = F.array_append(F.slice(segments, 1, max_depth), "**")
    return F.when(F.size(segments) > max_depth, truncated).otherwise(segments)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""
    dotted_host = F.concat(F.lit("."), "host")
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.lit([rule.name, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return F.coalesce(*matches, F.lit(None).cast("array<string>"))


def _sum_counts(
    df: DataFrame, group_cols: Sequence[str], prefix: str = ""
) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *(F.sum(column).alias(prefix + column) for column in _COUNT_COLUMNS)
    )


def _build_template_trees(urls: DataFrame, options: TreeOptions) -> DataFrame:
    """Return each host's distinct normalized paths with their page counts and ``template``."""
    path_stats = urls.groupBy("host", "segments").agg(
        F.count("*").alias("pages"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    state = LoopState()
    path_stats = state.advance(path_stats.withColumn("template", F.lit("")))
    for level in range(path_stats.agg(F.max(F.size("segments"))).first()[0] or 0):
        path_stats = path_stats.withColumn("segment", F.get("segments", level))
        literal_segments = _select_literal_segments(
            path_stats.filter("segment IS NOT NULL"), options
        )
        template_segment = F.when(
            F.col("segment").isNotNull(), F.nvl("name", F.lit("*"))
        )
        joined = lookup_join(path_stats, literal_segments, [*_NODE_KEYS, "segment"])
        joined = joined.withColumn(
            "template", F.concat_ws("/", "template", template_segment)
        )
        path_stats = state.advance(joined.drop("segment", "name"))
    return path_stats


def _select_literal_segments(path_stats: DataFrame, options: TreeOptions) -> DataFrame:
    """Return the ``name`` of each segment at this level that is not replaced with a wildcard."""
    branches = _sum_counts(path_stats, [*_NODE_KEYS, "segment"]).filter(
        F.col("pages") >= options.min_pages
    )
    branches = lookup_join(
        branches, _sum_counts(path_stats, _NODE_KEYS, "all_"), _NODE_KEYS
    )

    bad_rate = F.try_divide("bad", "labelled")
    pooled_rate = F.try_divide("all_bad", "all_labelled")
    sibling_fraction = 1 - F.try_divide("labelled", "all_labelled")
    variance = F.try_divide(
        pooled_rate * (1 - pooled_rate) * sibling_fraction, "labelled"
    )
    is_significant = (
        F.try_divide(F.abs(bad_rate - pooled_rate), F.sqrt(variance)) >= options.min_z
    )
    literal_segments = branches.filter(
        is_significant | (F.col("pages") == F.col("all_pages"))
    )
    rate_bucket = F.zeroifnull(F.round(bad_rate * _SHARE_BANDS)).alias("band")
    literal_segments = materialize(
        literal_segments.select(*_NODE_KEYS, "segment", rate_bucket)
    )
    merged_name = F.concat(
        F.min("segment"), F.when(F.count("*") > 1, "|…").otherwise("")
    ).alias("name")
    bucket_names = literal_segments.groupBy(*_NODE_KEYS, "band").agg(merged_name)
    return lookup_join(literal_segments, bucket_names, [*_NODE_KEYS, "band"]).drop(
        "band"
    )


def _compute_template_purity(path_stats: DataFrame, prior_pages: float) -> DataFrame:
    def smooth_bad_rate(prefix: str, prior_rate: Column) -> Column:
        bad_count = F.col(f"{prefix}bad")
        labelled_count = F.col(f"{prefix}labelled")
        return F.nvl(
            F.try_divide(
                bad_count + prior_pages * prior_rate, labelled_count + prior_pages
            ),
            prior_rate,
        )

    global_rate = (
        _sum_counts(path_stats, []).select(F.try_divide("bad", "labelled")).first()[0]
        or 0.0
    )
    templates = lookup_join(
        _sum_counts(path_stats, _NODE_KEYS),
        _sum_counts(path_stats, ["host"], "host_"),
        "host",
    )
    return templates.select(
        *_NODE_KEYS,
        smooth_bad_rate("", smooth_bad_rate("host_", F.lit(global_rate))).alias(
            "purity"
        ),
    )
