"""A self-join of documents on the Jaccard similarity of their word n-grams.

1. Exact duplicates are counted and collapsed, so each distinct text is processed once.
2. Texts are bucketed by their MinHash LSH band hashes. Texts that share a bucket are candidates.
3. Each candidate is assigned an anchor: the most central text that it shares a bucket with.
   Candidates are grouped by anchor, and each group is hash-partitioned into bounded-size blocks.
4. Two blocks that share a band hash form a tile, so each candidate pair falls in exactly one tile,
   regardless of how many buckets it shares or how large they are.
5. A task verifies a tile against the full n-gram sets. It returns each text's link count and one
   edge that preserves connectivity, rather than every matching pair.
6. The connected components of those edges are the duplicate classes.

Jaccard distance obeys the triangle inequality, so all texts within half the maximum distance of an
anchor (its core) are linked to each other, and tiles within the core of a large group are skipped.
Exact and very close duplicates therefore take linear time. Less similar ones need pairwise
comparison, which the tiles distribute evenly across the cluster.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.corpus import (
    pack_row,
    fingerprint,
    map_texts,
    sanitized_text,
    unpack_row_with_results,
)
from martwright.llm.shingles import Banding, jaccard_matrix
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup_join, union_all
from martwright.sources.scratch import materialize, materialized

_TOLERANCE = 1e-12


def jaccard_join(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 300,
    block_size: int = 128,
    block_bytes: int = 2**22,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and the text ``fingerprint`` for each row.

    Two rows are linked if their similarity is at least ``threshold``. Each link is found with
    probability at least ``recall``, with no false positives. A class is a connected component of
    linked rows, identified by its smallest id. If ``count_links`` is false, ``n_links`` is omitted
    and a core may include every text linked to its anchor, which is faster. Each task holds two
    blocks, each limited to about ``block_size`` texts and ``block_bytes``.

    A null, empty or blank text matches nothing and forms its own class. A row with a null id is
    excluded from matching: it has no links and a null class. Duplicate rows link to each other.
    Ids should otherwise be unique, since linked texts that share an id have their classes merged.
    """
    banding = Banding.for_recall(threshold, recall, max_hashes)
    bands = map_texts(docs, partial(banding.hashes, n=n), "array<long>").alias("bands")
    doc_id = F.col("doc_id").cast("long")
    has_id = F.col("doc_id").isNotNull()
    signatures = materialize(
        docs.select(doc_id, fingerprint().alias("fingerprint"), bands)
    )
    texts = materialize(
        signatures.filter(has_id & (F.size("bands") > 0))
        .groupBy("fingerprint", "bands")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )
    core_threshold = (1 + threshold) / 2 + _TOLERANCE if count_links else threshold
    with (
        materialized(_find_shared_buckets(texts)) as members,
        materialized(
            _get_candidates(docs, texts, _assign_anchors(members))
        ) as candidates,
        materialized(_assign_cores(candidates, block_size, n, core_threshold)) as nodes,
        materialized(
            _split_buckets_into_blocks(members, nodes, block_size, block_bytes)
        ) as blocks,
    ):
        tile_members = lookup_join(_assign_tiles(blocks), candidates, "node", "inner")
        verified = materialize(_verify_candidates(tile_members, n, threshold))
        links = verified.unionByName(materialize(_infer_core_links(nodes)))

    classes = lookup_join(
        signatures.drop("bands"), _assign_duplicate_classes(texts, links), "fingerprint"
    )
    class_id = F.when(has_id, F.coalesce("class_id", "doc_id")).alias("class_id")
    n_links = F.zeroifnull(F.when(has_id, F.col("n_links"))).alias("n_links")
    return classes.select(
        "doc_id", class_id, *([n_links] if count_links else []), "fingerprint"
    )


def drop_near_duplicates(docs: DataFrame, **join_options: float) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_join` class, with all its columns.

    Rows with the same id and text are deduplicated. Null-id rows get only this exact deduplication.
    """
    is_canonical = F.bool_and(F.col("doc_id").eqNullSafe(F.col("class_id"))).alias(
        "leads"
    )
    duplicate_keys = materialize(
        jaccard_join(docs, count_links=False, **join_options)
        .groupBy(_row_key(F.col("doc_id"), F.col("fingerprint")))
        .agg(is_canonical, F.count("*").alias("rows"))
        .filter("rows > 1 OR NOT leads")
    )
    rows = docs.select(pack_row(), _row_key(F.col("doc_id"), fingerprint()))
    # A partition's keys are distinct and far smaller than its texts, so hash join to avoid a sort.
    deduplicated = lookup_join(
        rows, duplicate_keys.hint("shuffle_hash"), "key", "left_anti"
    )
    if not (canonical_keys := duplicate_keys.filter("leads")).isEmpty():
        first_row = F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias(
            "row"
        )
        exact_duplicates = lookup_join(
            rows, canonical_keys.hint("shuffle_hash"), "key", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.groupBy("key").agg(first_row)
        )
    return unpack_row_with_results(deduplicated)


def _row_key(doc_id: Column, text_hash: Column) -> Column:
    """Combine the id and fingerprint into a null-safe join ``key``."""
    return F.concat(
        text_hash, F.concat_ws("", doc_id.cast("long")).cast("binary")
    ).alias("key")


def _find_shared_buckets(texts: DataFrame) -> DataFrame:
    """Return one row per text and LSH bucket shared with other texts, with the bucket ``size``."""
    members = texts.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return lookup_join(members, shared_buckets, "bucket", "inner")


def _assign_anchors(members: DataFrame) -> DataFrame:
    """Assign each node an ``anchor``: the node in its buckets with the largest total bucket size."""
    scores = members.groupBy("node").agg(
        F.struct(F.sum("size"), "node").alias("standing")
    )
    max_score = F.max("standing").alias("standing")
    bucket_anchors = members.join(scores, "node").groupBy("bucket").agg(max_score)
    anchors = (
        lookup_join(members, bucket_anchors, "bucket", "inner")
        .groupBy("node")
        .agg(max_score)
    )
    return anchors.select("node", F.col("standing.node").alias("anchor"))


def _get_candidates(docs: DataFrame, texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return the distinct texts that share a bucket, with their anchor and full ``text``."""
    contents = docs.select(
        fingerprint().alias("fingerprint"), sanitized_text().alias("text")
    )
    candidates = texts.drop("bands").join(anchors, "node")
    return candidates.join(contents.dropDuplicates(["fingerprint"]), "fingerprint")


def _assign_cores(
    candidates: DataFrame, block_size: int, n: int, core_threshold: float
) -> DataFrame:
    """Return each ``node`` and its ``anchor``, with ``core`` set to the anchor for core members.

    An anchor group that fits in one block is a single tile and needs no core.
    """

    @F.arrow_udf("double")
    def compute_similarity(texts: pa.Array, anchor_texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for row in np.flatnonzero(texts.is_valid()):
            scores[row] = jaccard_matrix(
                pa.array([texts[row], anchor_texts[row]], texts.type), n
            )[0, 1]
        return pa.array(scores)

    large_groups = (
        union_all(
            [candidates.drop("text"), candidates.selectExpr("node AS anchor", "text")]
        )
        .groupBy("anchor")
        .agg(F.min("text").alias("centre"), F.count("node").alias("size"))
        .filter(F.col("size") > block_size)
    )
    candidate_text = F.when(F.isnotnull("centre"), F.col("text"))
    return (
        lookup_join(candidates, large_groups, "anchor")
        .withColumn(
            "is_near", compute_similarity(candidate_text, "centre") >= core_threshold
        )
        .groupBy("node", "anchor")
        .agg(
            F.when(F.bool_and("is_near"), F.col("anchor")).alias("core"),
            F.collect_list(F.struct("fingerprint", "copies")).alias("texts"),
            F.sum(F.octet_length("text")).alias("bytes"),
        )
    )


def _split_buckets_into_blocks(
    members: DataFrame, nodes: DataFrame, block_size: int, block_bytes: int
) -> DataFrame:
    """Collect the ``nodes`` for each ``bucket`` and ``block``. Each core gets its own blocks."""
    nodes = nodes.withColumn("part", F.xxhash64("anchor", F.isnull("core")))
    num_blocks = F.greatest(F.count("*") / block_size, F.sum("bytes") / block_bytes)
    block_counts = nodes.groupBy("part").agg(F.ceil(num_blocks).alias("blocks"))
    block = F.xxhash64("part", F.pmod(F.xxhash64("node"), F.col("blocks"))).alias(
        "block"
    )
    return (
        lookup_join(
            members, lookup_join(nodes, block_counts, "part", "inner"), "node", "inner"
        )
        .groupBy("bucket", block, "core")
        .agg(F.collect_list("node").alias("nodes"))
    )


def _assign_tiles(blocks: DataFrame) -> DataFrame:
    """Assign each node to the tiles (block pairs ``low``, ``high``) where it has a candidate."""
    # Within a bucket, each core has its own side key and all other blocks share one. Joining
    # through the distinct sides avoids generating block pairs within the same core.
    blocks = blocks.withColumn("side", F.xxhash64("bucket", "core"))
    other_blocks = blocks.selectExpr("bucket", "side AS other_side", "block AS other")
    side_pairs = lookup_join(
        blocks, other_blocks.drop("other").distinct(), "bucket", "inner"
    )
    side_pairs = side_pairs.filter("core IS NULL OR side != other_side")
    return (
        lookup_join(side_pairs, other_blocks.drop("bucket"), "other_side", "inner")
        .filter("block != other OR size(nodes) > 1")
        .groupBy("block", "other")
        .agg(F.collect_set("nodes").alias("nodes"))
        .select(
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "block",
            F.explode(F.array_distinct(F.flatten("nodes"))).alias("node"),
        )
    )


def _verify_candidates(tile_members: DataFrame, n: int, threshold: float) -> DataFrame:
    """Return the link count and smallest connected node for each linked text in each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        blocks, nodes, copies = (
            tile[name].to_numpy() for name in ("block", "node", "copies")
        )
        adjacency = jaccard_matrix(tile["text"].combine_chunks(), n) >= threshold
        # Pairs within a block are counted only in the tile that pairs the block with itself.
        count_mask = adjacency & (
            (blocks[:, None] != blocks) | (blocks.min() == blocks.max())
        )
        np.fill_diagonal(count_mask, False)
        result = {
            "links": count_mask @ copies,
            "node": nodes,
            "root": _find_local_roots(adjacency, nodes),
        }
        return pa.table({"fingerprint": tile["fingerprint"], **result}).filter(
            result["links"] > 0
        )

    tiles = tile_members.drop("anchor").groupBy("low", "high")
    return tiles.applyInArrow(
        verify_tile, "fingerprint binary, links long, node long, root long"
    )


def _find_local_roots(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component within the tile."""
    roots = nodes
    while (
        (new_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = new_roots
    return roots


def _infer_core_links(nodes: DataFrame) -> DataFrame:
    """Infer the links that :func:`_verify_candidates` would find in the skipped core tiles."""
    core_members = nodes.filter("core IS NOT NULL").select(
        "node", "core", F.inline("texts")
    )
    cores = core_members.groupBy("core").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    linked = lookup_join(core_members, cores, "core", "inner").filter("rows > copies")
    return linked.selectExpr("fingerprint", "rows - copies AS links", "node", "root")


def _assign_duplicate_classes(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``class_id`` and ``n_links`` by ``fingerprint`` for texts with at least one link."""
    exact_links = texts.filter("copies > 1").selectExpr(
        "fingerprint", "node", "copies - 1 AS links"
    )
    totals = (
        union_all([links, exact_links])
        .groupBy("fingerprint", "node")
        .agg(
            F.sum("links").alias("n_links"),
            (F.count("root") > 0).alias("has_near_copies"),
        )
    )
    roots = connected_components(links.select("node", "root"))
    class_id = F.coalesce(
        F.when(F.col("has_near_copies"), F.col("root")), "node"
    ).alias("class_id")
    return lookup_join(totals, roots, "node").select("fingerprint", class_id, "n_links")
