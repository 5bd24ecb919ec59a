"""Near-duplicate document clustering with Order MinHash and banded alignment.

Two texts are linked if their word-level edit similarity meets the threshold, and a cluster is a
connected component of those links. Texts that share a sketch of five-word shingles form a bucket.
Only a few pairs per bucket are aligned, but no link within a bucket is missed between texts whose
shingle overlap also meets the threshold. Texts with more widely scattered edits are linked through
their bucket centres.

1. Collapse texts with identical shingles into one node.
2. Align each bucket's nodes with its most central node, which resolves most buckets.
3. Rebucket the nodes of unresolved buckets by their rarest shingles. This splits buckets whose
   members only share a common passage or source document.
4. In buckets that still span clusters, align increasingly large random samples of nodes with the
   nodes outside the bucket's main cluster, until one cluster remains or all nodes have been sampled.
"""

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from matchmart.llm.alignment import is_similar
from matchmart.llm.corpus import KEY_TYPE, document_key, document_text, filter_by_keys
from matchmart.llm.order_minhash import OrderMinHash, tokenize_words
from matchmart.llm.tasks import map_rows, store
from matchmart.operators.components import connected_components
from matchmart.operators.joining import skew_join
from matchmart.operators.picking import first_per_group

_ROUND_GROWTH_FACTOR = 16


def find_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each row's ``key``, its cluster's ``keeper`` key and the ``class_size`` in rows.

    The keeper is the row with the lowest id, with nulls last. Null, empty and blank texts form one
    cluster. Identical rows count as duplicates and each gets the same result. Very long texts are
    sketched and aligned without truncation.
    """

    def compute_sketch(key: dict, text: str) -> Iterator[tuple]:
        shingles = hasher.shingles(text)
        yield key, blake2b(shingles, digest_size=16).digest(), hasher.sketch(shingles)

    texts = docs.select(document_key(), document_text())
    rows = store(
        map_rows(
            texts,
            compute_sketch,
            f"key {KEY_TYPE}, digest BINARY, buckets ARRAY<BIGINT>",
        )
    )
    nodes = first_per_group(rows, ["digest"], ["key"]).withColumn(
        "node", monotonically_increasing_id()
    )
    nodes = store(nodes)

    members = _find_candidate_buckets(nodes)
    candidates = nodes.select("key", "node").join(members, "node", "left_semi")
    candidates = store(
        first_per_group(texts.join(candidates, "key").drop("key"), ["node"], ["node"])
    )
    labels = _cluster_candidates(members, candidates, similarity, hasher)

    clusters = nodes.join(labels, "node", "left").selectExpr(
        "digest", "nvl(label, node) AS label"
    )
    rows = store(
        skew_join(rows.select("key", "digest"), clusters, ["digest"]).drop("digest")
    )
    representatives = rows.groupBy("label").agg(
        F.min(struct(isnull("key.doc_id"), "key"))["key"].alias("keeper"),
        count("*").alias("class_size"),
    )
    return skew_join(rows, representatives, ["label"]).drop("label")


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep one row per near-duplicate cluster, preserving all columns."""
    return filter_by_keys(
        docs, find_near_duplicates(docs, similarity).filter("key = keeper")
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return members of multi-node buckets, with ``centrality`` as the sum of their bucket sizes."""
    memberships = nodes.selectExpr("node", "explode(buckets) AS bucket")
    bucket_sizes = store(memberships.groupBy("bucket").count().filter("count > 1"))
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    return store(
        skew_join(memberships, bucket_sizes, ["bucket"]).select(
            "bucket", "node", centrality
        )
    )


def _cluster_candidates(
    members: DataFrame, texts: DataFrame, similarity: float, hasher: OrderMinHash
) -> DataFrame:
    """Assign a cluster ``label`` to each ``node`` that shares a bucket with another node."""
    centres = members.groupBy("bucket").agg(
        expr("max((centrality, node)).node AS other")
    )
    pairs = skew_join(members, centres, ["bucket"]).filter("node != other")
    labels = texts.selectExpr("node", "node AS label")
    labels = _joined(labels, _verify_candidate_pairs(pairs, texts, similarity))

    unresolved = (
        _find_unresolved_members(members, labels)
        .select("node", "centrality", "label")
        .distinct()
    )
    members = _rebucket_by_rarest_shingles(
        texts.join(unresolved, "node"), similarity, hasher
    )
    slot_start = 0
    while not (members := _find_unresolved_members(members, labels)).isEmpty():
        slot_end = max(slot_start, 1) * _ROUND_GROWTH_FACTOR
        slot = pmod(xxhash64("bucket", "node"), "size")
        sampled = members.filter(slot.between(slot_start, slot_end - 1))
        sampled = sampled.selectExpr("bucket", "node AS other", "label AS other_label")
        pairs = skew_join(members.filter("label != main_label"), sampled, ["bucket"])
        pairs = pairs.filter("label != other_label")
        labels = _joined(labels, _verify_candidate_pairs(pairs, texts, similarity))
        members = members.filter(col("size") > slot_end)
        slot_start = slot_end
    return labels


def _find_unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return members of buckets that span clusters, with ``label``, ``main_label`` and ``size``."""
    members = members.select("bucket", "node", "centrality").join(labels, "node")
    bucket_stats = members.groupBy("bucket").agg(
        _has_multiple_clusters(),
        expr("max((centrality, node, label)).label AS main_label"),
        count("*").alias("size"),
    )
    return store(
        skew_join(members, bucket_stats.filter("mixed").drop("mixed"), ["bucket"])
    )


def _rebucket_by_rarest_shingles(
    nodes: DataFrame, similarity: float, hasher: OrderMinHash
) -> DataFrame:
    """Rebucket so that any two nodes in different clusters with similar shingles share a bucket.

    Uses prefix filtering: a match must contain at least the fraction ``similarity`` of a node's
    shingles (``needed``). Of the shingles that also occur in other clusters, the node can therefore
    skip the ``needed - 1`` most frequent.
    """

    def compute_shingles(
        node: int, centrality: int, label: int, text: str
    ) -> Iterator[tuple]:
        shingles = hasher.shingles(text).view(np.int64)
        yield node, centrality, label, math.ceil(
            similarity * len(shingles) - 1e-6
        ), shingles

    schema = "node BIGINT, centrality BIGINT, label BIGINT, needed INT, shingles ARRAY<BIGINT>"
    occurrences = store(
        map_rows(
            nodes.select("node", "centrality", "label", "text"),
            compute_shingles,
            schema,
        )
    )
    occurrences = occurrences.selectExpr(
        "* EXCEPT (shingles)", "explode(shingles) AS bucket"
    )
    shingle_counts = occurrences.groupBy("bucket").agg(
        count("*").alias("uses"), _has_multiple_clusters()
    )
    prefix_sql = "slice(shared.bucket, 1, greatest(size(shared) - needed + 1, 0))"
    return (
        skew_join(occurrences, shingle_counts.filter("mixed"), ["bucket"])
        .groupBy("node", "centrality", "needed")
        .agg(expr("sort_array(collect_list((uses, bucket))) AS shared"))
        .selectExpr(
            "node", "centrality", f"explode(array_distinct({prefix_sql})) AS bucket"
        )
        .transform(store)
    )


def _has_multiple_clusters() -> Column:
    return expr("min(label) != max(label) AS mixed")


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose edit similarity meets the threshold."""

    def verify_pair(
        node: int, other: int, text: str, other_text: str
    ) -> Iterator[tuple]:
        if is_similar(tokenize_words(text), tokenize_words(other_text), similarity):
            yield node, other

    pairs = pairs.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    pairs = skew_join(pairs.distinct(), texts, ["node"])
    pairs = skew_join(
        pairs, texts.selectExpr("node AS other", "text AS other_text"), ["other"]
    )
    pairs = pairs.select("node", "other", "text", "other_text")
    return store(map_rows(pairs, verify_pair, "node BIGINT, other BIGINT"))


def _joined(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the clusters connected by ``edges`` and return the updated labels."""
    if edges.isEmpty():
        return labels
    for _ in range(2):
        edges = skew_join(edges, labels, ["node"]).selectExpr(
            "other AS node", "label AS other"
        )
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    label_mapping = connected_components(symmetric_edges).selectExpr(
        "node AS label", "component"
    )
    labels = skew_join(labels, label_mapping, ["label"], "left")
    return store(labels.selectExpr("node", "nvl(component, label) AS label"))
