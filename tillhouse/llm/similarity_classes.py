"""Cluster documents into connected components by set similarity, without all-pairs comparison within a cluster.

Identical sets are deduplicated into one node. Each node is then compared with the center of its
neighborhood, and the nodes with a verified edge (a spoke) to the same center form a star. A star is
already connected, so only pairs from different stars remain to be searched, and even a very large
cluster of near-duplicates costs one comparison per member.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import document_sort_key
from tillhouse.llm.set_join import Jaccard, candidate_pairs, confirm
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.operators.ordering import first_per_group, top_n_per_group

MAX_LEADER_CANDIDATES = 3


def distinct_sets(doc_features: DataFrame) -> DataFrame:
    """Keep the first document for each non-null `digest` and assign it a `node` id.

    The ids are nondeterministic, so materialize the result before reusing it.
    """
    with_sort_key = doc_features.filter(F.isnotnull("digest")).withColumn(
        "order", document_sort_key()
    )
    return first_per_group(with_sort_key, ["digest"], ["order"]).withColumn(
        "node", F.monotonically_increasing_id()
    )


def elect_centres(members: DataFrame, bucket: Sequence[str]) -> DataFrame:
    """Pair each node with the node (`other`) that most often has the highest `centrality` in its buckets."""
    leaders = members.groupBy(*bucket).agg(
        F.max(F.struct("centrality", "node")).alias("leader")
    )
    votes = (
        members.select(*bucket, "node")
        .join(prepare_for_skew_join(leaders), list(bucket))
        .groupBy("node", "leader")
        .count()
    )
    centers = votes.groupBy("node").agg(
        F.max(F.struct("count", "leader"))["leader"]["node"].alias("other")
    )
    return centers.filter(F.col("node") != F.col("other"))


def with_star_center(
    df: DataFrame, spokes: DataFrame, node_col: str = "node", star_col: str = "star"
) -> DataFrame:
    """Add the id of each node's star center as `star_col`. A node without a spoke is its own center."""
    centers = spokes.select(
        F.col("node").alias(node_col), F.col("other").alias(star_col)
    )
    return df.join(centers, node_col, "left").withColumn(
        star_col, F.coalesce(star_col, node_col)
    )


def find_inter_star_edges(
    index: DataFrame, sets: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Find edges between stars in a prefix index by comparing each node with the top few leaders of its tokens."""
    leaders = index.groupBy("token").agg(
        F.max(F.struct("centrality", "node", "star")).alias("leader")
    )
    cross_star = index.join(prepare_for_skew_join(leaders), "token").filter(
        F.col("star") != F.col("leader.star")
    )
    candidates = top_n_per_group(
        cross_star.select("node", "leader").distinct(),
        ["node"],
        ["-leader"],
        MAX_LEADER_CANDIDATES,
        "rank",
    )
    return confirm(
        candidates.select("node", F.col("leader.node").alias("other")), sets, jaccard
    )


def merge_stars(spokes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return new spokes in which stars connected by `spokes` or `edges` share a center and need no further comparison."""
    roots = _find_star_roots(spokes, edges)
    members = with_star_center(
        spokes.select("node").union(roots.select("star")).distinct(), spokes
    )
    merged = members.join(roots, "star", "left").select(
        "node", F.coalesce("root", "star").alias("other")
    )
    return merged.filter(F.col("node") != F.col("other"))


def _find_star_roots(spokes: DataFrame, edges: DataFrame) -> DataFrame:
    all_edges = spokes.select("node", "other").union(edges.select("node", "other"))
    star_edges = with_star_center(
        with_star_center(all_edges, spokes), spokes, "other", "other_star"
    ).select("star", "other_star")
    return connected_components(star_edges.distinct()).toDF("star", "root")


def pairs_across_stars(index: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Return all candidate pairs across stars in a prefix index. Each token's largest star can skip the probe side."""
    star_sizes = index.groupBy("token", "star").count()
    largest_stars = star_sizes.groupBy("token").agg(
        F.max(F.struct("count", "star"))["star"].alias("star")
    )
    probes = index.join(
        prepare_for_skew_join(largest_stars), ["token", "star"], "left_anti"
    )
    return candidate_pairs(probes, index, jaccard, F.col("star") != F.col("other_star"))


def label_documents(
    doc_features: DataFrame, nodes: DataFrame, spokes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return one row per document with `component_id` (its cluster's lowest id) and `kept` (true for the cluster's first)."""
    roots = _find_star_roots(spokes, edges)
    node_stars = with_star_center(nodes.select("node", "digest", "order"), spokes)
    node_roots = node_stars.join(roots, "star", "left").select(
        "digest", "order", F.coalesce("root", "star").alias("root")
    )
    first_docs = node_roots.join(
        prepare_for_skew_join(
            node_roots.groupBy("root").agg(F.min("order").alias("first"))
        ),
        "root",
    )
    labeled = doc_features.distinct().join(
        first_docs.select("digest", "first"), "digest", "left"
    )
    first_key = F.coalesce("first", document_sort_key())
    is_first = F.col("doc_id").eqNullSafe(first_key["doc_id"]) & (
        F.col("text_key") == first_key["text_key"]
    )
    return labeled.withColumns(
        {"component_id": first_key["doc_id"], "kept": is_first}
    ).drop("digest", "first")
