"""Near-duplicate detection with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the corpus by a different rotation of the MinHash signature. Documents whose first four
hashes match share a root (an LSH bucket). Each root is split into regions by longer prefixes until the
regions are small. A document's candidates are its neighbors in the region with the longest common
prefix, plus the center of its roots. Candidate pairs are verified against the full shingle sets. If a
root still contains unlinked documents, an exact prefix-filter join resolves all of their pairs.

A similar pair is therefore missed only if its documents share no root. With 32 trees, the false negative
probability is 5e-6 at a Jaccard similarity of exactly 0.75, and 5e-8 at 0.8.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    text_key,
    unique_column_name,
)
from tillhouse.llm.scratch import scratch_tables, materialize_to_scratch
from tillhouse.llm.set_join import Jaccard, confirm, build_prefix_index
from tillhouse.llm.similarity_classes import (
    distinct_sets,
    elect_centres,
    label_documents,
    pairs_across_stars,
    with_star_center,
)
from tillhouse.operators.joins import broadcast_if_small, prepare_for_skew_join
from tillhouse.operators.ordering import top_n_per_group

# Signatures keep 16 bits per hash, so a root and the path below it each fit in one 64-bit integer.
HASH_BITS, HASHES_PER_WORD = 16, 4
SHINGLES_PER_CHUNK = 2048
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
ROOT_KEYS = ("tree", "root")


@dataclass(frozen=True)
class LshForestConfig:
    """LSH forest settings. `region_size` and `neighbors` affect only the exact join's workload, not the result."""

    shingle_words: int = 5
    percent: int = 75
    trees: int = 32
    region_size: int = 16
    neighbors: int = 2
    seed: int = 0


def find_near_duplicates(
    docs: DataFrame, config: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `kept`, which marks the first document of each component.

    Each document is represented by the set of distinct five-word shingles in its full text, with ASCII
    letters lowercased. Shorter texts form a single shingle. Documents with similar sets are linked, and
    `component_id` is the lowest id in the connected component. Shingles are compared by 64-bit hashes.

    A text without words has an empty set and is never linked. Null ids sort last. Rows with the same id
    and text get the same results; rows that share only the id are treated as separate documents.
    Existing columns with the output names are overwritten, and empty input produces empty output.
    """
    return join_document_results(docs, _find_components(docs, config))


def drop_near_duplicates(
    docs: DataFrame, config: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return one unchanged row per component: its first document, with any duplicate rows removed."""
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    kept_keys = (
        _find_components(docs, config)
        .filter("kept")
        .select(F.struct(*DOCUMENT_KEY).alias(key_col))
    )
    keyed_docs = docs.withColumn(key_col, F.struct("doc_id", text_key()))
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.to_json(F.struct("*").dropFields("text"))
    )
    deduplicated = keyed_docs.withColumn(
        rank_col, F.row_number().over(dedup_window)
    ).filter(F.col(rank_col) == 1)
    return deduplicated.join(kept_keys, key_col, "left_semi").drop(key_col, rank_col)


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's shingles."""
    # On bytes, `lower` and `split` handle only ASCII letters and whitespace.
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = max(min(width, len(words)), 1)
    shingles = hashes[: len(words) - width + 1]
    for offset in range(1, width):
        shingles = (shingles ^ (shingles >> np.uint64(32))) * HASH_MULTIPLIER + hashes[
            offset : offset + len(shingles)
        ]
    return np.unique(shingles.view(np.int64))


def _find_components(docs: DataFrame, config: LshForestConfig) -> DataFrame:
    jaccard = Jaccard(config.percent)
    with scratch_tables(docs.sparkSession) as materialize:
        signatures = materialize(_compute_signatures(docs, config))
        nodes = materialize(distinct_sets(signatures))
        leaves = materialize(_find_colliding_leaves(nodes, config))
        candidate_nodes = materialize(
            nodes.select(*DOCUMENT_KEY, "node").join(leaves, "node", "left_semi")
        )
        shingle_sets = materialize(_shingle_sets(docs, candidate_nodes, config))

        lsh_edges = materialize(
            confirm(_generate_candidate_pairs(leaves, config), shingle_sets, jaccard)
        )
        spokes = lsh_edges.filter("is_spoke")
        unresolved_sets = shingle_sets.join(
            _find_nodes_in_mixed_roots(with_star_center(leaves, spokes)),
            "node",
            "left_semi",
        )
        prefix_index = materialize(
            with_star_center(
                build_prefix_index(materialize(unresolved_sets), jaccard), spokes
            )
        )
        exact_join_edges = confirm(
            pairs_across_stars(prefix_index, jaccard), shingle_sets, jaccard
        )

        all_edges = lsh_edges.select("node", "other").union(exact_join_edges)
        return materialize_to_scratch(
            label_documents(signatures.drop("signature"), nodes, spokes, all_edges)
        )


def _compute_signatures(docs: DataFrame, config: LshForestConfig) -> DataFrame:
    """Compute each document's shingle count, set digest and MinHash signature (one 64-bit word per tree)."""
    rng = np.random.default_rng(config.seed)
    masks, multipliers = rng.integers(
        2**32, size=(2, config.trees * HASHES_PER_WORD), dtype=np.uint32
    )
    multipliers |= 1

    def compute_signature(text: str) -> tuple[int, bytes | None, np.ndarray | None]:
        shingles = shingle_hashes(text, config.shingle_words)
        if not len(shingles):
            return 0, None, None
        keys = shingles.astype(np.uint32)[:, None]
        chunks = (
            keys[start : start + SHINGLES_PER_CHUNK]
            for start in range(0, len(keys), SHINGLES_PER_CHUNK)
        )
        min_hashes = np.minimum.reduce(
            [((chunk ^ masks) * multipliers).min(axis=0) for chunk in chunks]
        )
        signature = (
            (min_hashes ^ (min_hashes >> HASH_BITS)).astype(np.uint16).view(np.int64)
        )
        return len(shingles), xxhash.xxh3_128_digest(shingles), signature

    record = apply_text_udf(
        compute_signature, "struct<n_shingles:long,digest:binary,signature:array<long>>"
    )
    return docs.select("doc_id", text_key(), record.alias("record")).select(
        *DOCUMENT_KEY, "record.*"
    )


def _find_colliding_leaves(nodes: DataFrame, config: LshForestConfig) -> DataFrame:
    """Sort all trees and return the leaves that may share a root, each with its nearest neighbor.

    The sort key ends with the node id, so even a heavily skewed root is spread across many tasks.
    A node's `centrality` counts its collisions across roots; it is highest for the original of many near duplicates.
    """
    paths = F.concat(
        F.slice("signature", 2, config.trees), F.slice("signature", 1, 1)
    ).alias("path")
    labels = F.posexplode(F.arrays_zip(F.col("signature").alias("root"), paths)).alias(
        "tree", "label"
    )
    leaves = nodes.select(labels, "node").select("tree", "label.*", "node")
    sorted_leaves = leaves.repartitionByRange(*leaves.columns).sortWithinPartitions(
        *leaves.columns
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_scan_leaves(batch, config.region_size) for batch in batches)

    collisions = sorted_leaves.mapInArrow(
        scan_partition,
        "tree int, root long, node long, crowd long, other long, common long",
    )
    return collisions.withColumn(
        "centrality", F.sum("crowd").over(Window.partitionBy("node"))
    ).drop("crowd")


def _scan_leaves(batch: pa.RecordBatch, region_size: int) -> pa.RecordBatch:
    """Find collisions in a sorted batch. The first and last leaves are always kept, as roots may span batches."""
    tree, root, path, node = (column.to_numpy() for column in batch.columns)
    path_xor = (path[1:] ^ path[:-1]).view(np.uint64)
    path_prefix_lengths = sum(
        path_xor >> np.uint64(shift) == 0 for shift in range(0, 64, HASH_BITS)
    )
    # lcp[i] is the length of the longest common prefix of leaves i - 1 and i.
    lcp = np.r_[
        0,
        ((tree[1:] == tree[:-1]) & (root[1:] == root[:-1]))
        * (HASHES_PER_WORD + path_prefix_lengths),
        0,
    ]

    def region_sizes_at(depth: int) -> np.ndarray:
        region_ids = np.cumsum(lcp[:-1] < depth)
        return np.bincount(region_ids)[region_ids]

    depths = range(HASHES_PER_WORD, 2 * HASHES_PER_WORD)
    region_depth = HASHES_PER_WORD + sum(
        region_sizes_at(depth) > region_size for depth in depths
    )
    max_lcp = np.maximum(lcp[:-1], lcp[1:])
    nearest_neighbor = np.where(
        lcp[:-1] >= lcp[1:], np.roll(node, 1), np.roll(node, -1)
    )
    columns = {
        "tree": tree,
        "root": root,
        "node": node,
        "crowd": region_sizes_at(HASHES_PER_WORD) - 1,
        "other": pa.array(nearest_neighbor, mask=max_lcp < region_depth),
        "common": max_lcp,
    }
    keep_mask = max_lcp > 0
    keep_mask[[0, -1]] = True
    return pa.record_batch(columns).filter(keep_mask)


def _shingle_sets(
    docs: DataFrame, candidate_nodes: DataFrame, config: LshForestConfig
) -> DataFrame:
    """Recompute shingle sets for the candidates, which is cheaper than storing them for every document."""
    joined = join_document_results(
        docs.select("doc_id", "text"),
        broadcast_if_small(candidate_nodes, candidate_nodes.count()),
    )
    texts = joined.filter(F.isnotnull("node")).select("node", "text").distinct()
    tokens = apply_text_udf(
        lambda text: shingle_hashes(text, config.shingle_words), "array<long>"
    )
    return texts.select("node", tokens.alias("tokens"))


def _generate_candidate_pairs(leaves: DataFrame, config: LshForestConfig) -> DataFrame:
    grouped_pairs = leaves.filter(F.isnotnull("other")).groupBy("node", "other")
    prefix_stats = grouped_pairs.agg(
        F.max("common").alias("longest"), F.sum("common").alias("total")
    )
    neighbor_pairs = top_n_per_group(
        prefix_stats,
        ["node"],
        ["-longest", "-total", "other"],
        config.neighbors,
        "rank",
    )
    center_pairs = elect_centres(leaves, ROOT_KEYS).withColumn("is_spoke", F.lit(True))
    candidate_pairs = neighbor_pairs.select(
        "node", "other", F.lit(False).alias("is_spoke")
    ).unionByName(center_pairs)
    return candidate_pairs.groupBy("node", "other").agg(
        F.bool_or("is_spoke").alias("is_spoke")
    )


def _find_nodes_in_mixed_roots(leaves: DataFrame) -> DataFrame:
    """Return the nodes that share a root with a node from a different star."""
    roots = leaves.groupBy(*ROOT_KEYS).agg(
        (F.min("star") != F.max("star")).alias("is_mixed")
    )
    return leaves.join(
        prepare_for_skew_join(roots.filter("is_mixed")), list(ROOT_KEYS), "left_semi"
    ).select("node")
