"""Document fingerprints by SpotSigs (Theobald, Siddharth and Paepcke, 2008), with built-in functions only.

A spot signature is a common word, the anchor, with a chain of the content words after it. Anchors are
frequent in running text and rare in menus and lists, so the set of signatures describes a page's prose.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    text_key,
    with_struct_fields,
)
from tillhouse.llm.scratch import scratch_tables, materialize_to_scratch
from tillhouse.llm.set_join import Jaccard, confirm, build_prefix_index
from tillhouse.llm.similarity_classes import (
    find_inter_star_edges,
    distinct_sets,
    elect_centres,
    label_documents,
    merge_stars,
    pairs_across_stars,
    with_star_center,
)
from tillhouse.llm.text import STOP_WORDS, let, null_to_empty

# Articles and forms of "to be" and "to have" in English, German, French and Spanish.
ANCHORS = frozenset("""
    a an are be had has have is the was were will
    das dem den der des die ein eine hat ist sind war
    du est la le les sont un une
    del el es las lo los son una
    """.split())


@dataclass(frozen=True)
class SpotSignatureConfig:
    """A chain takes every `distance`-th content word after an anchor, until it has `chain_length`."""

    anchors: Collection[str] = ANCHORS
    stop_words: Collection[str] = STOP_WORDS
    distance: int = 1
    chain_length: int = 3


def spot_signatures(
    text: Column, spots: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """The sorted, distinct signatures of a whole text, such as `the:quick:brown:fox`.

    Case and punctuation are ignored, and the end of the text cuts a chain short. A text that has words but
    no chain gets a digest of its words as its only signature. A null text, like one without words, has none.
    """
    anchors = sorted(spots.anchors)
    skipped = sorted({*spots.anchors, *spots.stop_words})

    def chains(words: Column, content: Column) -> Column:
        def chain(place: Column, skipped_before: Column) -> Column:
            anchor = F.get(words, place)
            next_content = place - skipped_before
            steps = range(
                spots.distance - 1, spots.distance * spots.chain_length, spots.distance
            )
            links = [F.get(content, next_content + step) for step in steps]
            return F.when(
                anchor.isin(anchors) & links[0].isNotNull(),
                F.concat_ws(":", anchor, *links),
            )

        places = F.array_compact(
            F.transform(words, lambda word, place: F.when(word.isin(skipped), place))
        )
        return F.sort_array(
            F.array_distinct(F.array_compact(F.transform(places, chain)))
        )

    def signatures(words: Column) -> Column:
        found = let(
            F.filter(words, lambda word: ~word.isin(skipped)),
            lambda content: chains(words, content),
        )
        digest = F.array(F.md5(F.array_join(words, " ")))
        return let(
            found,
            lambda found: F.when(
                (F.size(found) == 0) & (F.size(words) > 0), digest
            ).otherwise(found),
        )

    spaced = F.regexp_replace(F.lower(null_to_empty(text)), r"[^\p{L}\p{N} ]+", " ")
    return let(F.array_remove(F.split(spaced, " "), ""), signatures)


def jaccard_similarity(signatures: Column, others: Column) -> Column:
    """The Jaccard similarity of two sets of signatures; 1 if both are empty."""

    def ratio(overlap: Column) -> Column:
        return F.coalesce(
            F.try_divide(overlap, F.size(signatures) + F.size(others) - overlap),
            F.lit(1.0),
        )

    return let(F.size(F.array_intersect(signatures, others)), ratio)


def fingerprint_documents(
    docs: DataFrame,
    versions: Mapping[str, str] | None = None,
    spots: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Add to every row its `fingerprint`: the signatures of its text, joined by spaces.

    `versions` names further text columns to compare with, such as an earlier crawl. Each name adds
    `<name>_fingerprint` and its `likeness`, `near_<name>`. Equal texts have equal fingerprints, and a null
    text has the empty one. Nothing is shuffled. Input columns with these names are replaced.
    """
    versions = versions or {}

    def describe(sets: Column) -> Column:
        fields = [F.array_join(sets[0], " ").alias("fingerprint")]
        for place, name in enumerate(versions, 1):
            fields.append(F.array_join(sets[place], " ").alias(f"{name}_fingerprint"))
            fields.append(
                jaccard_similarity(sets[0], sets[place]).alias(f"near_{name}")
            )
        return F.struct(*fields)

    texts = F.array("text", *versions.values())
    return with_struct_fields(
        docs,
        let(F.transform(texts, lambda text: spot_signatures(text, spots)), describe),
    )


def cluster_by_signatures(
    docs: DataFrame,
    percent: int = 75,
    spots: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """One row per document (`doc_id`, `text_key`) with `n_signatures` and `class_id`, for `attach`.

    `class_id` is the lowest id that chains of documents with a likeness of `percent` or more reach. The
    match is exact: sets are partitioned by length, and only those of neighboring partitions that share one
    of their rarest signatures are compared. Signatures are compared by 64-bit hashes.

    A text without words is a class of its own. A null id comes after all others, and rows with equal id
    and text are one document. An empty table has no classes.
    """
    jaccard = Jaccard(percent)

    def describe(signatures: Column) -> Column:
        return F.struct(
            F.size(signatures).cast("long").alias("n_signatures"),
            F.when(
                F.size(signatures) > 0, F.unhex(F.md5(F.array_join(signatures, " ")))
            ).alias("digest"),
            F.transform(signatures, lambda signature: F.xxhash64(signature)).alias(
                "tokens"
            ),
        )

    record = let(spot_signatures(F.col("text"), spots), describe).alias("record")
    with scratch_tables(docs.sparkSession) as store:
        described = store(
            docs.select("doc_id", text_key(), record).select(*DOCUMENT_KEY, "record.*")
        )
        sets = store(distinct_sets(described))
        index = store(build_prefix_index(sets, jaccard))
        spokes = store(confirm(elect_centres(index, ["token"]), sets, jaccard))
        spokes = store(
            merge_stars(
                spokes,
                store(
                    find_inter_star_edges(
                        store(with_star_center(index, spokes)), sets, jaccard
                    )
                ),
            )
        )
        links = store(
            confirm(
                pairs_across_stars(store(with_star_center(index, spokes)), jaccard),
                sets,
                jaccard,
            )
        )
        labelled = label_documents(described.drop("tokens"), sets, spokes, links)
        return materialize_to_scratch(
            labelled.select(
                *DOCUMENT_KEY, "n_signatures", F.col("component_id").alias("class_id")
            )
        )


def match_documents(
    docs: DataFrame,
    percent: int = 75,
    spots: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Add the columns of `signature_classes` to every row, replacing input columns with their names."""
    return join_document_results(docs, cluster_by_signatures(docs, percent, spots))
