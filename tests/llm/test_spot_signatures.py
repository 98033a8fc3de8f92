from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from tests.llm.brute_force import expected_component_ids
from tests.llm.corpora import (
    generate_near_duplicate_docs,
    create_docs_df,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support import collect_row_counts, get_query_plan, collect_rows
from tillhouse.llm import spot_signatures
from tillhouse.llm.spot_signatures import (
    SpotSignatureConfig,
    fingerprint_documents,
    match_documents,
)


def reference_signatures(text, config=SpotSignatureConfig()):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    signatures = set()
    for position, anchor in enumerate(words):
        if anchor in config.anchors:
            content_words = [
                word
                for word in words[position + 1 : position + 60]
                if word not in config.stop_words
            ]
            if chain := content_words[config.distance - 1 :: config.distance][
                : config.chain_length
            ]:
                signatures.add(":".join([anchor, *chain]))
    return signatures or (
        {hashlib.md5(" ".join(words).encode()).hexdigest()} if words else set()
    )


@pytest.mark.parametrize(
    "spots", [SpotSignatureConfig(), SpotSignatureConfig(distance=2, chain_length=2)]
)
def test_fingerprints_match_reference_implementation(spark, spots):
    docs = generate_near_duplicate_docs(2) + edge_case_documents()
    fingerprints_df = fingerprint_documents(
        with_conflicting_columns(create_docs_df(spark, docs)), spots=spots
    )
    expected = Counter(
        (doc_id, " ".join(sorted(reference_signatures(text, spots))))
        for doc_id, text in docs
    )
    assert collect_row_counts(fingerprints_df, "doc_id", "fingerprint") == expected
    assert not re.search("Exchange|Python", get_query_plan(fingerprints_df))


def test_similarity_ignores_boilerplate_and_decreases_with_edits(spark):
    text = "The quick, brown fox met a very lazy dog."
    versions = [
        f"Home | News | Login\n{text.upper()}",
        "The quick brown fox met a cat",
        "Something else",
        None,
    ]
    docs_df = create_docs_df(
        spark,
        [(0, text, version) for version in versions] + [(0, None, "")],
        "doc_id text earlier",
    )
    similarity_df = fingerprint_documents(docs_df, {"old": "earlier"})
    assert collect_rows(similarity_df, "near_old") == [(1,), (1 / 3,), (0,), (0,), (1,)]
    assert (
        similarity_df.first().old_fingerprint == "a:very:lazy:dog the:quick:brown:fox"
    )


def test_clusters_match_all_pairs_comparison(spark):
    docs = generate_near_duplicate_docs(3) + edge_case_documents()
    doc_ids = [doc_id for doc_id, _ in docs]
    signature_sets = [reference_signatures(text) for _, text in docs]
    clusters_df = match_documents(with_conflicting_columns(create_docs_df(spark, docs)))
    expected = Counter(
        zip(
            doc_ids,
            map(len, signature_sets),
            expected_component_ids(doc_ids, signature_sets),
        )
    )
    assert (
        collect_row_counts(clusters_df, "doc_id", "n_signatures", "class_id")
        == expected
    )


def test_cluster_without_common_centre_avoids_pair_explosion(spark, monkeypatch):
    # Synthetic data: every document has twenty shared signatures and one unique signature.
    shared_text = " ".join(f"the x{i} y{i} z{i}" for i in range(20))
    docs_df = create_docs_df(
        spark, [(doc_id, f"{shared_text} the own{doc_id}") for doc_id in range(200)]
    )
    pair_counts = []
    original_elect_centres = spot_signatures.elect_centres
    original_find_pairs = spot_signatures.pairs_across_stars

    def find_pairs_spy(*args):
        pairs_df = original_find_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(
        spot_signatures,
        "elect_centres",
        lambda *args: original_elect_centres(*args).limit(0),
    )
    monkeypatch.setattr(spot_signatures, "pairs_across_stars", find_pairs_spy)
    assert collect_row_counts(match_documents(docs_df), "class_id") == {(0,): 200}
    assert sum(pair_counts) < 200
