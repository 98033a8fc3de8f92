from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest

from tests.llm.brute_force import expected_component_ids, split_words
from tests.llm.corpora import (
    apply_random_edits,
    generate_near_duplicate_docs,
    create_docs_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_row_counts, collect_rows, session_settings
from tillhouse.llm import lsh_forest
from tillhouse.llm.jobs import near_duplicates
from tillhouse.llm.lsh_forest import drop_near_duplicates, find_near_duplicates
from tillhouse.plain_sql import load_plain_sql


def reference_shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def test_connected_components_match_brute_force(spark):
    docs = generate_near_duplicate_docs(1) + edge_case_documents()
    doc_ids = [doc_id for doc_id, _ in docs]
    shingle_sets = [reference_shingles(text) for _, text in docs]
    # Tiny Arrow batches split many root buckets across batches, as partition boundaries do in a large corpus.
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        result_df = find_near_duplicates(
            with_conflicting_columns(create_docs_df(spark, docs))
        )
    expected = Counter(
        zip(
            doc_ids,
            map(len, shingle_sets),
            expected_component_ids(doc_ids, shingle_sets),
        )
    )
    assert (
        collect_row_counts(result_df, "doc_id", "n_shingles", "component_id")
        == expected
    )


def test_matches_reference_sql_on_generated_corpus(spark, generated_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{generated_dir}/documents.parquet'"
        )
        expected = Counter(connection.sql(load_plain_sql(near_duplicates)).fetchall())
    assert collect_row_counts(near_duplicates(spark, generated_dir)) == expected


@pytest.fixture
def compared_pairs(monkeypatch):
    pair_counts = []
    original_confirm = lsh_forest.confirm

    def spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(lsh_forest, "confirm", spy)
    return pair_counts


def test_large_cluster_deduplicates_to_one_row_with_linear_comparisons(
    spark, compared_pairs
):
    rng = random.Random(3)
    original = generate_text(rng, 150)
    cluster_docs = [
        (doc_id, apply_random_edits(rng, original, 2)) for doc_id in range(1_500)
    ]
    docs = with_conflicting_columns(
        create_docs_df(
            spark, [*cluster_docs, cluster_docs[0], (-1, None), (-2, ""), (-2, "")]
        )
    )

    deduped_df = drop_near_duplicates(docs)

    assert deduped_df.columns == docs.columns
    assert sorted(collect_rows(deduped_df, "doc_id", "text")) == [
        (-2, ""),
        (-1, None),
        cluster_docs[0],
    ]
    assert sum(compared_pairs) < 4 * len(cluster_docs)
