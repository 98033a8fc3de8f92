from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.brute_force import split_words
from tests.llm.corpora import (
    create_docs_df,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support import collect_row_counts, collect_rows
from tillhouse.llm.mixing import MixConfig, mix_sources, plan_mix

MIX = MixConfig(weights=(5, 2, 1), nested_budgets=(0.5, 0.1))
SOURCE_SHARES = {
    "hot": 6_000,
    "A": 10,
    "a": 900,
    "é": 40,
    "😀": 700,
    "\uffee": 500,
    "": 300,
    None: 600,
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    sources = [source for source, count in SOURCE_SHARES.items() for _ in range(count)]
    generated_rows = [
        (100 + index, "w " * rng.randint(1, 20), source)
        for index, source in enumerate(sources)
    ]
    return (
        generated_rows
        + [(*doc, "odd") for doc in edge_case_documents()]
        + [(20, None, "wordless"), (21, "", "wordless")]
    )


@pytest.fixture(scope="module")
def docs(spark, rows):
    return with_conflicting_columns(create_docs_df(spark, rows, "doc_id text source"))


@pytest.fixture(scope="module")
def planned(docs):
    return plan_mix(docs, MIX).collect()


def reference_targets(rows):
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    weights, capped_targets = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (source_sizes.total() - sum(capped_targets.values())) / sum(
            weights[source] for source in source_sizes.keys() - capped_targets.keys()
        )
        targets = {
            source: capped_targets.get(source, words_per_weight * weights[source])
            for source in source_sizes
        }
        if not (
            newly_capped := {
                source: 3 * size
                for source, size in source_sizes.items()
                if targets[source] > 3 * size
            }
        ):
            return source_sizes, targets
        capped_targets |= newly_capped


def test_each_source_is_within_half_a_sampling_unit_of_its_target(rows, planned):
    source_sizes, targets = reference_targets(rows)
    sampled_words = Counter()
    unit_sizes = defaultdict(Counter)
    for row in planned:
        assert (row.size, row.source_size) == (
            len(split_words(row.text)),
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.size * row.copies <= 3 * row.size
        sampled_words[row.source] += row.taken
        unit_sizes[row.source][row.doc_id, row.text] += row.size
    assert len(planned) == len(rows)
    assert all(
        abs(sampled_words[source] - targets[source])
        <= max(unit_sizes[source].values()) / 2 + 0.5
        for source in source_sizes
    )


def test_smaller_budgets_are_nested_in_larger_ones(planned):
    assert all(
        row.copies >= row.nested_copies[0] >= row.nested_copies[1] for row in planned
    )
    assert (
        0
        < sum(row.nested_copies[1] for row in planned)
        < sum(row.nested_copies[0] for row in planned)
    )


def test_mix_matches_planned_copies_regardless_of_partitioning(docs, planned):
    mixed_df = mix_sources(docs.repartition(3), MIX)
    assert mixed_df.columns == docs.columns
    assert collect_row_counts(mixed_df, "doc_id") == Counter(
        (row.doc_id,) for row in planned for _ in range(row.copies)
    )


def test_named_weights_exclude_unlisted_sources_and_respect_max_epochs(docs):
    mixed_df = mix_sources(docs, MixConfig({"A": 1, None: 1}, max_epochs=2))
    assert dict(collect_rows(mixed_df.groupBy("source").count())) == {
        "A": 20,
        None: 1_200,
    }
