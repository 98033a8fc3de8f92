from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_docs_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_row_counts
from tillhouse.llm.packing import (
    find_optimal_bucket_limits,
    pack_by_length,
    with_token_ids,
)
from tillhouse.llm.tokenizer import Tokenizer

OPTIONS = {"max_length": 512, "n_buckets": 4, "batch_tokens": 2_000}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    generated_rows = [
        (100 + index, generate_text(rng, int(rng.lognormvariate(3.5, 1))))
        for index in range(300)
    ]
    return generated_rows + edge_case_documents() + [(50, "Very often.")] * 5_000


@pytest.fixture(scope="module")
def layout(spark, rows):
    return pack_by_length(
        with_conflicting_columns(create_docs_df(spark, rows)), Tokenizer(), **OPTIONS
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_limits_minimize_padding(histogram, n_buckets):
    def total_padded_tokens(limits):
        return sum(
            count * min(limit for limit in limits if limit >= length)
            for length, count in histogram.items()
        )

    *shorter_lengths, max_length = sorted(histogram)
    candidate_limits = [
        (*inner_limits, max_length)
        for size in range(n_buckets)
        for inner_limits in combinations(shorter_lengths, size)
    ]
    limits = find_optimal_bucket_limits(histogram, n_buckets)
    assert len(limits) <= n_buckets
    assert total_padded_tokens(limits) == min(
        map(total_padded_tokens, candidate_limits)
    )


def test_batches_are_filled_to_token_budget_within_each_bucket(layout):
    sequences = layout.filter("n_tokens > 0").collect()
    batches = defaultdict(list)
    limits = find_optimal_bucket_limits(
        Counter(row.n_tokens for row in sequences), OPTIONS["n_buckets"]
    )
    for row in sequences:
        assert (
            row.padded_length
            == limits[row.bucket]
            == min(limit for limit in limits if limit >= row.n_tokens)
        )
        batches[row.batch_id, row.padded_length].append(row.slot)

    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        capacity = OPTIONS["batch_tokens"] // length
        is_last = (batch_id + 1, length) not in batches
        assert sorted(slots) == list(
            range(min(len(slots), capacity) if is_last else capacity)
        )


def test_packed_tokens_round_trip_to_original_rows(spark, rows, layout):
    tokenizer = Tokenizer()
    token_ids_by_doc = defaultdict(list)
    for row in (
        with_token_ids(layout, create_docs_df(spark, rows), tokenizer)
        .orderBy("token_start")
        .collect()
    ):
        assert row.token_ids[row.n_tokens :] == [tokenizer.padding_id] * (
            row.padded_length - row.n_tokens
        )
        token_ids_by_doc[row.doc_id, row.text_key, row.copy] += row.token_ids[
            : row.n_tokens
        ]

    decoded = Counter(
        (doc_id, tokenizer.decode(token_ids))
        for (doc_id, *_), token_ids in token_ids_by_doc.items()
    )
    assert decoded == Counter(row for row in rows if row[1])
    assert collect_row_counts(layout.filter("batch_id IS NULL"), "doc_id") == Counter(
        row[:1] for row in rows if not row[1]
    )


def test_layout_is_independent_of_row_order(spark, rows, layout):
    assert collect_row_counts(
        pack_by_length(create_docs_df(spark, rows[::-1]), Tokenizer(), **OPTIONS)
    ) == collect_row_counts(layout)


def test_rejects_max_length_greater_than_batch_tokens(spark):
    with pytest.raises(ValueError, match="max_length"):
        pack_by_length(
            create_docs_df(spark, []), Tokenizer(), max_length=10, batch_tokens=9
        )
