from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import is_jaccard_similar, split_words
from tests.llm.corpora import (
    apply_random_edits,
    create_docs_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_row_counts, get_query_plan, collect_rows
from tillhouse.llm import line_dedup
from tillhouse.llm.line_dedup import drop_repeated_lines, mark_repeated_lines


def generate_similar_line_docs(seed):
    """Generate documents whose lines are lightly or heavily edited variants of a few original lines."""
    rng = random.Random(seed)
    originals = [
        generate_text(rng, length) for length in (1, 3, 4, 8, 20, 48, 55, 125, 140, 300)
    ]
    lines = [
        apply_random_edits(rng, line, rng.randint(0, 1 + line.count(" ") // 3))
        for line in originals * 60
    ] + ["", " "] * 20
    rng.shuffle(lines)
    return [
        (100 + index, "\n".join(lines[index::90]))
        for index in rng.sample(range(90), 90)
    ]


def reference_dedup(docs, threshold_percent):
    seen_word_sets, results = [], {}
    for doc_id, text in sorted(
        set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        lines, removed_lines = (text or "").split("\n"), []
        for line_number, line in enumerate(lines):
            words = set(split_words(line.lower()))
            if any(
                is_jaccard_similar(words, seen_words, threshold_percent)
                for seen_words in seen_word_sets
            ):
                removed_lines.append(line_number)
            seen_word_sets.append(words)
        deduped_text = "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in removed_lines
        )
        results[doc_id, text] = (
            doc_id,
            tuple(removed_lines),
            deduped_text if removed_lines else text,
        )
    return Counter(results[doc] for doc in docs)


@pytest.mark.parametrize("percent", [75, 90])
def test_removed_lines_match_brute_force(spark, percent):
    docs = generate_similar_line_docs(percent) + edge_case_documents()
    marked_df = mark_repeated_lines(
        with_conflicting_columns(create_docs_df(spark, docs)), percent
    )
    assert collect_row_counts(
        marked_df, "doc_id", "removed_lines", "deduplicated_text"
    ) == reference_dedup(docs, percent)


def test_six_large_join_inputs_share_two_shuffles(spark, monkeypatch):
    plans = []
    original_suspects = line_dedup._suspects

    def spy(*args):
        candidates_df = original_suspects(*args)
        candidates_df.collect()
        plans.append(get_query_plan(candidates_df))
        return candidates_df

    monkeypatch.setattr(line_dedup, "_suspects", spy)
    mark_repeated_lines(create_docs_df(spark, [(1, "a b c\na b c d")]))
    assert plans[0].count(") ReusedExchange") == 4


def test_removed_lines_still_match_later_lines_and_emptied_documents_are_dropped(spark):
    texts = ["a b c\nown", "A b c d\n\nother", "b c d\nown\nown", None, " "]
    docs = with_conflicting_columns(create_docs_df(spark, enumerate(texts)))
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(collect_rows(deduped_df, "doc_id", "text")) == [
        (0, texts[0]),
        (1, "\nother"),
        (3, None),
        (4, " "),
    ]


def test_candidate_pairs_stay_linear_when_near_duplicates_do_not_match_earliest_line(
    spark, monkeypatch
):
    # Synthetic data: each line has one of its first three words replaced, and only matches lines edited at the same position.
    lines = [
        [
            f"own{variant}" if position == variant % 3 else f"w{position}"
            for position in range(9)
        ]
        for variant in range(900)
    ]
    pair_counts = []
    original_candidate_pairs = line_dedup.candidate_pairs

    def spy(*args):
        pairs_df = original_candidate_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(line_dedup, "candidate_pairs", spy)
    deduped_df = drop_repeated_lines(
        create_docs_df(spark, enumerate(map(" ".join, lines)))
    )
    assert sorted(collect_rows(deduped_df, "doc_id")) == [(0,), (1,), (2,)]
    assert sum(pair_counts) < 20 * len(lines)


def test_lines_of_very_different_sizes_are_not_compared(spark, monkeypatch):
    # Synthetic data: the rarest word of a long line also appears as a single-word line.
    common_text = " ".join(f"w{position}" for position in range(60))
    texts = [
        "rare",
        f"rare {common_text}",
        *(
            f"{word} own{variant}"
            for word in common_text.split()
            for variant in range(4)
        ),
    ]
    size_ranges = []
    original_suspects = line_dedup._suspects

    def spy(*args):
        size_range_df = (
            line_dedup._build_prefix_index(*args)
            .groupBy("token")
            .agg(F.max("size") - F.min("size"))
        )
        size_ranges.extend(size_range for _, size_range in collect_rows(size_range_df))
        return original_suspects(*args)

    monkeypatch.setattr(line_dedup, "_suspects", spy)
    mark_repeated_lines(create_docs_df(spark, enumerate(texts)))
    assert max(size_ranges) == 0


def test_lines_at_threshold_match_across_sizes_and_truncated_hash_collisions(spark):
    words_df = spark.range(400_000).selectExpr("concat('c', id) AS word")
    hash_buckets_df = words_df.groupBy(F.shiftright(F.xxhash64("word"), 32)).agg(
        F.collect_list("word").alias("words")
    )
    word_a, word_b = hash_buckets_df.filter("size(words) = 2").first()["words"]
    # Synthetic data: each line is paired with its shortest matching suffix, or with a suffix one word too short to match.
    texts = [f"{word_a} {word_b} x y\n{word_a} {word_b} x\n{word_a}\n{word_b}"]
    for size in range(2, 135):
        for variant in range(4):
            words = [f"s{size}k{variant}w{position}" for position in range(size)]
            pair = [words, words[size // 4 + variant // 2 :]]
            texts.append(
                "\n".join(map(" ".join, reversed(pair) if variant % 2 else pair))
            )
    docs = list(enumerate(texts))
    expected = sum((reference_dedup([doc], 75) for doc in docs), Counter())
    assert (
        collect_row_counts(
            mark_repeated_lines(create_docs_df(spark, docs)),
            "doc_id",
            "removed_lines",
            "deduplicated_text",
        )
        == expected
    )


def test_lines_with_rare_words_are_matched_without_large_joins(spark, monkeypatch):
    # Synthetic data: line pairs on both sides of the threshold, plus filler rows that make their words rare.
    texts = []
    for size in range(2, 135, 3):
        for variant in range(4):
            words = [f"s{size}k{variant}w{position}" for position in range(size)]
            pair = [words, words[size // 4 + variant // 2 :]]
            texts.append(
                "\n".join(map(" ".join, reversed(pair) if variant % 2 else pair))
            )
    docs = list(enumerate(texts))
    filler_df = spark.range(-10_000, 0).select(
        "id", F.lit(" ".join(f"w{position}" for position in range(200)))
    )
    candidate_counts = []
    original_suspects = line_dedup._suspects

    def spy(*args):
        candidates_df = original_suspects(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(line_dedup, "_suspects", spy)
    marked_df = mark_repeated_lines(
        create_docs_df(spark, docs).union(filler_df)
    ).filter("doc_id >= 0")
    expected = sum((reference_dedup([doc], 75) for doc in docs), Counter())
    assert (
        collect_row_counts(marked_df, "doc_id", "removed_lines", "deduplicated_text")
        == expected
    )
    assert candidate_counts == [0]


def test_detects_duplicates_around_blank_lines_and_preserves_session_config(spark):
    docs = list(
        enumerate(["a\n\nb\n", "c\n \t\nd", "\n\ne\nE", "f\r\n\r\na\r\n", "\nb"])
    )
    original_capacity = spark.conf.get(line_dedup.FAST_HASH_MAP_CAPACITY_CONF)
    marked_df = mark_repeated_lines(create_docs_df(spark, docs))
    assert collect_row_counts(
        marked_df, "doc_id", "removed_lines", "deduplicated_text"
    ) == reference_dedup(docs, 75)
    assert spark.conf.get(line_dedup.FAST_HASH_MAP_CAPACITY_CONF) == original_capacity


def test_word_frequency_levels_are_not_inlined_in_plan_or_copied_into_rows(
    spark, monkeypatch
):
    plans = []
    original_summarize_lines = line_dedup._summarize_lines

    def spy(*args):
        lines_df = original_summarize_lines(*args)
        plans.append(get_query_plan(lines_df))
        return lines_df

    monkeypatch.setattr(line_dedup, "_summarize_lines", spy)
    deduped_df = drop_repeated_lines(create_docs_df(spark, [(1, "a b c\na b c d")]))
    assert collect_rows(deduped_df, "text") == [("a b c",)]
    assert max(map(len, plans)) < 100_000
    assert " AS levels#" not in plans[0]
