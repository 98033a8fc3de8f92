from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.brute_force import split_words
from tests.llm.corpora import (
    create_docs_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_row_counts, get_query_plan, collect_rows
from tillhouse.llm.corpus import read_table
from tillhouse.llm.jobs import quality_verdicts
from tillhouse.llm.quality_rules import QualityRule, assess_quality, drop_low_quality

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "A ", "b\n", "#|", "\n", "\r\n", " ", "😀\t"]
    docs = [(100 + i, "".join(rng.choices(fragments, k=i % 60))) for i in range(300)]
    docs += [
        *edge_case_documents(),
        (11, "a " * 50_000),
        (12, "a " * 5),
        (13, "a " * 6),
    ]
    assessed_df = assess_quality(with_conflicting_columns(create_docs_df(spark, docs)))
    assert collect_row_counts(assessed_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in docs
    )


def test_each_rule_flags_only_its_own_violation(spark):
    clean_text = generate_text(random.Random(2), 100)
    invalid_text_by_rule = {
        "length": "the short text",
        "repeated_words": f"{clean_text} {clean_text}",
        "word_length": clean_text + " x" + "y" * 2_000,
        "symbols": clean_text + " " + "#" * 11,
        "capitals": clean_text[:200].upper(),
        "stop_words": " ".join(word for word in clean_text.split() if len(word) > 4),
        "repeated_lines": clean_text + "\nhome" * 4,
        "line_length": clean_text.replace(" ", "\n"),
    }
    assessed_df = assess_quality(
        create_docs_df(spark, enumerate([clean_text, *invalid_text_by_rule.values()]))
    )
    assert collect_rows(assessed_df, "broken_rules", "kept") == [
        ((), True),
        *[((name,), False) for name in invalid_text_by_rule],
    ]


def test_bounds_are_inclusive_and_valid_rows_are_unchanged(spark):
    docs_df = with_conflicting_columns(
        create_docs_df(
            spark, [(size, "a " * size) for size in range(6)] + [(None, None)]
        )
    )
    valid_df = drop_low_quality(
        docs_df, [QualityRule("length", "n_words", at_least=2, at_most=4)]
    )
    assert collect_row_counts(valid_df) == collect_row_counts(
        docs_df.filter("doc_id BETWEEN 2 AND 4")
    )
    assert drop_low_quality(docs_df, []).count() == 7


def test_verdicts_match_quality_labels_in_a_single_projection(spark, generated_dir):
    verdicts_df = quality_verdicts(spark, generated_dir)
    assert not re.search("Exchange|Generate|Python", get_query_plan(verdicts_df))
    assert verdicts_df.filter(
        "base_failed != (n_words < 10 OR 100 * n_repeat_words > 20 * n_words)"
    ).isEmpty()
    confusion_matrix = collect_row_counts(
        verdicts_df.join(read_table(spark, generated_dir, "labels"), "doc_id"),
        "quality",
        "kept",
    )
    assert confusion_matrix[0, True] == 0
    assert confusion_matrix[1, False] < 0.05 * confusion_matrix[1, True]
