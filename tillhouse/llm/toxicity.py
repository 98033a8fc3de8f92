"""Score toxicity severity using ordinal regression with a cumulative logit link.

A single weight vector over sparse text features scores each document, and ordered thresholds on that
score give the probability of exceeding each grade. The features are log-scaled counts of words and word
prefixes. Weights are non-negative, so surrounding an insult with benign text cannot lower its score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.corpus import with_struct_fields
from tillhouse.llm.regression import SparseMatrix, fit_cumulative_logit
from tillhouse.llm.scratch import scratch_tables

WORD_PATTERN = re.compile(r"\w+")
PREFIX_LENGTHS = range(3, 10)
# Critical value of the G statistic at p = 0.001.
G_TEST_THRESHOLD = 10.83
# In large samples even ordinary words reach significance, so a term's frequency ratio must also exceed this.
MIN_LIFT = 3


@dataclass(frozen=True)
class SeverityModel:
    """Fitted ordinal model. `thresholds[k]` separates `grades[k]` from the next grade. Grade 0 is non-toxic."""

    weights: Mapping[str, float]
    thresholds: Sequence[float]
    grades: Sequence[int]


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_features: int = 2_000,
    penalty: float = 0.1,
    split_flags: bool = False,
) -> SeverityModel:
    """Fit a severity model to `labels`, which has `doc_id` and a non-negative `grade`.

    Training uses a pseudo-random sample of at most `max_examples` labeled documents and the `max_features`
    terms most significantly associated with grades above 0. For binary labels, `split_flags` derives three
    grades: an initial fit identifies the toxic terms, and flagged documents that score above the median for
    flagged documents are relabeled as severe (grade 2).

    Labels with a null or unknown id or a null grade are ignored. Documents with multiple labels and
    duplicate texts count once, with their highest grade. With fewer than two distinct grades, the model
    always predicts the observed grade, or 0 if there is none.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        examples = materialize(_sample_examples(docs, labels, max_examples))
        grade_counts = dict(examples.groupBy("grade").count().collect())
        if len(grade_counts) < 2:
            return SeverityModel({}, [], [*grade_counts] or [0])
        terms = _select_discriminative_terms(examples, grade_counts, max_features)
        features, grades, counts = _build_design_matrix(examples, terms)

    if split_flags:
        grades = _split_by_abuse(features, (grades > 0).astype(int), counts, penalty)
    unique_grades, levels = np.unique(grades, return_inverse=True)
    weights, thresholds = fit_cumulative_logit(features, levels, counts, penalty)
    nonzero_weights = {
        term: float(weight) for term, weight in zip(terms, weights) if weight > 0
    }
    return SeverityModel(nonzero_weights, thresholds.tolist(), unique_grades.tolist())


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add `expected_severity`, `grade`, `toxic_probability` and `toxic`, computed from each row's full text.

    `grade` is the median predicted grade, `toxic_probability` is P(grade > 0), and `toxic` is true when that
    exceeds 0.5. Null text is treated as empty and gets the lowest possible score. Rows are scored
    independently, without a shuffle. Existing columns with these names are overwritten, and empty input
    produces empty output.
    """
    featurize = _make_featurizer(model.weights)

    def score_text(text: str) -> float:
        return math.fsum(
            model.weights[term] * value for term, value in featurize(text).items()
        )

    score = apply_text_udf(score_text, "double")
    exceedance_probs = [
        1 / (1 + F.exp(threshold - score)) for threshold in model.thresholds
    ]
    min_grade = model.grades[0]
    grade_gaps = np.diff(model.grades).tolist()
    toxic_prob = (
        exceedance_probs[0]
        if exceedance_probs and min_grade == 0
        else F.lit(float(min_grade > 0))
    )
    record = F.struct(
        sum(
            (gap * prob for gap, prob in zip(grade_gaps, exceedance_probs)),
            F.lit(float(min_grade)),
        ).alias("expected_severity"),
        sum(
            (
                gap * (prob > 0.5).cast("int")
                for gap, prob in zip(grade_gaps, exceedance_probs)
            ),
            F.lit(min_grade),
        ).alias("grade"),
        toxic_prob.alias("toxic_probability"),
        (toxic_prob > 0.5).alias("toxic"),
    )
    return with_struct_fields(docs, record)


def _count_terms(words: list[str]) -> Counter[str]:
    """Count words and their prefixes (marked with `*`). Prefixes generalize to word forms unseen in training."""
    counts = Counter(words)
    for length in PREFIX_LENGTHS:
        words = [word for word in words if len(word) > length]
        counts.update([word[:length] + "*" for word in words])
    return counts


def _distinct_terms(text: str) -> list[str]:
    return list(_count_terms(list(set(WORD_PATTERN.findall(text.lower())))))


def _make_featurizer(vocabulary: Iterable[str]) -> Callable[[str], dict[str, float]]:
    """Return a function that extracts a text's features, prefiltering the many words that match no known prefix."""
    terms = set(vocabulary)
    min_prefix_length = PREFIX_LENGTHS[0]
    prefixes = {term[:min_prefix_length] for term in terms}

    def featurize(text: str) -> dict[str, float]:
        counts = _count_terms(
            [
                word
                for word in WORD_PATTERN.findall(text.lower())
                if word[:min_prefix_length] in prefixes
            ]
        )
        return {term: 1 + math.log2(counts[term]) for term in counts.keys() & terms}

    return featurize


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    max_grades = (
        labels.select("doc_id", F.col("grade").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .max("grade")
    )
    sampled_labels = (
        max_grades.toDF("doc_id", "grade")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labeled_texts = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    deduplicated = labeled_texts.groupBy("doc_id", "grade").agg(
        F.min("text").alias("text")
    )
    return deduplicated.groupBy("text").agg(F.max("grade").alias("grade"))


def _select_discriminative_terms(
    examples: DataFrame, grade_counts: Mapping[int, int], max_features: int
) -> list[str]:
    """Select terms that are overrepresented above the lowest grade, by lift and Dunning's G-test."""
    min_grade = min(grade_counts)
    total = sum(grade_counts.values())
    n_low = grade_counts[min_grade]
    n_high = total - grade_counts[min_grade]
    terms = F.explode(apply_text_udf(_distinct_terms, "array<string>")).alias("term")
    is_high = F.col("grade") > min_grade
    term_counts = examples.select("grade", terms).groupBy("term")
    term_counts = term_counts.agg(
        F.count_if(is_high).alias("high"), F.count_if(~is_high).alias("low")
    )

    def g_contribution(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0)

    high_count = F.col("high")
    low_count = F.col("low")
    term_rate = (high_count + low_count) / total
    g_statistic = sum(
        g_contribution(observed, group_size * term_rate)
        + g_contribution(group_size - observed, group_size * (1 - term_rate))
        for observed, group_size in ((high_count, n_high), (low_count, n_low))
    )
    significant_terms = term_counts.filter(
        (high_count * n_low > MIN_LIFT * low_count * n_high)
        & (g_statistic > G_TEST_THRESHOLD)
    )
    top_terms = (
        significant_terms.select("term", g_statistic.alias("strength"))
        .orderBy(F.desc("strength"), "term")
        .limit(max_features)
    )
    return _drop_redundant_prefixes(dict(top_terms.collect()))


def _drop_redundant_prefixes(term_scores: Mapping[str, float]) -> list[str]:
    """Drop prefixes that score no higher than a term extending them, since they would only add false positives."""
    redundant_prefixes = {
        prefix
        for term, score in term_scores.items()
        for prefix in _count_terms([term.rstrip("*")])
        if prefix.endswith("*") and term_scores.get(prefix, 0) <= score
    }
    return [term for term in term_scores if term not in redundant_prefixes]


def _build_design_matrix(
    examples: DataFrame, terms: list[str]
) -> tuple[SparseMatrix, np.ndarray, np.ndarray]:
    """Return the distinct feature rows, their grades and the number of examples each row represents."""
    term_indices = {term: i for i, term in enumerate(terms)}
    featurize = _make_featurizer(terms)

    def to_sparse_row(text: str) -> list[tuple[int, float]]:
        return sorted(
            (term_indices[term], value) for term, value in featurize(text).items()
        )

    featurized = examples.select(
        "grade",
        apply_text_udf(to_sparse_row, "array<struct<place:int,value:float>>").alias(
            "cells"
        ),
    )
    table = (
        featurized.groupBy("grade", "cells").count().orderBy("grade", "cells").toArrow()
    )
    sparse_rows = table["cells"].combine_chunks()
    columns, values = (field.to_numpy() for field in sparse_rows.flatten().flatten())
    matrix = SparseMatrix(
        sparse_rows.value_parent_indices().to_numpy(),
        columns,
        values,
        (len(table), len(terms)),
    )
    return matrix, table["grade"].to_numpy(), table["count"].to_numpy()


def _split_by_abuse(
    features: SparseMatrix, flags: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    weights, _ = fit_cumulative_logit(features, flags, counts, penalty)
    scores = features.times(weights)
    return flags * (1 + (scores > np.median(np.repeat(scores, counts * flags))))
