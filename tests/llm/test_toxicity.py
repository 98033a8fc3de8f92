"""Tests for toxicity severity scoring. The insults are synthetic test data."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_docs_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_row_counts, collect_rows
from tillhouse.llm.corpus import read_table
from tillhouse.llm.regression import SparseMatrix, fit_cumulative_logit
from tillhouse.llm.toxicity import fit_severity, score_severity

INSULTS_BY_GRADE = {0: "", 1: "dingle", 2: "grobnitz", 4: "zarfwump"}


def create_grades_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, grade int")


def test_fit_recovers_weights_and_thresholds_from_simulated_data():
    rng = np.random.default_rng(0)
    weights = [2.0, 1.0, 0.5, 0.0]
    thresholds = [0.5, 1.5, 3.0]
    features = rng.random((30_000, 4)) < 0.4
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=30_000))
    matrix = SparseMatrix(*features.nonzero(), np.ones(features.sum()), features.shape)
    fitted_params = fit_cumulative_logit(matrix, levels, np.ones(30_000), penalty=0.1)
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.07
    )


def test_predicts_grades_for_held_out_documents(spark):
    rng = random.Random(7)
    grades = {100 + i: rng.choice([0, 0, *INSULTS_BY_GRADE]) for i in range(600)}
    rows = [
        (doc_id, f"{generate_text(rng, 30)} {INSULTS_BY_GRADE[grade]}!")
        for doc_id, grade in grades.items()
    ]
    long_toxic_doc = (99, f"{generate_text(rng, 20_000)} ZARFWUMP")
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [*rows, long_toxic_doc, *edge_case_documents()])
    )
    labels = [
        *list(grades.items())[:400] * 2,
        (None, 4),
        (1, 4),
        (2, None),
        (8, 0),
        (-5, 4),
    ]

    scored_rows = score_severity(
        docs_df, fit_severity(docs_df, create_grades_df(spark, labels))
    ).collect()

    assert len(scored_rows) == docs_df.count()
    for row in scored_rows:
        grade = {**grades, 99: 4}.get(row.doc_id, 0)
        assert (row.grade, row.toxic) == (grade, grade > 0)
        assert row.expected_severity == pytest.approx(grade, abs=0.2)


@pytest.mark.parametrize("grades", [[], [0, 0], [2, 2]])
def test_severity_is_constant_with_fewer_than_two_distinct_grades(spark, grades):
    docs_df = create_docs_df(spark, enumerate(["one text", "another text", None]))
    scored_df = score_severity(
        docs_df, fit_severity(docs_df, create_grades_df(spark, enumerate(grades)))
    )
    assert (
        collect_rows(scored_df, "expected_severity") == [(max(grades, default=0),)] * 3
    )


def test_predicts_base_rate_without_informative_terms(spark):
    docs_df = create_docs_df(spark, enumerate(["one", "two", "three", "four"]))
    scored_df = score_severity(
        docs_df,
        fit_severity(
            docs_df, create_grades_df(spark, enumerate([0, 0, 0, 1])), split_flags=True
        ),
    )
    assert [row.toxic_probability for row in scored_df.collect()] == pytest.approx(
        [0.25] * 4
    )


def test_binary_labels_are_split_into_grades_and_generalise_to_held_out_documents(
    spark, data_root
):
    docs_df, labels_df = (
        read_table(spark, data_root / "sf0.1", name) for name in ("documents", "labels")
    )
    flags_df = labels_df.select("doc_id", F.col("toxic").alias("grade"))
    is_held_out = F.col("doc_id") % 3 == 0
    model = fit_severity(docs_df, flags_df.filter(~is_held_out), split_flags=True)

    # Some low-quality documents labelled toxic have lost all their abusive words, so only intact ones are detectable.
    intact_labels_df = labels_df.filter(
        is_held_out & F.expr("quality = 1 OR toxic = 0")
    )
    held_out_df = docs_df.join(
        intact_labels_df.selectExpr("doc_id", "toxic AS flag"), "doc_id"
    )
    confusion_matrix = collect_row_counts(
        score_severity(held_out_df, model), "flag", "toxic"
    )
    assert model.grades == [0, 1, 2]
    assert confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.005 * confusion_matrix[0, False]
