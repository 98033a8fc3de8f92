from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.brute_force import split_words
from tests.llm.corpora import (
    create_docs_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


@pytest.fixture
def outputs(monkeypatch):
    """Capture the output columns and rows of each stage during a pipeline run."""
    stage_outputs = {}

    def wrap_stage(name, stage):
        def run_stage(spark, docs, sf_dir):
            result_df = stage(spark, docs, sf_dir)
            stage_outputs[name] = result_df.columns, result_df.collect()
            return result_df

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return stage_outputs


def test_each_stage_processes_previous_stage_output(spark, tmp_path, outputs):
    rng = random.Random(9)
    footer = generate_text(rng, 12)
    clean_texts = {100 + index: generate_text(rng, 90) for index in range(60)}
    first_doc_words = clean_texts[100].split()
    rewrapped_text = "\n".join(
        " ".join(first_doc_words[start : start + 30]) for start in (0, 30, 60)
    )
    docs_to_drop = [
        (200, "buy | " * 50),
        (201, clean_texts[101]),
        (202, rewrapped_text),
    ]
    texts = (
        [(doc_id, f"{text}\n{footer}") for doc_id, text in clean_texts.items()]
        + docs_to_drop
        + edge_case_documents()
    )
    rows = [
        (doc_id, text, None, ["a", "b", None][index % 3])
        for index, (doc_id, text) in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, rows, "doc_id text lang source").withColumn(
            "n_chars", F.lit(None).cast("long")
        )
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    layout_df = corpus_pipeline.run(spark, str(tmp_path))

    assert [columns for columns, _ in outputs.values()][:4] == [docs.columns] * 4
    filtered_rows, line_deduped_rows, doc_deduped_rows, mixed_rows, _ = (
        rows for _, rows in outputs.values()
    )
    for rows, retained_ids in (
        (filtered_rows, {201, 202}),
        (line_deduped_rows, {202}),
        (doc_deduped_rows, set()),
    ):
        assert {row.doc_id for row in rows} & {
            *clean_texts,
            1,
            2,
            3,
            200,
            201,
            202,
        } == clean_texts.keys() | retained_ids
    assert [row.doc_id for row in line_deduped_rows if footer in row.text] == [100]
    assert all(row.n_chars == len(row.text) for row in line_deduped_rows)
    assert len({(row.doc_id, row.text) for row in doc_deduped_rows}) == len(
        doc_deduped_rows
    )
    assert set(mixed_rows) <= set(doc_deduped_rows)
    assert max(Counter(mixed_rows).values()) == 3
    assert all(split_words(row.text) for row in mixed_rows)
    assert Counter(
        collect_rows(layout_df.filter("token_start = 0"), "doc_id")
    ) == Counter((row.doc_id,) for row in mixed_rows)


def test_empty_input_produces_no_batches(spark, tmp_path):
    create_docs_df(spark, [], "doc_id text lang source").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
