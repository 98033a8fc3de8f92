from __future__ import annotations

import inspect

from tests.llm.corpora import create_docs_df
from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_table
from tillhouse.llm.spot_signatures import fingerprint_documents, match_documents
from tillhouse.runtime import map_concurrently

JOBS = [
    job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
]


def matched_fingerprints(spark, folder):
    return match_documents(
        fingerprint_documents(read_table(spark, folder, "documents"))
    )


def test_jobs_return_empty_results_for_empty_tables(spark, tmp_path):
    for table, column_names in {
        "documents": "doc_id text source",
        "labels": "doc_id toxic",
        "pages": "page_id url",
    }.items():
        create_docs_df(spark, [], column_names).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert (
        map_concurrently(
            spark,
            lambda job: job(spark, tmp_path).collect(),
            [*JOBS, matched_fingerprints],
        )
        == [[]] * 10
    )
