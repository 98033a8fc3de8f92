"""Run every built-in job on generated, edge-case and empty extracts, comparing with its plain SQL where available."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import arrow_to_tuples, run_duckdb_query
from tillhouse.jobs import discover_jobs
from tillhouse.plain_sql import has_plain_sql, load_plain_sql

JOBS = discover_jobs()
DATA_DIR_FIXTURES = ("generated_dir", "awkward_dir", "empty_dir")
UNORDERED_REPORT_PREFIXES = ("answer_", "cuboid_", "pivot_", "export_")


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected jobs concurrently, since running them one at a time would leave most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job"
    ]
    folders = {
        case["folder"]: request.getfixturevalue(case["folder"]) for case in cases
    }

    def run_job(name, folder):
        return JOBS[name](spark, folders[folder]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_job(request, results, name, folder):
    job = JOBS[name]
    actual = results[name, folder].result()
    if not has_plain_sql(job):
        assert (actual.num_rows == 0) == (folder == "empty_dir")
        return

    expected = run_duckdb_query(request.getfixturevalue(folder), load_plain_sql(job))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert Counter(arrow_to_tuples(actual)) == Counter(arrow_to_tuples(expected))
    if job.__module__ == "tillhouse.reports.jobs" and not name.startswith(
        UNORDERED_REPORT_PREFIXES
    ):
        assert arrow_to_tuples(actual) == arrow_to_tuples(expected)


def test_every_job_has_a_docstring():
    assert [name for name, job in JOBS.items() if not job.__doc__] == []
