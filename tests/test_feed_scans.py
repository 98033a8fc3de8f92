"""Tests that a streaming query over multiple sources reads each input row only once."""

from __future__ import annotations

import pytest

from tests.chains import DEFAULT_DATE, SMALL_TABLES
from tests.support import (
    SimulatedJobFailure,
    append_extract_file,
    collect_row_counts,
    write_extracts,
)
from tillhouse.runtime import spool, spooled
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.folders import AppendOnlyFolder
from tillhouse.streaming.feeds import StreamingLoader, await_completion


def test_multi_source_batch_is_read_once_and_retains_invalid_rows(
    spark, loaded, tmp_path
):
    # The invalid rows are synthetic test data.
    lines = [
        ("OR7", "PR1", None, 1, DEFAULT_DATE),
        ("OR7", None, 2, 1, DEFAULT_DATE),
        ("OR8", "PR1", 3, 1, DEFAULT_DATE),
    ]
    lines += [(None,) * 5]
    headers = [("OR7", "2024-05-02", "CU1"), ("OR8", "2024-05-02", None)]
    folder = write_extracts(
        tmp_path / "extracts",
        {**SMALL_TABLES, "order_lines": lines * 2, "order_headers": []},
    )
    loader = StreamingLoader(loaded, Extracts(spark, folder))

    def run_and_count_input_rows() -> int:
        query = loader.follow("order_lines", "order_headers", "customer_changes")
        await_completion(query)
        return sum(progress["numInputRows"] for progress in query.recentProgress)

    input_row_counts = [run_and_count_input_rows()]
    append_extract_file(folder, "order_headers", headers * 2)
    input_row_counts.append(run_and_count_input_rows())

    states_df = loader.line_states().filter("order_code IS NULL OR order_code > 'OR6'")
    assert collect_row_counts(
        states_df, "order_code", "product_code", "quantity", "status"
    ) == {
        ("OR7", "PR1", None, "loaded"): 1,
        ("OR7", None, 2, "no_product"): 1,
        ("OR8", "PR1", 3, "no_customer"): 1,
        (None, None, None, "no_order"): 1,
    }
    assert input_row_counts == [2 * len(lines), 2 * len(headers)]


def test_spooled_removes_only_its_own_files_even_on_failure(spark):
    retained_df = spool(spark.range(2))
    with pytest.raises(SimulatedJobFailure), spooled(spark.range(3)) as spooled_df:
        folder = AppendOnlyFolder(spark, spooled_df.inputFiles()[0].rpartition("/")[0])
        assert folder.exists() and spooled_df.count() == 3
        raise SimulatedJobFailure
    assert not folder.exists() and retained_df.count() == 2
