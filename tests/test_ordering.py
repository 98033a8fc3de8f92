from __future__ import annotations

from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows
from tillhouse.operators import paging
from tillhouse.operators.ordering import number_rows
from tillhouse.operators.paging import Report

SORT_KEYS = ["-score", "id"]
SORTED_IDS = sorted(range(1_003), key=lambda row_id: (-(row_id % 7), row_id))


@pytest.fixture
def scored(cluster_like):
    return cluster_like.range(1_003, numPartitions=5).withColumn(
        "score", F.col("id") % 7
    )


def test_rows_are_numbered_across_range_partitions(scored):
    numbered_df, total_rows = number_rows(
        scored, SORT_KEYS, "place", running_totals={"so_far": "score"}
    )

    assert total_rows == 1_003
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    expected = zip(
        range(1, 1_004), SORTED_IDS, accumulate(row_id % 7 for row_id in SORTED_IDS)
    )
    assert sorted(collect_rows(numbered_df, "place", "id", "so_far")) == list(expected)


def test_running_totals_preserve_decimal_precision(scored):
    large_decimals_df = scored.withColumn(
        "money", F.lit(Decimal("1" + "0" * 30 + ".01"))
    )
    numbered_df = number_rows(
        large_decimals_df, SORT_KEYS, "place", running_totals={"so_far": "money"}
    ).rows
    assert numbered_df.agg(F.max("so_far")).first()[0] == Decimal(
        "1003" + "0" * 28 + "10.03"
    )


def test_tied_rows_get_unique_row_numbers(scored):
    numbered_df = number_rows(scored.select("score"), ["score"], "place").rows
    assert sorted(
        row_number for (row_number,) in collect_rows(numbered_df, "place")
    ) == list(range(1, 1_004))


def test_concatenated_pages_match_full_report(scored, monkeypatch):
    monkeypatch.setattr(paging, "TOP_K_DEPTH", 200)
    pages = [
        Report(scored, SORT_KEYS).page(page_number, 200) for page_number in range(1, 7)
    ]

    assert {(page.total_rows, page.total_pages) for page in pages} == {(1_003, 6)}
    all_rows = [
        row for page in pages for row in collect_rows(page.to_frame(), "position", "id")
    ]
    assert all_rows == list(enumerate(SORTED_IDS, start=1))


def test_all_pages_assigns_page_and_row_numbers(scored):
    pages_df = Report(scored, SORT_KEYS).all_pages(200)
    expected = [
        (index // 200 + 1, index % 200 + 1, row_id)
        for index, row_id in enumerate(SORTED_IDS)
    ]
    assert sorted(collect_rows(pages_df, "page", "row_in_page", "id")) == expected


def test_out_of_range_page_is_clamped_to_last_page(scored):
    assert Report(scored, SORT_KEYS, hidden=("score",)).page(
        2_000_000_000
    ).to_dict() == {
        "columns": ["id"],
        "rows": [{"id": row_id} for row_id in SORTED_IDS[-3:]],
        "page": 11,
        "page_size": 100,
        "total_rows": 1_003,
        "total_pages": 11,
    }


def test_empty_report_has_one_page_and_preserves_columns(scored):
    page = Report(scored.filter("id < 0"), SORT_KEYS).page(4).to_dict()
    assert (page["columns"], page["rows"], page["page"], page["total_pages"]) == (
        ["id", "score"],
        [],
        1,
        1,
    )


@pytest.mark.parametrize(("number", "size"), [(0, 10), (1, 0), (1, 201)])
def test_page_rejects_invalid_number_or_size(scored, number, size):
    with pytest.raises(ValueError, match="page"):
        Report(scored, SORT_KEYS).page(number, size)


def test_all_pages_rejects_invalid_page_size(scored):
    with pytest.raises(ValueError, match="page size"):
        Report(scored, SORT_KEYS).all_pages(201)
