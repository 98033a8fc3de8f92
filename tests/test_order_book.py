from __future__ import annotations

import datetime

import pytest

from tests.chains import SMALL_TABLES
from tests.support import collect_rows, stopping_while_writing, write_extracts
from tillhouse.plans.order_book import OrderBook
from tillhouse.sources.extracts import Extracts

LOAD_TIME = datetime.datetime(2025, 2, 1)

# Synthetic intake rows; the last one is intentionally malformed.
INTAKE_ROWS = [
    (1, "OR1", "2025-01-01", "CU4", "PR1", "7", "1", None),
    (2, "NEW", "2025-01-02", "CU1", "PR1", "1", "2.5", None),
    (3, "NEW", "2025-01-03", "CU2", "PR1", "2", "2.5", None),
    (4, "NEW", "2025-01-04", "CU3", "PR2", "3", "0", "2025-01-04 10:00"),
    (5, "NEW", "2025-02-30", "cu1", "PR2", " 1", "1", None),
]
RESULT_COLUMNS = ("order_code", "product_code", "quantity", "customer_code")


@pytest.fixture
def sources(spark, tmp_path):
    return Extracts(
        spark,
        write_extracts(
            tmp_path / "extracts", {**SMALL_TABLES, "order_intake": INTAKE_ROWS}
        ),
    )


@pytest.fixture
def book(spark, tmp_path, sources):
    order_book = OrderBook(spark, str(tmp_path / "book"))
    order_book.start_from(sources)
    return order_book


def test_append_recovers_from_interruption_and_is_idempotent(book, sources):
    rows_before = collect_rows(book.order_lines(), *RESULT_COLUMNS)
    with stopping_while_writing("order_lines"):
        book.append_intake(sources, LOAD_TIME)

    def append_and_get_outcomes():
        book.start_from(sources)
        return [
            row[1]
            for row in sorted(collect_rows(book.append_intake(sources, LOAD_TIME)))
        ]

    assert append_and_get_outcomes() == [
        "existing",
        "appended",
        "repeat",
        "appended",
        "rejected",
    ]
    assert append_and_get_outcomes() == ["existing"] * 4 + ["rejected"]
    appended_rows = [("NEW", "PR1", 1, "CU1"), ("NEW", "PR2", 3, "CU1")]
    assert sorted(collect_rows(book.order_lines(), *RESULT_COLUMNS)) == sorted(
        rows_before + appended_rows
    )
    rejection_reason = "customer_code: unknown; order_date: format; quantity: format"
    assert collect_rows(book.quarantine.read()) == [
        (*INTAKE_ROWS[-1], rejection_reason)
    ]


def test_reload_replaces_only_target_batch(book, sources):
    unaffected_rows = [
        row
        for row in collect_rows(book.order_lines(), *RESULT_COLUMNS)
        if row[0] != "OR1"
    ]
    with stopping_while_writing("order_lines"):
        book.reload_batch(sources, "OR1")

    for _ in range(2):
        book.reload_batch(sources, "OR1")
        assert sorted(collect_rows(book.order_lines(), *RESULT_COLUMNS)) == sorted(
            [("OR1", "PR1", 7, "CU4"), *unaffected_rows]
        )


def test_reload_does_not_rewrite_other_partitions(book, sources):
    files_before = set(book.lines.read().inputFiles())
    book.reload_batch(sources, "NE")
    assert files_before < set(book.lines.read().inputFiles())


def test_reload_rejects_empty_prefix(book, sources):
    with pytest.raises(ValueError, match="every order"):
        book.reload_batch(sources, "")
