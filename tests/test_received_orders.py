"""Tests for how a streaming feed stores incoming orders. All orders are synthetic test data."""

from __future__ import annotations

import datetime
from collections import Counter

from tests.support import collect_row_counts, plans_of_actions, write_extracts
from tillhouse.sources.extracts import Extracts
from tillhouse.streaming.batches import apply_batch
from tillhouse.streaming.tables import RECEIVED_ORDERS

DAY = datetime.date(2024, 1, 6)
FIRST_BATCH = [
    ("OR1", str(DAY), "CU1"),
    ("OR1", str(DAY), "CU1"),
    ("OR2", str(DAY), ""),
    ("", str(DAY), "CU3"),
]


def apply_order_batch(warehouse, extract_dir, rows):
    """Apply an order micro-batch with a known row count and return a Counter of the stored orders.

    Empty codes in ``rows`` are converted to null.
    """
    sources = Extracts(
        warehouse.spark, write_extracts(extract_dir, {"order_headers": rows})
    )
    headers_df = sources["order_headers"].replace("", None)
    warehouse.create([RECEIVED_ORDERS])
    apply_batch(
        warehouse, sources, {"order_headers": headers_df}, {"order_headers": len(rows)}
    )
    return collect_row_counts(
        warehouse.table(RECEIVED_ORDERS).read(),
        "order_code",
        "order_date",
        "customer_code",
    )


def test_first_batch_is_stored_without_checkpoint(spark, warehouse, tmp_path):
    with plans_of_actions(spark, "checkpoint") as plans:
        apply_order_batch(warehouse, tmp_path / "first", FIRST_BATCH)
    assert len(plans) == 0


def test_keeps_first_order_version_with_empty_batches_duplicates_and_nulls(
    warehouse, tmp_path
):
    assert not apply_order_batch(warehouse, tmp_path / "empty", [])
    assert warehouse.table(RECEIVED_ORDERS).is_blank()
    expected = Counter([("OR1", DAY, "CU1"), ("OR2", DAY, None), (None, DAY, "CU3")])
    assert apply_order_batch(warehouse, tmp_path / "first", FIRST_BATCH * 2) == expected
    next_batch = [("OR1", str(DAY), "CU9"), ("OR4", str(DAY), "CU4")]
    assert apply_order_batch(
        warehouse, tmp_path / "later", next_batch
    ) == expected + Counter([("OR4", DAY, "CU4")])
