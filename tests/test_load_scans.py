"""Loads must avoid extra table scans for counts or IDs and must not recompute intermediate results."""

from __future__ import annotations

from tests.chains import DEFAULT_DATE, SMALL_TABLES
from tests.support import (
    collect_row_counts,
    plans_of_actions,
    collect_rows,
    write_extracts,
)
from tillhouse.operators.frames import estimate_row_count
from tillhouse.plans import loads
from tillhouse.sources.extracts import Extracts


def test_fact_loads_do_not_scan_for_row_counts_or_ids(spark, loaded, small_later):
    with plans_of_actions(spark, "count", "collect") as plans:
        loads.load_sales(loaded, small_later)
        loads.load_stock(loaded, small_later)
    assert plans == []
    ids = collect_rows(loaded.fact_inventory.read(), "fact_inventory_id")
    assert len(set(ids)) == 4
    assert loaded.fact_inventory.next_id() == max(ids)[0] + 1


def test_reads_reuse_scan_until_rows_are_appended(loaded, small, small_later):
    before_df = loaded.fact_inventory.read()
    loads.load_stock(loaded, small)
    assert loaded.fact_inventory.read().sameSemantics(before_df)
    loads.load_stock(loaded, small_later)
    assert not loaded.fact_inventory.read().sameSemantics(before_df)


def test_surrogate_key_assignment_does_not_recompute_change_detection_join(
    spark, loaded, small_later
):
    with plans_of_actions(spark, "checkpoint") as plans:
        loads.load_stores(loaded, small_later)
    assert ["Join" in plan for plan in plans if "rangepartitioning" in plan] == [False]
    assert (4, "ST0") in collect_rows(
        loaded.dim_store.read(), "store_key", "store_code"
    )


def test_row_count_estimate_is_upper_bound_and_scales_with_file_size(spark, data_root):
    for table in ("order_lines", "stock_counts"):
        small_df, large_df = (
            Extracts(spark, data_root / scale)[table] for scale in ("sf0.01", "sf0.1")
        )
        assert (
            small_df.count()
            <= estimate_row_count(small_df)
            < large_df.count()
            <= estimate_row_count(large_df)
        )
    assert estimate_row_count(spark.range(7)) == 7
    assert estimate_row_count(small_df.union(small_df)) == 2 * small_df.count()


def test_load_is_idempotent_with_empty_input_nulls_and_duplicates(
    spark, warehouse, empty_dir, tmp_path
):
    # The malformed rows are synthetic test data.
    order_lines = [
        ("OR1", "PR1", None, 5, DEFAULT_DATE),
        ("OR1", None, 1, 5, DEFAULT_DATE),
        (None, "PR1", 1, 5, DEFAULT_DATE),
    ]
    stock_counts = [
        ("ST1", "PR1", None, DEFAULT_DATE),
        ("ST1", None, 1, DEFAULT_DATE),
        (None, "PR1", 1, DEFAULT_DATE),
    ]
    malformed_dir = write_extracts(
        tmp_path / "odd",
        {
            **SMALL_TABLES,
            "order_lines": order_lines * 2,
            "stock_counts": stock_counts * 2,
        },
    )

    loads.load_warehouse(warehouse, Extracts(spark, empty_dir))
    assert warehouse.fact_sales.is_blank() and warehouse.fact_sales.next_id() == 1
    for _ in range(2):
        loads.load_warehouse(warehouse, Extracts(spark, malformed_dir))

    assert collect_row_counts(
        warehouse.fact_sales.read(), "order_code", "product_key", "quantity"
    ) == {("OR1", 1, None): 1}
    assert collect_row_counts(
        warehouse.fact_inventory.read(), "store_key", "product_key", "on_hand"
    ) == {(1, 1, None): 1}
    assert collect_rows(warehouse.fact_sales.read(), "fact_order_id") == [
        (warehouse.fact_sales.next_id() - 1,)
    ]
