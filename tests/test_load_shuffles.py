from __future__ import annotations

from tests.support import shuffles_before_writing
from tillhouse.plans import loads


def test_incremental_load_shuffles_order_lines_only_by_product_order_and_month(
    cluster_like, loaded, small
):
    with shuffles_before_writing("fact_sales") as shuffles:
        loads.load_sales(loaded, small)
    assert (
        sum("unit_price" in columns or "first#" in columns for columns in shuffles) == 3
    )
