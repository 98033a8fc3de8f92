from __future__ import annotations

from tests.support import get_shuffled_columns
from tillhouse.streaming import batches
from tillhouse.streaming.tables import PENDING_LINES


def test_batch_shuffles_order_lines_twice_without_customer_names(
    cluster_like, loaded, small, monkeypatch
):
    shuffles = []
    original_materialize = batches.materialize

    def materialize_spy(df):
        shuffles.extend(get_shuffled_columns(df))
        return original_materialize(df)

    monkeypatch.setattr(batches, "materialize", materialize_spy)
    loaded.create([PENDING_LINES])
    initial_count = loaded.fact_sales.read().count()
    batches.load_sales_facts(loaded, small["order_headers"], small["order_lines"])

    assert loaded.fact_sales.read().count() == initial_count
    assert (
        sum("unit_price" in columns or "first#" in columns for columns in shuffles) == 2
    )
    assert not any("customer_name" in columns for columns in shuffles)
