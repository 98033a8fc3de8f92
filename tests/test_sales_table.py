from __future__ import annotations

from tests.support import collect_rows, get_shuffled_columns, shuffles_before_writing
from tillhouse.plans.backfills import append_fact_sales


def test_sales_append_and_listing_do_not_shuffle_derived_columns(
    cluster_like, small_dir
):
    with shuffles_before_writing("fact_sales") as shuffles:
        listing_df = append_fact_sales(cluster_like, small_dir)
    assert shuffles and not any(
        "amount" in columns or "date_key" in columns for columns in shuffles
    )
    assert not any(
        "fact_order_id" in columns for columns in get_shuffled_columns(listing_df)
    )
    assert set(
        collect_rows(listing_df.selectExpr("amount = quantity * unit_price"))
    ) == {(True,)}
