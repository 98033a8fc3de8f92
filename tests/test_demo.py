from __future__ import annotations

from pyspark.sql import functions as F

from tests.support import collect_row_counts, collect_rows
from tillhouse.plans.integration import IntegrationLayer
from tillhouse.sources.demo import DemoChain

CHAIN = DemoChain(orders=3_000, two_line_orders=500, products=2)


def test_demo_tables_pass_validation(spark, tmp_path):
    validation_df = IntegrationLayer(spark, str(tmp_path)).rebuild_if_valid(
        CHAIN.sources(spark)
    )
    row_counts = dict(
        collect_rows(validation_df.filter("published"), "table_name", "rows_checked")
    )
    assert {
        "order_headers": 3_000,
        "order_lines": 3_500,
        "stock_counts": 40,
        "offices": 5,
    }.items() <= row_counts.items()


def test_values_span_their_ranges_and_are_deterministic_per_seed(spark):
    lines_df = CHAIN.sources(spark)["order_lines"]
    assert collect_rows(lines_df.agg(F.min("quantity"), F.max("quantity"))) == [(1, 10)]
    assert collect_row_counts(lines_df) == collect_row_counts(
        CHAIN.sources(spark)["order_lines"]
    )
    assert collect_row_counts(lines_df) != collect_row_counts(
        DemoChain(3_000, 500, products=2, seed=1).sources(spark)["order_lines"]
    )
