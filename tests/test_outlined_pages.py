from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows
from tillhouse.model.dimensional import AGG_INVENTORY_STORE_PRODUCT
from tillhouse.operators.paging import PagingIndex, Report
from tillhouse.plans.cubes import rebuild_cubes
from tillhouse.plans.loads import load_warehouse
from tillhouse.reports.questions import build_question_report
from tillhouse.runtime import map_concurrently
from tillhouse.sources.demo import DemoChain


def test_paging_stored_sales_does_not_compute_full_report(spark, warehouse):
    load_warehouse(
        warehouse, DemoChain(orders=300, products=20, stores=3).sources(spark)
    )
    rebuild_cubes(warehouse, [AGG_INVENTORY_STORE_PRODUCT])

    def assert_pages_match(question):
        report = build_question_report(warehouse.star(), question)
        all_rows = collect_rows(report.ordered())
        index_only_report = replace(
            report,
            **{name: None for name in ("rows", "groups") if hasattr(report, name)},
        )
        for page_number in (2, len(all_rows)):
            page = index_only_report.page(page_number, 3)
            assert page.total_rows == len(all_rows)
            assert (
                collect_rows(page.content.ordered())
                == all_rows[3 * page.number - 3 : 3 * page.number]
            )

    map_concurrently(spark, assert_pages_match, [2, 3, 5, 8])


@pytest.mark.parametrize(
    ("number", "expected"), [(1, [(19,), (20,)]), (99, [(117,), (118,)])]
)
def test_paging_falls_back_to_full_report_when_index_yields_too_few_rows(
    spark, number, expected
):
    df = spark.range(19, 119)
    paging_index = PagingIndex(
        df.count,
        spark.range(200),
        lambda keys_df: Report(df.join(F.broadcast(keys_df), "id"), ["id"]),
    )
    assert (
        collect_rows(
            Report(df, ["id"], outline=paging_index).page(number, 2).content.ordered()
        )
        == expected
    )
