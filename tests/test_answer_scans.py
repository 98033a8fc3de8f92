"""Tests that serving a report page does not repeat scans or joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import get_query_plan, plans_of_actions, collect_rows
from tillhouse.operators.paging import PagingIndex, Report
from tillhouse.reports.questions import answer_question, build_question_report


@pytest.mark.parametrize("question", [10, 14])
def test_trend_or_ranking_is_aggregated_once_for_count_and_page(
    spark, small_warehouse, question
):
    star = small_warehouse.star()
    with plans_of_actions(spark, "count", "collect", "checkpoint") as plans:
        page = answer_question(star, question).to_dict()
    assert sum("FileScan" in plan for plan in plans) == 1
    assert page["rows"] == [
        row.asDict()
        for row in build_question_report(star, question).ordered().collect()
    ]


def test_counting_stores_for_customers_scans_sales_once(spark, small_warehouse):
    report = build_question_report(small_warehouse.star(), 3)
    with plans_of_actions(spark, "count") as plans:
        total_rows = report.outline.count()
    assert plans == []
    assert total_rows == report.rows.count()


@pytest.mark.parametrize(
    ("number", "expected"), [(1, [None, None]), (2, [None, 1]), (999, [99, 99])]
)
def test_page_with_null_and_duplicate_leading_keys_is_joined_once(
    spark, number, expected
):
    df = spark.range(300).selectExpr("nullif(id div 3, 0) AS code")

    def build_report_for_keys(leading_keys_df):
        return Report(
            df.join(leading_keys_df.toDF("lead"), F.expr("code <=> lead"), "left_semi"),
            ["code"],
        )

    report = Report(
        df, ["code"], outline=PagingIndex(df.count, df, build_report_for_keys)
    )
    with plans_of_actions(spark, "count", "checkpoint") as plans:
        page_df = report.page(number, 2).content.ordered()
    assert sum("Join" in plan for plan in [*plans, get_query_plan(page_df)]) == 1
    assert collect_rows(page_df) == [(code,) for code in expected]
