"""Tests for physical plan properties that results and run times on small datasets would not reveal."""

from __future__ import annotations

import re
from collections import ChainMap

import pytest
from pyspark.sql import functions as F

from tests.support import get_query_plan, session_settings
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.reports import jobs, leaders, lookups
from tillhouse.reports.navigation import Timeframe
from tillhouse.reports.questions import QUESTIONS, build_question_report
from tillhouse.sources.demo import DemoChain
from tillhouse.star.live import VirtualStarSchema
from tillhouse.star.tables import build_date_filter

# Spark's default AQE skew join handling, with thresholds low enough for a small table to trigger it.
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_scanned_tables(df):
    return set(re.findall(r"/(\w+)(?:\.parquet/|/write=)", " ".join(df.inputFiles())))


@pytest.mark.parametrize("question", QUESTIONS)
def test_question_reports_avoid_forced_broadcasts_python_udfs_and_cross_joins(
    cluster_like, small, small_warehouse, question
):
    for star in (VirtualStarSchema(small), small_warehouse.star()):
        plan = get_query_plan(build_question_report(star, question).ordered())
        assert not re.search("Broadcast|Cartesian|Python|Pandas", plan)


def test_product_code_filter_is_pushed_down(small, small_warehouse):
    virtual_report = lookups.order_details(VirtualStarSchema(small), product_code="PR2")
    stored_report = lookups.order_details(small_warehouse.star(), product_code="PR2")
    # The virtual star schema scans products twice: to validate order lines and to look up product attributes.
    assert get_query_plan(virtual_report.rows).count("EqualTo(product_code,PR2)") == 3
    assert get_query_plan(stored_report.rows).count("EqualTo(product_key,2)") == 2


def test_drill_path_prunes_partitions(small_warehouse):
    report = leaders.products_by_units(small_warehouse.star()).leaders(
        Timeframe.inside(2024, 3)
    )
    assert re.search(
        r"PartitionFilters: .*year#\d+ = 2024.*month#\d+ = 3",
        get_query_plan(report.rows),
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (jobs.sales_drill_into_year, "order_date"),
        (jobs.dashboard_top_product, "order_date"),
        (jobs.dashboard_top_inventory_city, "created_at"),
        (jobs.dashboard_top_inventory_store, "created_at"),
    ],
)
def test_drill_path_is_pushed_down_to_source_scan_as_range_filter(
    spark, small_dir, job, column
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(job(spark, small_dir))
    assert re.search(
        rf"PushedFilters: .*GreaterThanOrEqual\({column},20.*LessThan\({column},20",
        plan,
    )


def test_sales_trend_shuffles_order_lines_only_twice(cluster_like, awkward_dir):
    plan = get_query_plan(jobs.sales_trend_by_year(cluster_like, awkward_dir))
    assert (
        len(re.findall(r"\) Exchange\nInput .*(?:product_code|unit_price)", plan)) == 2
    )


@pytest.mark.parametrize("job", [jobs.order_sourcing, jobs.stores_for_customer])
def test_explode_runs_once_after_sort(spark, small_dir, job):
    operators = re.findall(
        r"(Generate|Sort|Exchange) \(", get_query_plan(job(spark, small_dir))
    )
    assert operators[:2] == ["Generate", "Sort"]
    assert operators.count("Generate") == 1


def test_micro_batch_date_filter_prunes_partitions_and_is_pushed_down(small_warehouse):
    plan = get_query_plan(
        small_warehouse.fact_sales.read().where(build_date_filter([20240106, 20240107]))
    )
    assert re.search(r"PartitionFilters: .*202401", plan)
    assert re.search(r"PushedFilters: .*In\(date_key", plan)


def test_reports_scan_only_required_tables(small, small_warehouse):
    stored_star = small_warehouse.star()
    assert get_scanned_tables(build_question_report(stored_star, 10).rows) == {
        "agg_sales_city_day"
    }
    assert get_scanned_tables(build_question_report(stored_star, 2).rows) == {
        "fact_sales",
        "dim_customer",
    }
    assert get_scanned_tables(build_question_report(stored_star, 12).rows) == {
        "agg_sales_product_month",
        "dim_product",
    }
    best_sellers_df = build_question_report(VirtualStarSchema(small), 12).rows
    assert get_scanned_tables(best_sellers_df) == {
        "order_lines",
        "order_headers",
        "customers",
        "products",
    }


def test_rank_filter_applies_partial_window_group_limit_before_shuffle(small_warehouse):
    assert re.search(
        r"rank\(.*Partial",
        get_query_plan(build_question_report(small_warehouse.star(), 12).rows),
    )


def test_first_page_uses_top_k_instead_of_global_sort(small_warehouse):
    page = build_question_report(small_warehouse.star(), 5).page(1, 5)
    assert "TakeOrderedAndProject" in get_query_plan(page.content.rows)


def test_order_sourcing_uses_skew_join_for_hot_product_key(cluster_like):
    sources = DemoChain(orders=30_000, products=500, stores=2).sources(cluster_like)
    skewed_product_code = F.when(
        F.pmod(F.hash("order_code"), F.lit(3)) == 0, "P1"
    ).otherwise(F.col("product_code"))
    star = VirtualStarSchema(
        ChainMap(
            {
                "order_lines": sources["order_lines"].withColumn(
                    "product_code", skewed_product_code
                )
            },
            sources,
        )
    )
    with session_settings(cluster_like, LOW_SKEW_THRESHOLD_SETTINGS):
        sourcing_df = lookups.order_sourcing(star).rows
        assert len(sourcing_df.collect()) == 2 * star.sales.count()
        assert re.search(
            r"Join\(skew=true\).*\nLeft keys \[1\]: \[product_key",
            get_query_plan(sourcing_df),
        )


def test_skew_join_with_aggregate_requires_prepare_for_skew_join(cluster_like):
    skewed_df = cluster_like.range(30_000).withColumn(
        "hub", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    counts_df = skewed_df.groupBy("hub").count()
    with session_settings(cluster_like, LOW_SKEW_THRESHOLD_SETTINGS):
        joined_dfs = [
            skewed_df.join(right_df, "hub")
            for right_df in (counts_df, prepare_for_skew_join(counts_df))
        ]
        assert [len(joined_df.collect()) for joined_df in joined_dfs] == [
            30_000,
            30_000,
        ]
        assert [
            "skew=true" in get_query_plan(joined_df) for joined_df in joined_dfs
        ] == [False, True]
