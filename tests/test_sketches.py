"""Compare approximate aggregations with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from tests.chains import DEFAULT_DATE, SMALL_TABLES
from tests.support import collect_rows, fetch_sql_rows, write_extracts
from tillhouse.analytics import jobs
from tillhouse.analytics.percentiles import QUANTILES


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def test_distinct_buyer_estimates_are_within_five_percent(spark, folder):
    exact_rows = fetch_sql_rows(
        folder,
        """SELECT city_code, period, count(*), count(DISTINCT customer_code)
           FROM city_sales, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) periods (period)
           GROUP BY ALL""",
    )
    estimates = collect_rows(jobs.approx_distinct_buyers(spark, folder))

    for (*group, estimate), (*exact_group, exact_count) in zip(
        sorted(estimates), sorted(exact_rows), strict=True
    ):
        assert group == exact_group
        assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_percentiles_are_actual_order_values_within_rank_tolerance(spark, folder):
    exact_rows = fetch_sql_rows(
        folder,
        """SELECT city_code, year, list(value ORDER BY value)
           FROM (SELECT city_code, year, order_code, sum(amount) AS value FROM city_sales GROUP BY ALL) GROUP BY ALL""",
    )
    estimates = collect_rows(jobs.approx_order_value_percentiles(spark, folder))

    for (city, year, count, *percentiles), (*group, values) in zip(
        sorted(estimates), sorted(exact_rows), strict=True
    ):
        assert [city, year, count] == [*group, len(values)]
        for quantile, estimate in zip(QUANTILES.values(), percentiles, strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) / count <= quantile + 0.002
            assert bisect_right(values, estimate) / count >= quantile - 0.002


def test_percentiles_preserve_decimal_precision(spark, tmp_path):
    prices = {
        "OR1": "9999999999999999.97",
        "OR4": "9999999999999999.99",
        "OR5": "9999999999999999.98",
    }
    order_lines = [
        (order_code, "PR1", 1, price, DEFAULT_DATE)
        for order_code, price in prices.items()
    ]
    percentiles_df = jobs.approx_order_value_percentiles(
        spark, write_extracts(tmp_path, {**SMALL_TABLES, "order_lines": order_lines})
    )
    assert collect_rows(percentiles_df, "p50", "p99") == [
        (Decimal(prices["OR5"]), Decimal(prices["OR4"]))
    ]


def test_frequent_products_are_included_and_rare_products_excluded(spark, folder):
    exact_rows = fetch_sql_rows(
        folder,
        """SELECT year, month, product_code, sum(count(*)) OVER (PARTITION BY year, month)::BIGINT, count(*)
           FROM sales GROUP BY year, month, product_code""",
    )
    estimates = {
        row[:4]: row[4]
        for row in collect_rows(jobs.approx_frequent_products(spark, folder))
    }

    assert estimates.keys() <= {row[:4] for row in exact_rows}
    for row in exact_rows:
        month_lines, product_lines = row[3:]
        if row[:4] in estimates:
            assert product_lines >= 0.004 * month_lines
            assert abs(estimates[row[:4]] - product_lines) <= 0.001 * month_lines
        else:
            assert product_lines < 0.005 * month_lines
