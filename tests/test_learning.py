"""Models must outperform naive baselines on held-out sales, without leaking those sales into training."""

from __future__ import annotations

from collections import ChainMap, Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.chains import DEFAULT_DATE, SMALL_TABLES
from tests.support import (
    append_extract_file,
    collect_rows,
    fetch_sql_rows,
    write_extracts,
)
from tillhouse.learning import jobs
from tillhouse.learning.forecast import forecast_demand
from tillhouse.learning.offers import recommend
from tillhouse.learning.repeat_buyers import repeat_probabilities
from tillhouse.sources.extracts import Extracts
from tillhouse.star.live import VirtualStarSchema


def build_star_before(spark, extract_dir, cutoff):
    sources = Extracts(spark, extract_dir)
    return VirtualStarSchema(
        ChainMap(
            {
                "order_headers": sources["order_headers"].filter(
                    F.col("order_date") < cutoff
                )
            },
            sources,
        )
    )


@pytest.mark.parametrize(
    ("scale", "worst_ratio"), [("sf0.001", 1.05), ("sf0.01", 1.05), ("sf0.1", 1.0)]
)
def test_forecast_error_is_bounded_by_previous_quarter_mean_baseline(
    spark, data_root, scale, worst_ratio
):
    baseline_means = dict(
        fetch_sql_rows(
            data_root / scale,
            """SELECT city_code, coalesce(sum(quantity) FILTER (order_date >= '2024-07-01'), 0) / 92
               FROM city_sales WHERE order_date < '2024-10-01' GROUP BY ALL""",
        )
    )
    daily_sales = fetch_sql_rows(
        data_root / scale,
        "SELECT city_code, order_date, sum(quantity) FROM city_sales GROUP BY ALL",
    )
    units_sold = {(city, day): units for city, day, units in daily_sales}

    forecast = collect_rows(jobs.forecast_city_sales(spark, str(data_root / scale)))

    assert Counter(city for city, *_ in forecast) == dict.fromkeys(baseline_means, 92)
    assert all(
        actual == units_sold.get((city, day), 0) and predicted >= 0
        for city, day, actual, predicted in forecast
    )
    squared_error = sum(
        (actual - predicted) ** 2 for _, _, actual, predicted in forecast
    )
    assert squared_error < worst_ratio * sum(
        (actual - baseline_means[city]) ** 2 for city, _, actual, _ in forecast
    )


def test_forecast_does_not_leak_holdout_sales(spark, generated_dir):
    history_only_df = forecast_demand(
        build_star_before(spark, generated_dir, jobs.LAST_QUARTER_START),
        jobs.LAST_QUARTER_START,
        jobs.YEAR_END,
    )
    predictions = [
        sorted(collect_rows(forecast_df))
        for forecast_df in (
            history_only_df,
            jobs.forecast_city_sales(spark, generated_dir),
        )
    ]
    assert [row[3] for row in predictions[0]] == pytest.approx(
        [row[3] for row in predictions[1]]
    )


def test_forecast_on_sparse_history_is_conservative_and_uses_old_sales(spark, tmp_path):
    def predict(old_units):
        extract_dir = write_extracts(tmp_path / str(old_units), SMALL_TABLES)
        append_extract_file(
            extract_dir, "order_headers", [("OLD", "2019-02-01", "CU1")]
        )
        append_extract_file(
            extract_dir, "order_lines", [("OLD", "PR1", old_units, 1, DEFAULT_DATE)]
        )
        return np.array(
            [
                row[3]
                for row in sorted(
                    collect_rows(jobs.forecast_city_sales(spark, extract_dir))
                )
            ]
        )

    low_sales_forecast = predict(1)
    high_sales_forecast = predict(6)
    assert 0 < low_sales_forecast.min() and low_sales_forecast.max() < 1
    assert np.abs(high_sales_forecast / low_sales_forecast - 1).max() > 0.01


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_have_low_within_cluster_variance(spark, data_root, scale):
    expected_rfm = fetch_sql_rows(
        data_root / scale,
        """SELECT customer_code, max(max(order_date)) OVER () - max(order_date), count(DISTINCT order_code), sum(amount)
           FROM sales GROUP BY customer_code""",
    )
    rows = collect_rows(jobs.cluster_customers(spark, str(data_root / scale)))
    assert sorted(row[:4] for row in rows) == sorted(expected_rfm)

    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95


def test_clustering_handles_fewer_customers_than_segments(spark, small_dir):
    assert (
        len(set(collect_rows(jobs.cluster_customers(spark, small_dir), "segment"))) == 3
    )


def test_repeat_probabilities_beat_constant_baseline_without_label_leakage(
    spark, generated_dir
):
    expected = fetch_sql_rows(
        generated_dir,
        """SELECT customer_code, count(DISTINCT order_code) FILTER (order_date < '2024-07-01') AS past_orders,
                  bool_or(order_date BETWEEN '2024-07-01' AND '2024-12-31')
           FROM sales GROUP BY ALL HAVING past_orders > 0""",
    )
    rows = sorted(collect_rows(jobs.predict_repeat_buyers(spark, generated_dir)))
    assert [row[:3] for row in rows] == sorted(expected)

    labels, probabilities = np.array([row[2:] for row in rows], dtype=float).T
    assert ((probabilities - labels) ** 2).mean() <= 0.8 * labels.var()

    history_star = build_star_before(spark, generated_dir, jobs.LAST_HALF_YEAR_START)
    history_only_rows = sorted(
        collect_rows(
            repeat_probabilities(history_star, jobs.LAST_HALF_YEAR_START, jobs.YEAR_END)
        )
    )
    assert [row[3] for row in history_only_rows] == pytest.approx(probabilities)


def test_repeat_probability_is_constant_without_training_examples(spark, small_dir):
    assert (
        collect_rows(jobs.predict_repeat_buyers(spark, small_dir), "probability")
        == [(0.5,)] * 3
    )


def test_repeat_buyer_model_learns_from_two_training_examples(spark, tmp_path):
    extract_dir = write_extracts(tmp_path, SMALL_TABLES)
    append_extract_file(
        extract_dir,
        "order_headers",
        [("OLD1", "2023-12-01", "CU1"), ("OLD4", "2022-01-01", "CU4")],
    )
    append_extract_file(
        extract_dir,
        "order_lines",
        [(order, "PR1", 1, 1, DEFAULT_DATE) for order in ("OLD1", "OLD4")],
    )
    probabilities = dict(
        collect_rows(
            jobs.predict_repeat_buyers(spark, extract_dir),
            "customer_code",
            "probability",
        )
    )
    assert 0 < probabilities["CU4"] < 0.5 < probabilities["CU1"] < 1


def purchases(extract_dir, condition):
    query = f"SELECT customer_code, list(DISTINCT product_code) FROM sales WHERE {condition} GROUP BY ALL"
    return {
        customer: set(products)
        for customer, products in fetch_sql_rows(extract_dir, query)
    }


def validate_recommendations(rows, history):
    """Assert that each customer gets five distinct unpurchased products, or all that remain if there are fewer.

    Return the recommendations as ``{customer: {product: rank}}``.
    """
    recommendations = defaultdict(dict)
    catalog = set().union(*history.values())
    for customer, rank, product in rows:
        recommendations[customer][product] = rank
    assert sum(map(len, recommendations.values())) == len(rows)
    assert recommendations.keys() <= history.keys()
    for customer, purchased in history.items():
        assert recommendations[customer].keys() <= catalog - purchased
        assert sorted(recommendations[customer].values()) == list(
            range(1, min(5, len(catalog - purchased)) + 1)
        )
    return recommendations


def test_recommendations_beat_popularity_baseline_without_leakage(spark, generated_dir):
    history = purchases(generated_dir, "order_date < '2024-07-01'")
    holdout = purchases(generated_dir, "order_date >= '2024-07-01'")
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def count_hits(recommender):
        return sum(
            len(holdout.get(customer, set()).intersection(recommender(customer)))
            for customer in history
        )

    rows = collect_rows(jobs.recommend_products(spark, generated_dir))
    baseline_hits = count_hits(
        lambda customer: islice(
            (code for code in popularity_ranking if code not in history[customer]), 5
        )
    )
    assert (
        count_hits(validate_recommendations(rows, history).get) >= 1.1 * baseline_hits
    )

    history_only_df = recommend(
        build_star_before(spark, generated_dir, jobs.LAST_HALF_YEAR_START),
        jobs.LAST_HALF_YEAR_START,
    )
    assert sorted(collect_rows(history_only_df)) == sorted(rows)


def test_recommendations_use_purchases_beyond_customer_top_five(spark, tmp_path):
    common_products = [f"S{i}" for i in range(5)]
    baskets = {
        f"{category}{i}": [f"{category}-1", f"{category}-2"]
        for category in ("tea", "oil")
        for i in range(9)
    }
    baskets |= {"likes tea": ["tea-1"], "likes oil": ["oil-1"]}
    orders = {
        f"{customer}/{visit}": common_products + basket * (visit == 1)
        for customer, basket in baskets.items()
        for visit in (1, 2)
    }
    tables = {
        "products": [
            (code, "", None, None, 1, DEFAULT_DATE)
            for code in set().union(*orders.values())
        ],
        "customers": [(customer, "", "HN", DEFAULT_DATE) for customer in baskets],
        "order_headers": [
            (order, f"2024-01-0{order[-1]}", order[:-2]) for order in orders
        ],
        "order_lines": [
            (order, code, 1, 1, DEFAULT_DATE)
            for order, codes in orders.items()
            for code in codes
        ],
    }
    recommendations = collect_rows(
        jobs.recommend_products(spark, write_extracts(tmp_path, tables))
    )
    assert {("likes tea", 1, "tea-2"), ("likes oil", 1, "oil-2")} <= set(
        recommendations
    )


def test_recommends_remaining_products_when_fewer_than_five_are_unpurchased(
    spark, awkward_dir
):
    history = purchases(awkward_dir, "order_date < '2024-07-01'")
    recommendations = validate_recommendations(
        collect_rows(jobs.recommend_products(spark, awkward_dir)), history
    )
    assert {0, 1, 5} <= set(map(len, recommendations.values()))
