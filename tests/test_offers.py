from __future__ import annotations

import random

from tests.chains import DEFAULT_DATE
from tests.support import collect_row_counts, write_extracts
from tillhouse.learning import jobs, offers


def test_top_ranked_candidates_cover_most_recommendations_and_match_full_search(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    catalog = [f"P{i}" for i in range(150)]
    baskets = {f"C{i}": rng.sample(catalog, 6) for i in range(500)} | {
        "everything": catalog[2:]
    }
    tables = {
        "products": [(code, "", None, None, 1, DEFAULT_DATE) for code in catalog],
        "customers": [(customer, "", "HN", DEFAULT_DATE) for customer in baskets],
        "order_headers": [(customer, "2024-01-01", customer) for customer in baskets],
        "order_lines": [
            (customer, code, 1, 1, DEFAULT_DATE)
            for customer, codes in baskets.items()
            for code in codes
        ],
    }
    extract_dir = write_extracts(tmp_path, tables)
    searched_row_counts = []
    original_search = offers._first_unbought

    def search_spy(purchases_df, *args):
        searched_row_counts.append(purchases_df.count())
        return original_search(purchases_df, *args)

    monkeypatch.setattr(offers, "_first_unbought", search_spy)
    recommendations = collect_row_counts(jobs.recommend_products(spark, extract_dir))
    assert recommendations.total() == 5 * 500 + 2
    assert max(searched_row_counts) < len(tables["order_lines"]) / 4

    monkeypatch.setattr(offers, "HEAD_PLACES", 1)
    assert (
        collect_row_counts(jobs.recommend_products(spark, extract_dir))
        == recommendations
    )
