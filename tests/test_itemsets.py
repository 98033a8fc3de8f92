from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import get_query_plan, collect_rows
from tillhouse.operators import itemsets
from tillhouse.operators.frames import union_all
from tillhouse.operators.itemsets import frequent_itemsets_by_size


def brute_force_itemsets(baskets, min_support):
    counts = Counter(
        subset
        for items in baskets
        for size in range(1, len(items) + 1)
        for subset in combinations(sorted(items), size)
    )
    return sorted(
        (subset, count) for subset, count in counts.items() if count >= min_support
    )


@pytest.mark.parametrize(
    ("min_baskets", "largest_plain_group"), [(4, 256), (4, 3), (1, 4), (5, 6)]
)
def test_itemsets_match_brute_force_for_any_large_basket_threshold(
    spark, min_baskets, largest_plain_group
):
    rng = random.Random(min_baskets)
    baskets = [
        rng.sample(["", *"abcdefghij"], rng.choice([1, 2, 3, 5, 6])) for _ in range(60)
    ]
    baskets += [list("abcdefg"), list("bcdefgh")]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    basket_items_df = spark.createDataFrame(rows, "basket int, item string")

    itemset_dfs = frequent_itemsets_by_size(
        basket_items_df, min_baskets, largest_plain_group
    )

    assert sorted(collect_rows(union_all(itemset_dfs))) == brute_force_itemsets(
        baskets, min_baskets
    )


def test_large_baskets_are_counted_without_pair_explosion(spark):
    large_baskets_df = spark.range(200_000).select(
        (F.col("id") % 2).alias("basket"), F.floor(F.col("id") / 2).alias("item")
    )
    small_baskets_df = spark.range(100_000).select(
        (F.col("id") + 2).alias("basket"), F.col("id").alias("item")
    )
    shared_pair_df = spark.createDataFrame([(-1, 7), (-1, 9)], large_baskets_df.schema)

    singletons_df, *larger_itemset_dfs = frequent_itemsets_by_size(
        union_all([large_baskets_df, small_baskets_df, shared_pair_df]), 3
    )

    assert singletons_df.count() == 100_000
    assert collect_rows(union_all(larger_itemset_dfs)) == [((7, 9), 3)]


def test_larger_itemsets_extend_materialized_frequent_itemsets_and_avoid_hot_prefixes(
    spark, monkeypatch
):
    rows = [
        (basket, item)
        for basket in range(40)
        for item in ("a", f"b{basket % 4}", f"c{basket % 4}", f"d{basket}")
    ]
    occurrence_dfs = []
    original_extend = itemsets._extend_plain

    def extend_spy(occurrences_df, *args):
        occurrence_dfs.append(occurrences_df)
        return original_extend(occurrences_df, *args)

    monkeypatch.setattr(itemsets, "_extend_plain", extend_spy)
    _, _, triples_df, *_ = frequent_itemsets_by_size(
        spark.createDataFrame(rows, "basket int, item string"), 10
    )

    assert sorted(collect_rows(triples_df)) == [
        (("a", f"b{i}", f"c{i}"), 10) for i in range(4)
    ]
    assert "Generate" not in get_query_plan(occurrence_dfs[1])
    assert (
        max(
            count
            for _, count in collect_rows(occurrence_dfs[1].groupBy("prefix").count())
        )
        == 20
    )
