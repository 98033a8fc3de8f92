from __future__ import annotations

import re

from tests.support import get_query_plan, get_shuffled_columns
from tillhouse.analytics.baskets import frequent_sets
from tillhouse.operators import frames, itemsets
from tillhouse.star.live import VirtualStarSchema


def test_partition_count_scales_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 100)
    for num_pairs in (2_000, 20_000):
        pairs_df = spark.range(num_pairs).selectExpr(
            "id AS basket", "array(id DIV 7) AS prefix", "id % 7 AS item"
        )
        (num_partitions,) = re.findall(
            r"hashpartitioning\(.*, (\d+)\)",
            get_query_plan(itemsets._with_basket_count(pairs_df)),
        )
        assert num_pairs / int(num_partitions) <= 100


def test_suffix_partitions_are_sized_for_exploded_pair_count(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 100)
    suffixes_df = spark.range(400).selectExpr(
        "id AS basket", "array(id) AS prefix", "id AS first", "sequence(1, 50) later"
    )
    (num_partitions,) = re.findall(
        r"hashpartitioning\(.*, (\d+)\)",
        get_query_plan(itemsets._explode_and_count(suffixes_df)),
    )
    assert 400 * 50 / int(num_partitions) <= 100


def test_order_lines_are_shuffled_once_and_pairs_are_shuffled_as_arrays(
    cluster_like, small, monkeypatch
):
    shuffles, original_spool = [], itemsets.spool

    def spool_spy(df):
        shuffles.extend(
            set(re.findall(r"(\w+)#", columns)) for columns in get_shuffled_columns(df)
        )
        return original_spool(df)

    monkeypatch.setattr(itemsets, "spool", spool_spy)
    frequent_sets(VirtualStarSchema(small), 1)
    assert (
        sum(
            {"order_code", "product_code"} <= columns or "key" in columns
            for columns in shuffles
        )
        == 1
    )
    assert {"prefix", "later"} in shuffles
