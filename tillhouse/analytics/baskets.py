"""Market basket analysis. Orders of any size are included, and quantities are ignored."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.dimensional import DIM_PRODUCT
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_all
from tillhouse.operators.itemsets import frequent_itemsets_by_size
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.star.view import StarSchema


def frequent_sets(star: StarSchema, min_orders: int = 20) -> DataFrame:
    """Return all itemsets of two or more products found in at least `min_orders` orders, with exact counts."""
    return union_all(
        islice(_frequent_itemsets_by_size(star, min_orders), 1, None)
    ).select(
        F.col("items").cast("array<string>").alias("product_codes"),
        F.size("items").alias("set_size"),
        F.col("basket_count").alias("order_count"),
    )


def count_product_pairs(star: StarSchema, min_orders: int) -> DataFrame:
    """Return product pairs (`first`, `second`) that co-occur in at least `min_orders` orders.

    `shared_orders` is the pair's order count; `first_orders` and `second_orders` are the per-product counts.
    """
    singletons_df, pairs_df = islice(_frequent_itemsets_by_size(star, min_orders), 2)
    pairs_df = pairs_df.select(
        F.col("items")[0], F.col("items")[1], "basket_count"
    ).toDF("first", "second", "shared_orders")
    for side in ("first", "second"):
        pairs_df = pairs_df.join(
            singletons_df.select(F.col("items")[0], "basket_count").toDF(
                side, f"{side}_orders"
            ),
            side,
        )
    return pairs_df


def product_families(
    star: StarSchema, min_orders: int = 3, min_share_pct: int = 5
) -> DataFrame:
    """Group all products into connected components of the co-purchase graph.

    Two products share an edge if they co-occur in at least `min_orders` orders and in at least `min_share_pct`
    percent of each product's orders. Each group is identified by its lowest product code.
    """
    meets_min_share = (
        F.col("shared_orders") * 100
        >= F.greatest("first_orders", "second_orders") * min_share_pct
    )
    edges_df = (
        count_product_pairs(star, min_orders)
        .filter(meets_min_share)
        .select("first", "second")
    )
    components_df = connected_components(edges_df).toDF("product_code", "group_code")
    group_sizes_df = components_df.groupBy("group_code").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        star.table(DIM_PRODUCT)
        .join(components_df, "product_code", "left")
        .select(
            "product_code", F.coalesce("group_code", "product_code").alias("group_code")
        )
        .join(prepare_for_skew_join(group_sizes_df), "group_code", "left")
        .select(
            "product_code",
            "group_code",
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _frequent_itemsets_by_size(
    star: StarSchema, min_orders: int
) -> Iterator[DataFrame]:
    if min_orders < 1:
        raise ValueError(f"a set must be in at least one order, got {min_orders}")
    return frequent_itemsets_by_size(
        star.ordered_products.toDF("basket", "item"), min_orders
    )
