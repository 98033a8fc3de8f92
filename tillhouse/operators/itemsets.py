"""Frequent itemset mining with exact support counts.

Itemsets grow by one item per level, as in Zaki's Eclat: two itemsets that differ only in their last item
and occur in the same basket produce an occurrence of their union. An occurrence is a row of `basket`,
`prefix` and `item`, where the prefix holds the itemset's other items in ascending order. Items are
encoded by rank, least frequent first, so a popular item comes last in its itemsets and is in few prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import repartition_by_row_count
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.ordering import number_rows, top_n_per_group
from tillhouse.runtime import materialize, spool

GROUP = ["basket", "prefix"]
ITEMSET_COLUMNS = ["prefix", "item"]

# Maximum number of a group's occurrences to collect into a single row. Larger groups are treated as skewed.
MAX_UNSKEWED_GROUP_SIZE = 256


def frequent_itemsets_by_size(
    baskets: DataFrame, min_support: int, skew_threshold: int = MAX_UNSKEWED_GROUP_SIZE
) -> Iterator[DataFrame]:
    """Given distinct `basket` and `item` rows, yield the frequent itemsets of size 1, 2 and so on until none remain.

    Each DataFrame has the sorted `items` and `basket_count` of the itemsets in at least `min_support`
    baskets. At least two DataFrames are yielded, and each size is computed only when requested.
    """
    is_frequent = F.col("basket_count") >= min_support
    basket_items = spool(_assign_basket_ids(baskets, skew_threshold))
    may_be_skewed = not basket_items.filter("is_crowded").isEmpty()
    basket_items = basket_items.select("basket", "name")
    item_counts = basket_items.groupBy("name").agg(F.count("*").alias("basket_count"))
    frequent_items = number_rows(
        item_counts.filter(is_frequent), ["basket_count", "name"], "item"
    ).rows
    yield frequent_items.select(F.array("name").alias("items"), "basket_count")

    ranks = frequent_items.select("name", "item").hint("shuffle_hash")
    occurrences = (
        basket_items.join(ranks, "name")
        .drop("name")
        .withColumn("prefix", F.array().cast("array<bigint>"))
    )
    itemset_size, count = 1, basket_items.count()
    while True:
        # Groups only shrink from one level to the next, so once a level has no skew, no later level does.
        skewed_groups = (
            _find_skewed_groups(occurrences, skew_threshold) if may_be_skewed else None
        )
        may_be_skewed = skewed_groups is not None
        if may_be_skewed:
            pairs = _extend_with_skew_handling(
                occurrences, count, skewed_groups, min_support, skew_threshold
            )
            extended = _with_basket_count(
                pairs.select("item", "basket", _extended_prefix())
            )
        else:
            extended = _explode_and_count(_extend_plain(occurrences, count))
        frequent_occurrences = spool(extended.filter(is_frequent))
        frequent_itemsets = materialize(
            frequent_occurrences.select(*ITEMSET_COLUMNS, "basket_count").distinct()
        )
        yield _decode_items(frequent_itemsets, ranks)
        itemset_size += 1
        # Apriori property: a frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if frequent_itemsets.count() <= itemset_size:
            return
        occurrences = frequent_occurrences.drop("basket_count")
        count = frequent_occurrences.count()


def _assign_basket_ids(baskets: DataFrame, skew_threshold: int) -> DataFrame:
    """Replace basket keys with compact numeric IDs. Input already partitioned by basket is not shuffled."""
    basket_window = Window.partitionBy("key")
    df = baskets.selectExpr("basket AS key", "item AS name").withColumn(
        "place", F.monotonically_increasing_id()
    )
    is_skewed = F.count("*").over(basket_window) > skew_threshold
    return df.select(
        F.min("place").over(basket_window).alias("basket"),
        "name",
        is_skewed.alias("is_crowded"),
    )


def _extended_prefix() -> Column:
    return F.array_append("prefix", F.col("first")).alias("prefix")


def _basket_count() -> Column:
    """Count support, with no shuffle if already partitioned by prefix. The leading hash only speeds up the sort."""
    return F.count("*").over(
        Window.partitionBy(F.xxhash64(*ITEMSET_COLUMNS), *ITEMSET_COLUMNS)
    )


def _with_basket_count(occurrences: DataFrame) -> DataFrame:
    """Add each itemset's support count to its occurrences in a single shuffle."""
    return repartition_by_row_count(
        occurrences, occurrences.count(), "prefix"
    ).withColumn("basket_count", _basket_count())


def _explode_and_count(suffixes: DataFrame) -> DataFrame:
    """Like `_with_basket_count`, but explode the occurrences into rows only after the shuffle.

    Each suffix is a complete group for the next level, so it is shuffled without its basket ID and given a new one.
    """
    count = suffixes.agg(F.sum(F.size("later"))).first()[0] or 0
    repartitioned = repartition_by_row_count(
        suffixes.select(_extended_prefix(), "later"), count, "prefix"
    )
    groups = repartitioned.withColumn("basket", F.monotonically_increasing_id())
    return groups.select(*GROUP, F.explode("later").alias("item")).withColumn(
        "basket_count", _basket_count()
    )


def _decode_items(itemsets: DataFrame, ranks: DataFrame) -> DataFrame:
    encoded = itemsets.select(
        F.array_append("prefix", F.col("item")).alias("ranks"), "basket_count"
    )
    exploded = encoded.withColumn("item", F.explode("ranks")).join(ranks, "item")
    decoded = exploded.groupBy("ranks", "basket_count").agg(
        F.sort_array(F.collect_list("name")).alias("items")
    )
    return decoded.select("items", "basket_count")


def _find_skewed_groups(
    occurrences: DataFrame, skew_threshold: int
) -> DataFrame | None:
    group_sizes = occurrences.groupBy(*GROUP).agg(F.count("*").alias("size"))
    skewed_groups = materialize(group_sizes.filter(F.col("size") > skew_threshold))
    count = skewed_groups.count()
    return broadcast_if_small(skewed_groups, count) if count else None


def _extend_plain(occurrences: DataFrame, count: int) -> DataFrame:
    """Expand unskewed groups into one row per item except the last, as `first`, with its suffix of `later` items."""
    grouped = repartition_by_row_count(occurrences, count, "basket").groupBy(
        F.xxhash64(*GROUP), *GROUP
    )
    groups = grouped.agg(F.sort_array(F.collect_list("item")).alias("items"))
    groups = spool(groups.filter(F.size("items") > 1).select(*GROUP, "items"))
    exploded = groups.select(
        "*",
        F.posexplode(F.slice("items", 1, F.size("items") - 1)).alias("index", "first"),
    )
    return exploded.select(
        *GROUP,
        "first",
        F.slice("items", F.col("index") + 2, F.size("items")).alias("later"),
    )


def _extend_with_skew_handling(
    occurrences: DataFrame,
    count: int,
    skewed_groups: DataFrame,
    min_support: int,
    block_size: int,
) -> DataFrame:
    """Pair each item (`first`) with each later `item`, probing skewed groups only for pairs that can be frequent."""
    suffixes = _extend_plain(occurrences.join(skewed_groups, GROUP, "left_anti"), count)
    unskewed_pairs = suffixes.select(*GROUP, "first", F.explode("later").alias("item"))
    skewed_df = materialize(occurrences.join(skewed_groups, GROUP))
    candidates = materialize(
        _generate_candidate_pairs(unskewed_pairs, skewed_df, min_support, block_size)
    )
    first_matches = candidates.join(
        skewed_df.select(*GROUP, F.col("item").alias("first")), ["prefix", "first"]
    )
    return first_matches.join(
        skewed_df, ["basket", *ITEMSET_COLUMNS], "left_semi"
    ).unionByName(unskewed_pairs)


def _generate_candidate_pairs(
    unskewed_pairs: DataFrame, skewed_df: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    """Return distinct pairs that could reach `min_support` once skewed groups are counted, or in those groups alone.

    A pair that is frequent in skewed groups alone must also co-occur outside the `min_support - 1` largest
    skewed groups of each of its two items, so pruning those groups from the search loses no candidates.
    """
    max_skewed_support = (
        skewed_df.groupBy(*ITEMSET_COLUMNS).count().agg(F.max("count")).first()[0]
    )
    by_pair = repartition_by_row_count(
        unskewed_pairs, unskewed_pairs.count(), *ITEMSET_COLUMNS, "first"
    ).groupBy(*ITEMSET_COLUMNS, "first")
    candidates = by_pair.count().filter(
        F.col("count") >= min_support - max_skewed_support
    )
    if max_skewed_support < min_support:
        return candidates.drop("count")
    largest_groups = top_n_per_group(
        skewed_df, ITEMSET_COLUMNS, ["-size", "basket"], min_support - 1, "rank"
    )
    pruned_df = skewed_df.join(
        largest_groups, ["basket", *ITEMSET_COLUMNS], "left_anti"
    )
    return (
        candidates.drop("count")
        .unionByName(_generate_salted_pairs(pruned_df, block_size))
        .distinct()
    )


def _generate_salted_pairs(skewed_df: DataFrame, block_size: int) -> DataFrame:
    """Pair the remaining items of skewed groups with a salted self-join, so no task pairs up an entire group."""
    num_blocks = F.ceil(F.col("size") / block_size)
    salted = skewed_df.select(
        *GROUP,
        F.col("item").alias("first"),
        F.pmod(F.xxhash64("item"), num_blocks).alias("block"),
    )
    replicated = skewed_df.select(
        *GROUP, "item", F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block")
    )
    return (
        salted.join(replicated, [*GROUP, "block"])
        .filter(F.col("first") < F.col("item"))
        .select(*ITEMSET_COLUMNS, "first")
    )
