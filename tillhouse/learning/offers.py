"""Product recommendations based on co-clustering customers and products.

Cluster (`taste`) assignments alternate: a customer is assigned by a weighted vote of their purchases, and
a product goes to the cluster whose orders most exceed its expected share. Each cluster ranks all products
its customers bought, and a customer is recommended the top-ranked ones they have not purchased. The full
history is used, and the cost scales linearly with it, however skewed purchases are across customers.

Customers and products are first given contiguous zero-based indices. Their cluster assignments then fit
into packed arrays, which can be broadcast and looked up without shuffling the purchases.
"""

from __future__ import annotations

import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import repartition_by_row_count, sum_by
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.ordering import (
    NumberedRows,
    first_per_group,
    number_rows,
    top_n_per_group,
)
from tillhouse.runtime import materialize, spool
from tillhouse.star.view import StarSchema

PURCHASE_KEYS = ["customer", "product"]
NUM_TASTE_CLUSTERS = 64
CLUSTERING_ITERATIONS = 2
VALUES_PER_BLOCK = 128

# Number of top ranks per cluster tracked in each customer's 64-bit purchase bitmask.
HEAD_PLACES = 63


class PurchaseHistory(NamedTuple):
    """Purchases (`customer`, `product`, `orders`), their row count `size`, and the index-to-key mappings."""

    purchases: DataFrame
    size: int
    customers: NumberedRows
    products: NumberedRows


def recommend(star: StarSchema, cutoff: datetime.date, offers: int = 5) -> DataFrame:
    """Return each buyer's top `offers` products among those only others purchased, using sales before `cutoff`."""
    history = _build_purchase_history(star.sales.filter(F.col("order_date") < cutoff))
    best_sellers = _rank_products_by_cluster(
        history.purchases.withColumn("taste", F.lit(0))
    )
    clustered_purchases = _cluster_by_taste(history, best_sellers)
    rankings = _rank_products_by_cluster(
        repartition_by_row_count(clustered_purchases, history.size, "taste", "product")
    )

    top_products = materialize(
        rankings.filter(F.col("place") <= HEAD_PLACES).select(
            "taste", "product", "place"
        )
    )
    unpurchased = materialize(
        _find_unpurchased_top_products(clustered_purchases, top_products, offers)
    )
    offer_ranks = unpurchased.filter(F.size("places") == offers).select(
        "*", F.posexplode("places").alias("index", "place")
    )
    recommendations = offer_ranks.join(
        _broadcast_top_products(top_products), ["taste", "place"]
    ).select(*PURCHASE_KEYS, (F.col("index") + 1).alias("offer_rank"))
    fallback_customers = unpurchased.filter(F.size("places") < offers).select(
        "customer"
    )
    if fallback_count := fallback_customers.count():
        fallback_purchases = materialize(
            clustered_purchases.join(
                broadcast_if_small(fallback_customers, fallback_count), "customer"
            )
        )
        recommendations = recommendations.unionByName(
            _recommend_from_full_rankings(
                fallback_purchases, rankings, best_sellers, offers
            ).select(*recommendations.columns)
        )
    keyed_recommendations = _join_customers_and_products(
        recommendations, history.customers, history.products, *PURCHASE_KEYS
    )
    return star.select(
        keyed_recommendations, "customer_code", "offer_rank", "product_code"
    )


def _build_purchase_history(sales: DataFrame) -> PurchaseHistory:
    """Index customers and products and count orders per pair. Indices follow key order, so they break ties the same way."""
    sales = spool(sales.select("customer_key", "product_key"))

    def build_index(entity: str) -> NumberedRows:
        rows, total = number_rows(
            sales.select(f"{entity}_key").distinct(), [f"{entity}_key"], entity
        )
        return NumberedRows(rows.withColumn(entity, F.col(entity) - 1), total)

    customers, products = map(build_index, PURCHASE_KEYS)
    indexed_sales = _join_customers_and_products(
        sales, customers, products, "customer_key", "product_key"
    )
    purchases = spool(
        repartition_by_row_count(indexed_sales, sales.count(), *PURCHASE_KEYS)
        .groupBy(*PURCHASE_KEYS)
        .agg(F.count("*").alias("orders"))
    )
    return PurchaseHistory(purchases, purchases.count(), customers, products)


def _join_customers_and_products(
    rows: DataFrame,
    customers: NumberedRows,
    products: NumberedRows,
    customer: str,
    product: str,
) -> DataFrame:
    return rows.join(products.rows.hint("shuffle_hash"), product).join(
        customers.rows.hint("shuffle_hash"), customer
    )


def _lookup_by_index(
    purchases: DataFrame, lookup_df: DataFrame, lookup_size: int
) -> DataFrame:
    """Add the value column of the (index, value) `lookup_df`, which must hold each index in [0, `lookup_size`) exactly once."""
    index_col, value_col = lookup_df.columns
    block_id = F.expr(f"{index_col} DIV {VALUES_PER_BLOCK}").alias("block")
    sorted_values = F.sort_array(F.collect_list(F.struct(index_col, value_col)))[
        value_col
    ]
    blocks = materialize(lookup_df.groupBy(block_id).agg(sorted_values.alias("packed")))
    joined = purchases.select("*", block_id).join(
        broadcast_if_small(blocks, -(-lookup_size // VALUES_PER_BLOCK)), "block"
    )
    value = F.get("packed", (F.col(index_col) % VALUES_PER_BLOCK).cast("int"))
    return joined.select(*purchases.columns, value.cast("int").alias(value_col))


def _select_top_offers(candidates: DataFrame, offers: int) -> DataFrame:
    return top_n_per_group(
        candidates, ["customer"], ["tier", "place"], offers, "offer_rank"
    )


def _rank_products_by_cluster(grouped: DataFrame) -> DataFrame:
    """Rank the products in each cluster by number of buyers, as the one-based column `place`."""
    product_counts = grouped.groupBy("taste", "product").agg(
        F.count("*").alias("buyers"), F.sum("orders").alias("sold")
    )
    numbered = number_rows(
        spool(product_counts), ["taste", "-buyers", "-sold", "product"], "place"
    ).rows
    cluster_offsets = materialize(
        numbered.groupBy("taste").agg(F.min("place").alias("top"))
    )
    return numbered.join(
        broadcast_if_small(cluster_offsets, NUM_TASTE_CLUSTERS), "taste"
    ).withColumn("place", F.expr("place - top + 1"))


def _cluster_by_taste(history: PurchaseHistory, best_sellers: DataFrame) -> DataFrame:
    """Add each customer's cluster (`taste`) to the purchases. Product clusters are initialized round-robin by popularity.

    A product's vote weight is IDF-like: low if nearly every customer bought it, or only one did. Weights
    are scaled by 1,000 and stored as integers, so their sums do not depend on summation order.
    """
    buyers = F.col("buyers")
    vote_weight = (
        F.floor(1_000 * F.log(history.customers.total / buyers) * (1 - 1 / buyers)) + 1
    )
    product_weights = best_sellers.select(
        "product", vote_weight.cast("smallint").alias("vote")
    )
    weighted_purchases = _lookup_by_index(
        history.purchases, product_weights, history.products.total
    )
    product_clusters = best_sellers.select(
        "product", _as_taste_column(F.col("place") % NUM_TASTE_CLUSTERS)
    )
    for _ in range(CLUSTERING_ITERATIONS):
        product_clusters = _reassign_product_clusters(
            _assign_customer_clusters(history, weighted_purchases, product_clusters),
            history.size,
        )
    return _assign_customer_clusters(history, weighted_purchases, product_clusters)


def _as_taste_column(cluster_id: Column) -> Column:
    return cluster_id.cast("tinyint").alias("taste")


def _assign_customer_clusters(
    history: PurchaseHistory, weighted_purchases: DataFrame, products: DataFrame
) -> DataFrame:
    votes = _lookup_by_index(
        weighted_purchases, products, history.products.total
    ).withColumn("votes", F.col("orders") * F.col("vote"))
    vote_totals = sum_by(
        repartition_by_row_count(votes, history.size, "customer"),
        ["customer", "taste"],
        ["votes"],
    )
    # Encode votes and cluster ID in one integer, so min() picks the most votes (lowest ID on ties) without a sort.
    encoded_argmax = F.min(F.col("taste") - F.col("votes") * NUM_TASTE_CLUSTERS)
    customer_clusters = vote_totals.groupBy("customer").agg(
        _as_taste_column(F.pmod(encoded_argmax, F.lit(NUM_TASTE_CLUSTERS)))
    )
    return _lookup_by_index(
        history.purchases, customer_clusters, history.customers.total
    )


def _reassign_product_clusters(grouped: DataFrame, size: int) -> DataFrame:
    order_counts = spool(
        sum_by(
            repartition_by_row_count(grouped, size, "product", "taste"),
            ["product", "taste"],
            ["orders"],
        )
    )
    cluster_totals = dict(sum_by(order_counts, ["taste"], ["orders"]).collect())
    cluster_shares = F.lit(
        [
            cluster_totals.get(cluster_id, 0) / (sum(cluster_totals.values()) or 1)
            for cluster_id in range(NUM_TASTE_CLUSTERS)
        ]
    )
    product_total = F.sum("orders").over(Window.partitionBy("product"))
    excess_orders = F.col("orders") - product_total * F.get(
        cluster_shares, F.col("taste")
    )
    scored = repartition_by_row_count(order_counts, size, "product").withColumn(
        "excess", excess_orders
    )
    return first_per_group(scored, ["product"], ["-excess", "taste"]).select(
        "product", _as_taste_column(F.col("taste"))
    )


def _broadcast_top_products(top_products: DataFrame) -> DataFrame:
    return broadcast_if_small(top_products, NUM_TASTE_CLUSTERS * HEAD_PLACES)


def _find_unpurchased_top_products(
    grouped: DataFrame, top_products: DataFrame, offers: int
) -> DataFrame:
    """Return, as `places`, the ranks of up to `offers` top products in each customer's cluster that they have not purchased."""
    rank_bit = F.expr("shiftleft(1L, CAST(place AS INT) - 1)")
    by_customer = grouped.join(
        _broadcast_top_products(top_products), ["taste", "product"], "left"
    ).groupBy("customer", "taste")
    bitmasks = by_customer.agg(F.coalesce(F.bit_or(rank_bit), F.lit(0)).alias("bought"))
    ranking_lengths = broadcast_if_small(
        top_products.groupBy("taste").agg(F.max("place").alias("length")),
        NUM_TASTE_CLUSTERS,
    )
    candidate_ranks = F.sequence(
        F.lit(1), F.least("length", F.bit_count("bought") + max(offers, 1)).cast("int")
    )
    unpurchased_ranks = F.slice(
        F.filter(candidate_ranks, lambda rank: F.getbit("bought", rank - 1) == 0),
        1,
        max(offers, 0),
    )
    return bitmasks.join(ranking_lengths, "taste").select(
        "customer", "taste", unpurchased_ranks.alias("places")
    )


def _recommend_from_full_rankings(
    grouped: DataFrame, charts: DataFrame, best_sellers: DataFrame, offers: int
) -> DataFrame:
    """Return fallback recommendations for customers who purchased nearly all of their cluster's top products."""
    candidates = materialize(
        _select_top_offers(
            _first_unbought(grouped, charts, offers).withColumn("tier", F.lit(0)),
            offers,
        )
    )
    underfilled_purchases = materialize(
        grouped.join(
            candidates.filter(F.col("offer_rank") == offers), "customer", "left_anti"
        )
    )
    if underfilled_purchases.isEmpty():
        return candidates
    # A small cluster can run out of products, so pad with global best sellers, ranked after the cluster's own.
    unclustered_purchases = underfilled_purchases.withColumn("taste", F.lit(0))
    global_candidates = _first_unbought(
        unclustered_purchases, best_sellers, offers
    ).join(candidates, PURCHASE_KEYS, "left_anti")
    return _select_top_offers(
        candidates.drop("offer_rank").unionByName(
            global_candidates.withColumn("tier", F.lit(1))
        ),
        offers,
    )


def _first_unbought(grouped: DataFrame, charts: DataFrame, offers: int) -> DataFrame:
    """Return at least the first `offers` unpurchased products in each customer's cluster ranking.

    These must lie within `offers` ranks after the start of the ranking or after a product that the
    customer purchased, so only those ranks are generated as candidates.
    """
    start_rank = F.explode(F.array(F.lit(0), "place")).alias("start")
    range_starts = grouped.join(charts, ["taste", "product"]).select(
        "customer", "taste", start_rank
    )
    candidate_rank = F.explode(
        F.sequence(F.col("start") + 1, F.col("start") + offers)
    ).alias("place")
    candidates = (
        range_starts.distinct()
        .select("customer", "taste", candidate_rank)
        .join(charts, ["taste", "place"])
    )
    return (
        candidates.select(*PURCHASE_KEYS, "place")
        .dropDuplicates(PURCHASE_KEYS)
        .join(grouped, PURCHASE_KEYS, "left_anti")
    )
