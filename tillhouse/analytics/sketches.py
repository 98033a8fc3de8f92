"""Approximate aggregations using fixed-size sketches that are built per task and merged without shuffling raw rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label, year_label
from tillhouse.star.view import StarSchema

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# Tracking this many products bounds each count's error to 0.03% of the total line count.
MAX_TRACKED_PRODUCTS = 10_000
MIN_FREQUENT_SHARE = 0.0045


def distinct_buyers(star: StarSchema) -> DataFrame:
    """Estimate distinct buyers per city by month, by year and overall by merging monthly HyperLogLog sketches."""
    monthly_sketches_df = (
        star.describe(star.sales, "city_key")
        .groupBy("city_key", "year", "month")
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg(F.xxhash64("customer_key"), HLL_PRECISION).alias("buyers"),
        )
    )
    periods = F.array(
        month_label(F.col("year"), F.col("month")), year_label("year"), F.lit("all")
    )
    grouped = monthly_sketches_df.withColumn("period", F.explode(periods)).groupBy(
        "city_key", "period"
    )
    estimates_df = grouped.agg(
        F.sum("lines").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
    )
    return star.select(
        estimates_df, "city_code", "period", "line_count", "approx_buyers"
    )


def frequent_products(
    star: StarSchema, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return the products estimated to appear on at least `min_share` of a month's order lines."""
    # At most 1 / min_share products can qualify; double k to allow for overestimated counts.
    top_k = F.expr(
        f"approx_top_k(product_key, {math.ceil(2 / min_share)}, {MAX_TRACKED_PRODUCTS})"
    )
    monthly_df = star.sales.groupBy("year", "month").agg(
        F.count("*").alias("month_lines"), top_k.alias("top")
    )
    estimates_df = monthly_df.select(
        "year",
        "month",
        "month_lines",
        F.inline("top").alias("product_key", "approx_lines"),
    )
    frequent_df = estimates_df.filter(
        F.col("approx_lines") >= F.col("month_lines") * min_share
    )
    return star.select(
        frequent_df, "year", "month", "product_code", "month_lines", "approx_lines"
    )
