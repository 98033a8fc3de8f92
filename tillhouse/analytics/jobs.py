"""Job entry points that run each analysis on a directory of source extracts."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import baskets, percentiles, sales, sketches, stock
from tillhouse.star.live import VirtualStarSchema

_load_live_star = VirtualStarSchema.from_folder


def sales_place_time_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales at every level of the location and time hierarchies."""
    return sales.subtotals(_load_live_star(spark, data_dir))


def sales_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekday and weekend sales for the four customer types by year."""
    return sales.by_customer_type(_load_live_star(spark, data_dir))


def price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare selling prices with list prices for each product and year."""
    return sales.price_realization(_load_live_star(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by first-order month."""
    return sales.cohort_retention(_load_live_star(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by sales and assign each to class A, B or C."""
    return sales.abc_classes(_load_live_star(spark, data_dir))


def store_product_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock for every store-product pair, flagging those out of stock or not carried."""
    return stock.assortment_grid(_load_live_star(spark, data_dir))


def current_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's inventory value from its latest stock counts."""
    return stock.stock_value(_load_live_star(spark, data_dir))


def month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's stock level at every month end."""
    return stock.month_end_levels(_load_live_star(spark, data_dir))


def stock_cover_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock cover from the sales rate over the 90 days ending on the latest order date.

    That date comes from the source order headers, whether or not the order was loaded.
    """
    star = _load_live_star(spark, data_dir)
    latest_order_date = (
        star.sources["order_headers"].agg(F.max("order_date")).first()[0]
    )
    return stock.stock_cover(star, as_of=latest_order_date or datetime.date.today())


def local_stock_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the customer's city had enough stock of a product on the order date."""
    return stock.local_availability(_load_live_star(spark, data_dir))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stockout periods and their durations for each store and product."""
    return stock.stockouts(_load_live_star(spark, data_dir))


def stores_for_whole_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stores that could fulfill an entire order in a single shipment."""
    return stock.whole_order_stores(_load_live_star(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per city by month, by year and overall."""
    return sketches.distinct_buyers(_load_live_star(spark, data_dir))


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of order value per city and year."""
    return percentiles.order_value_percentiles(_load_live_star(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's frequent products with estimated order line counts.

    Includes every product on at least 0.5% of the month's order lines and none below 0.4%.
    """
    return sketches.frequent_products(_load_live_star(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of products that are frequently ordered together."""
    return baskets.frequent_sets(_load_live_star(spark, data_dir))


def co_purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all products into connected components of the co-purchase graph."""
    return baskets.product_families(_load_live_star(spark, data_dir))
