"""Build fact rows from source tables and dimensions. Rows referencing an unknown dimension member are dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_parts
from tillhouse.functions.money import compute_line_amount


def deduplicate_order_lines(
    order_lines: DataFrame, product_columns: Sequence[str] = ("product_code",)
) -> DataFrame:
    """Deduplicate order lines on `order_code` and `product_columns`.

    Duplicates are removed map-side first, and input that is already partitioned by order is not shuffled.
    """
    lines = order_lines.select("order_code", *product_columns, "quantity", "unit_price")
    return lines.dropDuplicates(["order_code", *product_columns])


def attribute_orders_to_stores(
    order_headers: DataFrame, dim_customer: DataFrame, dim_store: DataFrame
) -> DataFrame:
    """Join each order to its customer and add the `store_key` and `city_key` of its attributed store.

    Orders have no store column, so use the lowest `store_key` in the customer's city, or null if it has no store.
    """
    first_store_per_city = dim_store.groupBy("city_key").agg(
        F.min("store_key").alias("store_key")
    )
    customers = dim_customer.selectExpr(
        "customer_key", "customer_code", "customer_name", "city_key AS home"
    )
    customer_stores = customers.join(
        first_store_per_city, F.expr("home = city_key"), "left"
    ).drop("home")
    return order_headers.join(customer_stores, "customer_code")


def build_sales_facts(
    lines: DataFrame, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join deduplicated lines to store-attributed orders. Sales use the order date, even for late-arriving lines.

    Joining on the order last evens out any skew from popular products and customers.
    """
    return lines.join(orders, "order_code", how).withColumns(
        {**date_parts("order_date"), "amount": compute_line_amount()}
    )


def get_earliest_daily_counts(stock_counts: DataFrame) -> DataFrame:
    """Return the earliest stock count per store, product and day, using event time rather than load time."""
    return stock_counts.groupBy(
        "store_code", "product_code", F.to_date("created_at").alias("counted_on")
    ).agg(
        F.min_by("on_hand", "created_at").alias("on_hand"),
        F.min("created_at").alias("counted_at"),
    )


def join_store_and_product(
    counts: DataFrame, dim_store: DataFrame, dim_product: DataFrame
) -> DataFrame:
    return counts.join(dim_product, "product_code").join(dim_store, "store_code")


def build_inventory_facts(
    stock_counts: DataFrame, dim_store: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Build inventory facts from the earliest daily counts of known stores and products."""
    matched_counts = join_store_and_product(
        get_earliest_daily_counts(stock_counts), dim_store, dim_product
    )
    return matched_counts.withColumns(date_parts("counted_on"))
