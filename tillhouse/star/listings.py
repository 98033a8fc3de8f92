"""Listings of warehouse rows with surrogate keys resolved to business keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tillhouse.model.dimensional import DIM_CUSTOMER
from tillhouse.star.warehouse import Warehouse


def build_sales_listing(
    warehouse: Warehouse, label: Column | str = "fact_order_id"
) -> DataFrame:
    """List sales with `label` as the last column. It is computed before the joins so its inputs can be pruned."""
    star = warehouse.star()
    # Keep order-level columns adjacent for better compression.
    line_columns = ("quantity", "unit_price", "amount")
    order_columns = ("customer_key", "store_key", "date_key", "order_code")
    facts = star.sales.select("product_key", *line_columns, *order_columns, label)
    sales = star.describe(
        star.describe(facts, "customer_code", "product_code"), "store_code", how="left"
    )
    key_columns = (
        "order_code",
        "product_code",
        "customer_code",
        "date_key",
        "store_code",
    )
    return sales.select(*key_columns, *line_columns, facts.columns[-1])


def build_inventory_listing(warehouse: Warehouse) -> DataFrame:
    star = warehouse.star()
    stock = star.describe(star.stock, "store_code", "product_code")
    return stock.select(
        "date_key", "store_code", "product_code", "on_hand", "fact_inventory_id"
    )


def build_customer_listing(warehouse: Warehouse) -> DataFrame:
    star = warehouse.star()
    return star.describe(star.table(DIM_CUSTOMER), "city_code", "city").select(
        "customer_code",
        "customer_key",
        "customer_name",
        "city_code",
        "city",
        "first_order_date",
        "customer_type",
        "last_change_id",
    )
