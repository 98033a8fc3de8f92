"""Lookup reports for stores, inventory, customers and orders.

Filters are optional and combined with AND; an empty filter matches all rows. Codes match exactly, and
`city_name` is a `contains_pattern` search. A store stocks a product if it has any inventory count for it,
even 0. Its inventory is the sum of its daily counts: 10 in January and 7 in February total 17.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.search import contains_pattern, equals
from tillhouse.model.dimensional import (
    AGG_INVENTORY_STORE_PRODUCT,
    DIM_CUSTOMER,
    POSTAL,
    POSTAL_AND_TRAVEL,
    TRAVEL,
)
from tillhouse.operators.frames import estimate_row_count, repartition_by_row_count
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.operators.paging import NestedReport, PagingIndex, Report
from tillhouse.star.view import StarSchema

SEGMENTS = (POSTAL, TRAVEL, POSTAL_AND_TRAVEL)
ORDER_LINE_COLUMNS = (
    "order_code",
    "customer_code",
    "customer_name",
    "product_code",
    "product_description",
)


def store_catalog(
    star: StarSchema,
    *,
    store_code: str = "",
    city_name: str = "",
    product_code: str = "",
) -> Report:
    """List each store with its city, state, phone and the products it stocks."""
    output_columns = (
        "store_code",
        "city",
        "state",
        "phone",
        "product_description",
        "size",
        "weight",
        "list_price",
    )
    stock = _stock_totals(star, store_code=store_code, product_code=product_code)
    df = star.select(stock, *output_columns, "product_code").filter(
        contains_pattern("city", city_name)
    )
    return Report(
        df,
        ["store_code", "product_description", "product_code"],
        hidden=("product_code",),
    )


def customer_orders(
    star: StarSchema, *, customer_code: str = "", order_code: str = ""
) -> Report:
    """List orders with their customer and date, one row per order line."""

    def build_report(sales: DataFrame) -> Report:
        df = star.select(
            sales, "order_code", "customer_code", "customer_name", "order_date"
        )
        return Report(df, ["customer_code", "order_date", "order_code"])

    return _with_paging_index(
        star, _filter_sales(star, order_code, customer_code=customer_code), build_report
    )


def stores_for_customer(
    star: StarSchema, *, customer_code: str = "", product_code: str = ""
) -> Report:
    """List the stores, in any city, that stock the products a customer ordered on each day."""

    def get_distinct_purchases(sales: DataFrame) -> DataFrame:
        """Deduplicate by customer, product and day before the join to stores fans out the rows."""
        return star.select(
            sales, "customer_code", "customer_name", "product_key", "order_date"
        ).distinct()

    def build_report(sales: DataFrame) -> Report:
        stores_by_product = _collect_stores_by_product(
            star, product_code, ["product_code"], ["store_code", "city", "phone"]
        )
        nested_df = get_distinct_purchases(sales).join(stores_by_product, "product_key")
        return NestedReport.of(
            nested_df.select(
                "customer_code",
                "customer_name",
                "product_code",
                "order_date",
                "members",
            ),
            ["customer_code", "order_date", "product_code", "store_code"],
        )

    def count_rows(sales: DataFrame) -> int:
        """Count report rows. If customer codes are unique, deduplicate on surrogate keys to skip the dimension join."""
        if (
            not star.table(DIM_CUSTOMER)
            .groupBy("customer_code")
            .count()
            .filter(F.col("count") > 1)
            .isEmpty()
        ):
            return _count_line_store_pairs(star, get_distinct_purchases(sales))
        partitioned_sales = repartition_by_row_count(
            sales, estimate_row_count(sales), "customer_key", "order_date"
        )
        return _count_line_store_pairs(
            star,
            partitioned_sales.select(
                "product_key", "customer_key", "order_date"
            ).distinct(),
        )

    return _with_paging_index(
        star,
        _filter_sales(star, "", customer_code=customer_code, product_code=product_code),
        build_report,
        count_rows,
    )


def offices_by_stock(
    star: StarSchema, *, min_inventory: int = 0, product_code: str = ""
) -> Report:
    """List the offices of stores that hold at least `min_inventory` units of a product."""
    if min_inventory < 0:
        raise ValueError(f"the minimum stock cannot be negative, got {min_inventory}")
    filtered_stock = _stock_totals(star, product_code=product_code).filter(
        F.col("total_inventory") >= min_inventory
    )
    output_columns = (
        "office_address",
        "city",
        "state",
        "store_code",
        "product_code",
        "product_description",
        "total_inventory",
    )
    df = star.select(filtered_stock, *output_columns).withColumnRenamed(
        "office_address", "representative_office_address"
    )
    return Report(df, ["-total_inventory", "store_code", "product_code"])


def stock_ranking(star: StarSchema) -> Report:
    """Return total inventory by store and product, in descending order."""
    df = star.select(
        _stock_totals(star), "store_code", "product_code", "total_inventory"
    )
    return Report(df, ["-total_inventory", "store_code", "product_code"])


def order_sourcing(
    star: StarSchema,
    *,
    customer_code: str = "",
    order_code: str = "",
    product_code: str = "",
) -> Report:
    """List each order line with every store that stocks its product and the inventory available there."""

    def build_report(sales: DataFrame) -> Report:
        order_lines = star.select(
            sales, "product_key", "order_code", "customer_code", "customer_name"
        )
        store_columns = ["store_code", "city", "inventory_available"]
        stores_by_product = _collect_stores_by_product(
            star, product_code, ["product_code", "product_description"], store_columns
        )
        nested_df = order_lines.join(stores_by_product, "product_key")
        return NestedReport.of(
            nested_df.select(*ORDER_LINE_COLUMNS, "members"),
            ["order_code", "product_code", "store_code"],
        )

    filtered_sales = _filter_sales(
        star, order_code, customer_code=customer_code, product_code=product_code
    )
    return _with_paging_index(
        star,
        filtered_sales,
        build_report,
        lambda sales: _count_line_store_pairs(star, sales),
    )


def customer_location(star: StarSchema, *, customer_code: str = "") -> Report:
    """List each customer's city and state. A city with no office falls back to its code and has no state."""
    locations = star.customer_homes.filter(equals("customer_code", customer_code))
    return Report(
        locations.select("customer_code", "customer_name", "city", "state"),
        ["customer_code"],
    )


def city_stock(
    star: StarSchema, *, city_name: str = "", product_code: str = ""
) -> Report:
    """Return inventory by product and store for the matching cities."""
    output_columns = (
        "city",
        "product_code",
        "product_description",
        "store_code",
        "total_inventory",
    )
    df = star.select(_stock_totals(star, product_code=product_code), *output_columns)
    return Report(
        df.filter(contains_pattern("city", city_name)),
        ["city", "product_code", "store_code"],
    )


def order_details(
    star: StarSchema,
    *,
    customer_code: str = "",
    order_code: str = "",
    product_code: str = "",
) -> Report:
    """List order lines with their amounts and attributed store, which is null for sales with no store."""

    def build_report(sales: DataFrame) -> Report:
        df = star.describe(
            star.describe(sales, *ORDER_LINE_COLUMNS), "store_code", "city", how="left"
        ).select(
            *ORDER_LINE_COLUMNS,
            "store_code",
            "city",
            F.col("quantity").alias("ordered_quantity"),
            F.col("unit_price").alias("ordered_price"),
            F.col("amount").alias("total_sales"),
        )
        return Report(df, ["order_code", "product_code"])

    return _with_paging_index(
        star,
        _filter_sales(
            star, order_code, customer_code=customer_code, product_code=product_code
        ),
        build_report,
    )


def customer_segments(star: StarSchema, *, customer_type: str = "") -> Report:
    """List customers who are travel, postal or both. `customer_type` selects exactly one of these three segments."""
    if customer_type and customer_type not in SEGMENTS:
        raise ValueError(
            f"the customer type must be one of {SEGMENTS}, got {customer_type!r}"
        )
    selected_types = [customer_type] if customer_type else list(SEGMENTS)
    customers = star.table(DIM_CUSTOMER).filter(
        F.col("customer_type").isin(selected_types)
    )
    return Report(
        customers.select("customer_code", "customer_name", "customer_type"),
        ["customer_type", "customer_code"],
    )


def _with_paging_index(
    star: StarSchema,
    sales: DataFrame,
    build_report: Callable[[DataFrame], Report],
    count_rows: Callable[[DataFrame], int] = lambda sales: sales.count(),
) -> Report:
    """Build a sales report sorted by order or customer, with a paging index if the star schema is persisted.

    The index limits dimension joins to the sales near the requested page.
    """
    report = build_report(sales)
    if not star.is_stored:
        return report
    sort_column = report.order[0]
    key_source = star.table(DIM_CUSTOMER) if sort_column == "customer_code" else sales

    def build_report_for_keys(sort_keys: DataFrame) -> Report:
        matched_df = key_source.join(
            F.broadcast(sort_keys.toDF("_lead")),
            F.col(sort_column).eqNullSafe(F.col("_lead")),
            "left_semi",
        )
        return build_report(
            matched_df
            if key_source is sales
            else sales.join(F.broadcast(matched_df), "customer_key", "left_semi")
        )

    return replace(
        report,
        outline=PagingIndex(
            lambda: count_rows(sales),
            key_source.select(sort_column),
            build_report_for_keys,
        ),
    )


def _count_line_store_pairs(star: StarSchema, order_lines: DataFrame) -> int:
    """Compute the row count of the line-to-store join from per-product counts, avoiding the fan-out."""
    store_counts = (
        _stock_totals(star).groupBy("product_key").agg(F.count("*").alias("stores"))
    )
    product_counts = (
        order_lines.groupBy("product_key").count().join(store_counts, "product_key")
    )
    return product_counts.agg(F.sum(F.col("count") * F.col("stores"))).first()[0] or 0


def _collect_stores_by_product(
    star: StarSchema,
    product_code: str,
    product_columns: Sequence[str],
    store_columns: Sequence[str],
) -> DataFrame:
    """Collect each stocked product's stores into a sorted `members` array, bounded in size by the store count."""
    stock = star.describe(
        _stock_totals(star, product_code=product_code), *product_columns, *store_columns
    )
    stock = stock.withColumnRenamed("total_inventory", "inventory_available")
    sorted_stores = F.sort_array(F.collect_list(F.struct(*store_columns))).alias(
        "members"
    )
    return prepare_for_skew_join(
        stock.groupBy("product_key", *product_columns).agg(sorted_stores)
    )


def _filter_sales(star: StarSchema, order_code: str, **code_filters: str) -> DataFrame:
    return star.restrict(star.sales, **code_filters).filter(
        equals("order_code", order_code)
    )


def _stock_totals(star: StarSchema, **code_filters: str) -> DataFrame:
    return star.restrict(star.table(AGG_INVENTORY_STORE_PRODUCT), **code_filters)
