"""Load the star schema: dimensions are upserted, facts are append-only, and no rows are deleted."""

from __future__ import annotations

import datetime
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.dimensional import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    STAR_TABLES,
)
from tillhouse.model.spec import TableSpec
from tillhouse.operators.frames import estimate_row_count, repartition_by_row_count
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.ordering import first_per_group
from tillhouse.runtime import materialize, map_concurrently, run_concurrently
from tillhouse.sources.extracts import Sources
from tillhouse.star.dimensions import (
    build_city_dimension,
    build_customer_dimension,
    build_date_dimension,
    generate_date_range,
    build_store_dimension,
)
from tillhouse.star.facts import (
    attribute_orders_to_stores,
    deduplicate_order_lines,
    build_sales_facts,
    build_inventory_facts,
)
from tillhouse.star.view import StarSchema
from tillhouse.star.warehouse import Warehouse

Loader = Callable[[Warehouse, Sources], None]


def load_cities(warehouse: Warehouse, sources: Sources) -> None:
    """Upsert the office cities, plus a placeholder row for each customer city without an office."""
    warehouse.dim_city.merge(
        build_city_dimension(sources["offices"], sources["customers"])
    )


def load_office_cities(warehouse: Warehouse, sources: Sources) -> None:
    """Upsert only the office cities, which is all that stores need and avoids reading the customers."""
    warehouse.dim_city.merge(sources["offices"])


def load_stores(warehouse: Warehouse, sources: Sources) -> None:
    """Upsert stores after cities are loaded. A store that moved to a city without an office is not updated."""
    warehouse.dim_store.merge(
        _with_city_key(
            warehouse, build_store_dimension(sources["stores"], sources["offices"])
        )
    )


def load_products(warehouse: Warehouse, sources: Sources) -> None:
    warehouse.dim_product.merge(sources["products"])


def load_customers(
    warehouse: Warehouse, sources: Sources, at_most: int | None = None
) -> None:
    """Upsert customers after cities are loaded. Customer type and city are recomputed on every load.

    A stored row with a higher `last_change_id` takes precedence, so a stale extract cannot revert change feed updates.
    """
    customers = _with_city_key(warehouse, sources["customers"])
    if not warehouse.dim_customer.is_blank():
        changed_customers = (
            warehouse.dim_customer.read()
            .filter(F.isnotnull("last_change_id"))
            .drop("customer_type")
        )
        if at_most is not None:
            changed_customers = prefilter_by_keys(
                changed_customers, customers.select("customer_code"), at_most
            )
        stored_versions = changed_customers.join(
            customers, "customer_code", "left_semi"
        )
        all_versions = customers.unionByName(stored_versions, allowMissingColumns=True)
        customers = first_per_group(
            all_versions, ["customer_code"], ["-last_change_id"]
        )
    dimension_df = build_customer_dimension(
        customers, sources["travel_customers"], sources["postal_customers"]
    )
    warehouse.dim_customer.merge(dimension_df, at_most)


def load_members(warehouse: Warehouse, sources: Sources) -> None:
    """Upsert the city, store, customer and product dimensions used for surrogate key lookups."""

    def load_cities_stores_and_customers() -> None:
        load_cities(warehouse, sources)
        _run_loads_concurrently(warehouse, sources, load_stores, load_customers)

    run_concurrently(
        warehouse.spark,
        load_cities_stores_and_customers,
        lambda: load_products(warehouse, sources),
    )


def load_stock_dimensions(warehouse: Warehouse, sources: Sources) -> None:
    """Upsert only the dimensions that inventory facts need: stores, their cities, and products."""

    def load_cities_and_stores() -> None:
        load_office_cities(warehouse, sources)
        load_stores(warehouse, sources)

    run_concurrently(
        warehouse.spark,
        load_cities_and_stores,
        lambda: load_products(warehouse, sources),
    )


def add_dates(warehouse: Warehouse, dates: DataFrame) -> None:
    """Insert missing dates into the date dimension. Date attributes are immutable, so no rows are updated."""
    warehouse.dim_date.create()
    new_dates = materialize(warehouse.dim_date.absent(build_date_dimension(dates)))
    if not new_dates.isEmpty():
        warehouse.dim_date.append(new_dates)


def fill_calendar(
    warehouse: Warehouse, start_date: datetime.date, end_date: datetime.date
) -> None:
    """Fill gaps in the date dimension from `start_date` to `end_date`, inclusive."""
    add_dates(warehouse, generate_date_range(warehouse.spark, start_date, end_date))


def load_all_dates(warehouse: Warehouse, sources: Sources) -> None:
    """Insert the date of every order and stock count. Gaps between dates are not filled."""
    order_dates = sources["order_headers"].select("order_date")
    add_dates(
        warehouse,
        order_dates.union(sources["stock_counts"].select(F.to_date("created_at"))),
    )


def load_referenced_dates(
    warehouse: Warehouse, sources: Sources, star: StarSchema
) -> None:
    """Insert the dates of non-orphan orders and stock counts. Rows whose date is already stored are not checked."""
    warehouse.dim_date.create()
    stored_dates = warehouse.dim_date.read().select("full_date")
    full_date = F.col("full_date")
    orders = sources["order_headers"].join(
        stored_dates, full_date == F.col("order_date"), "left_anti"
    )
    counts = sources["stock_counts"].join(
        stored_dates, full_date == F.to_date("created_at"), "left_anti"
    )

    def drop_orphans(df: DataFrame, dimension: TableSpec) -> DataFrame:
        return df.join(star.table(dimension), list(dimension.key), "left_semi")

    matched_sources = {
        "order_headers": drop_orphans(orders, DIM_CUSTOMER),
        "stock_counts": drop_orphans(drop_orphans(counts, DIM_STORE), DIM_PRODUCT),
    }
    load_all_dates(warehouse, matched_sources)


def load_sales(
    warehouse: Warehouse, sources: Sources, *, integrated: bool = False
) -> None:
    """Append new sales facts. The dimensions must already be loaded.

    Order/product pairs already stored in any month are dropped first, so only new lines are joined to orders.
    A single shuffle by order is reused for the anti-join, the deduplication and the order join.
    """
    lines = sources["order_lines"]
    keyed_lines = lines.join(
        warehouse.dim_product.read().select("product_code", "product_key"),
        "product_code",
    )
    new_lines = deduplicate_order_lines(
        warehouse.fact_sales.absent(keyed_lines, estimate_row_count(lines)),
        ["product_key"],
    )
    orders = attribute_orders_to_stores(
        sources["order_headers"],
        warehouse.dim_customer.read(),
        warehouse.dim_store.read(),
    )
    # Integrated orders have no exact duplicates, but may have conflicting rows for the same order code.
    warehouse.fact_sales.append(
        build_sales_facts(
            new_lines, orders.dropDuplicates(["order_code"]) if integrated else orders
        )
    )


def load_stock(warehouse: Warehouse, sources: Sources) -> None:
    """Insert new inventory facts without overwriting stored daily counts. The dimensions must already be loaded.

    A single shuffle by product is reused for selecting each day's first count and for the product lookup.
    """
    counts = repartition_by_row_count(
        sources["stock_counts"],
        estimate_row_count(sources["stock_counts"]),
        "product_code",
    )
    facts = build_inventory_facts(
        counts, warehouse.dim_store.read(), warehouse.dim_product.read()
    )
    warehouse.fact_inventory.insert_absent(facts)


def load_warehouse(
    warehouse: Warehouse, sources: Sources, *, integrated: bool = False
) -> None:
    """Run one incremental load. Dimensions are loaded first, so an interrupted run leaves no orphan facts.

    `integrated` sources have no orphans, so the shuffles that detect them are skipped.
    """
    warehouse.create(STAR_TABLES)
    if integrated:
        _run_loads_concurrently(warehouse, sources, load_members, load_all_dates)
    else:
        load_members(warehouse, sources)
        load_referenced_dates(warehouse, sources, warehouse.star())
    _run_loads_concurrently(
        warehouse, sources, partial(load_sales, integrated=integrated), load_stock
    )


def _run_loads_concurrently(
    warehouse: Warehouse, sources: Sources, *loaders: Loader
) -> None:
    map_concurrently(
        warehouse.spark, lambda loader: loader(warehouse, sources), loaders
    )


def _with_city_key(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    return df.join(
        warehouse.dim_city.read().select("city_code", "city_key"), "city_code"
    )
