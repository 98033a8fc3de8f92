"""Job entry points that load a directory of extracts and return the stored result.

Each job writes to `target_dir`, or to a new scratch directory if it is omitted.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.dimensional import (
    AGG_INVENTORY_CITY_PRODUCT,
    AGG_INVENTORY_STORE_PRODUCT,
    AGG_SALES_CITY_DAY,
    AGG_SALES_CITY_MONTH,
    AGG_SALES_PRODUCT_MONTH,
    DIM_DATE,
    STAR_TABLES,
    WAREHOUSE_TABLES,
)
from tillhouse.model.spec import TableSpec
from tillhouse.plans import loads
from tillhouse.plans.build import build_warehouse
from tillhouse.plans.history import CUSTOMER_HISTORY, build_customer_versions
from tillhouse.plans.integration import IntegrationLayer
from tillhouse.plans.order_book import OrderBook
from tillhouse.plans.summaries import audit_tables, compute_table_totals
from tillhouse.runtime import new_scratch_path
from tillhouse.sources.extracts import Extracts
from tillhouse.star.listings import (
    build_customer_listing,
    build_sales_listing,
    build_inventory_listing,
)
from tillhouse.star.live import VirtualStarSchema
from tillhouse.star.warehouse import Warehouse

CALENDAR_START = datetime.date(2022, 1, 1)
CALENDAR_END = datetime.date(2024, 12, 31)
INTAKE_LOAD_TIME = datetime.datetime(2025, 2, 1)
IMPORTED_BATCH_PREFIX = "IMP-"

DATE_COLUMNS = [
    "full_date",
    *[column for column in DIM_DATE.columns if column != "full_date"],
]


def build_warehouse_end_to_end(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Run every stage from sources to cubes and return control totals for all twelve tables."""
    warehouse = Warehouse(spark, target_dir)
    build_warehouse(warehouse, Extracts(spark, data_dir))
    return compute_table_totals(warehouse, WAREHOUSE_TABLES)


def integrate_sources(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the integration layer, and account for every source row as repeated, rejected or written."""
    layer = IntegrationLayer(spark, target_dir or new_scratch_path(spark, "warehouse"))
    layer.rebuild(Extracts(spark, data_dir))
    return layer.summary()


def quarantine_worklist(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the integration layer, and list the codes that keep rows in its quarantine."""
    layer = IntegrationLayer(spark, target_dir or new_scratch_path(spark, "warehouse"))
    layer.rebuild(Extracts(spark, data_dir))
    return layer.rejections()


def audit_warehouse(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the star schema and validate the stored tables against their key, foreign key and value constraints."""
    warehouse = Warehouse(spark, target_dir)
    loads.load_warehouse(warehouse, Extracts(spark, data_dir))
    return audit_tables(warehouse, STAR_TABLES)


def validate_before_publish(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Count the broken rules of each source table, and rebuild the integration layer only if there are none."""
    layer = IntegrationLayer(spark, target_dir or new_scratch_path(spark, "warehouse"))
    return layer.rebuild_if_valid(Extracts(spark, data_dir))


def load_dim_city(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the city dimension, adding a placeholder for each city that has customers but no office."""
    warehouse = Warehouse(spark, target_dir)
    loads.load_cities(warehouse, Extracts(spark, data_dir))
    return warehouse.dim_city.read().select(
        "city_code", "city_key", "city", "state", "office_address"
    )


def load_dim_customer(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the customer dimension with each customer's city and type."""
    warehouse = Warehouse(spark, target_dir)
    sources = Extracts(spark, data_dir)
    loads.load_cities(warehouse, sources)
    loads.load_customers(warehouse, sources)
    return build_customer_listing(warehouse).select(
        "customer_code",
        "customer_key",
        "customer_name",
        "first_order_date",
        "city_code",
        "city",
        "customer_type",
    )


def build_customer_history(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer history, with the validity period of each version."""
    history_table = Warehouse(spark, target_dir).table(CUSTOMER_HISTORY)
    sources = Extracts(spark, data_dir)
    history_table.replace(
        build_customer_versions(sources["customers"], sources["customer_changes"])
    )
    return history_table.read()


def load_dim_date(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the dates of orders from known customers and of stock counts for known stores and products."""
    warehouse = Warehouse(spark, target_dir)
    sources = Extracts(spark, data_dir)
    loads.load_referenced_dates(warehouse, sources, VirtualStarSchema(sources))
    return warehouse.dim_date.read().select(*DATE_COLUMNS)


def fill_calendar(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    first: datetime.date = CALENDAR_START,
    last: datetime.date = CALENDAR_END,
) -> DataFrame:
    """Load the order dates, fill in missing dates between `first` and `last`, and flag those as `added`."""
    warehouse = Warehouse(spark, target_dir)
    loads.add_dates(
        warehouse, Extracts(spark, data_dir)["order_headers"].select("order_date")
    )
    existing_dates_df = warehouse.dim_date.read().select(
        "date_key", F.lit(True).alias("was_stored")
    )
    loads.fill_calendar(warehouse, first, last)
    calendar_df = warehouse.dim_date.read().join(existing_dates_df, "date_key", "left")
    return calendar_df.select(*DATE_COLUMNS, F.isnull("was_stored").alias("added"))


def load_fact_sales(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the sales fact table, attributing each sale to the first store in the customer's city."""
    warehouse = Warehouse(spark, target_dir)
    sources = Extracts(spark, data_dir)
    loads.load_members(warehouse, sources)
    loads.load_sales(warehouse, sources)
    return build_sales_listing(warehouse)


def load_fact_inventory(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the inventory fact table, keeping the first stock count per store, product and day."""
    warehouse = Warehouse(spark, target_dir)
    sources = Extracts(spark, data_dir)
    loads.load_stock_dimensions(warehouse, sources)
    loads.load_stock(warehouse, sources)
    return build_inventory_listing(warehouse)


def append_order_intake(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    load_time: datetime.datetime = INTAKE_LOAD_TIME,
) -> DataFrame:
    """Append the submitted order lines to a stored copy of the orders and return the outcome of each line."""
    order_book = OrderBook(spark, target_dir)
    sources = Extracts(spark, data_dir)
    order_book.start_from(sources)
    return order_book.append_intake(sources, load_time)


def reload_order_batch(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    prefix: str = IMPORTED_BATCH_PREFIX,
) -> DataFrame:
    """Replace one batch in a stored copy of the orders with its resubmission and return all stored order lines."""
    order_book = OrderBook(spark, target_dir)
    sources = Extracts(spark, data_dir)
    order_book.start_from(sources)
    order_book.reload_batch(sources, prefix)
    return order_book.order_lines().select(
        "order_code",
        "product_code",
        "order_date",
        "customer_code",
        "quantity",
        "unit_price",
    )


def agg_sales_city_month(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write sales aggregated by city and month."""
    return _write_cube(spark, data_dir, AGG_SALES_CITY_MONTH, target_dir)


def agg_sales_city_day(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write sales aggregated by city and day. Used by the trend and top-city reports."""
    return _write_cube(spark, data_dir, AGG_SALES_CITY_DAY, target_dir)


def agg_sales_product_month(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write sales aggregated by product and month, including sales with no store."""
    return _write_cube(spark, data_dir, AGG_SALES_PRODUCT_MONTH, target_dir)


def agg_inventory_city_product(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write inventory by city and product, summed over all count dates."""
    return _write_cube(spark, data_dir, AGG_INVENTORY_CITY_PRODUCT, target_dir)


def agg_inventory_store_product(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write inventory by store and product, summed over all count dates. Used by the stock lookups."""
    return _write_cube(spark, data_dir, AGG_INVENTORY_STORE_PRODUCT, target_dir)


def _write_cube(
    spark: SparkSession, data_dir: str, cube: TableSpec, target_dir: str | None = None
) -> DataFrame:
    """Write a single cube directly from the extracts, without first loading the dimension and fact tables."""
    return VirtualStarSchema.from_folder(spark, data_dir).store_cube(
        cube, target_dir or new_scratch_path(spark, "cubes")
    )
