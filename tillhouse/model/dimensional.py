"""Warehouse table specs: five dimensions, two fact tables and five aggregate cubes."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tillhouse.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from tillhouse.model.operational import (
    CUSTOMERS,
    OFFICES,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCTS,
    STOCK_COUNTS,
    STORES,
)
from tillhouse.model.spec import Field, TableSpec

# Stored values of customer_type, and the placeholder office address for a city that has no office yet.
POSTAL = "buu_dien"
TRAVEL = "du_lich"
POSTAL_AND_TRAVEL = "ca_hai"
ORDINARY = "thuong"
UNKNOWN_ADDRESS = "chua_cap_nhat"

CUSTOMER_TYPES = (POSTAL, TRAVEL, POSTAL_AND_TRAVEL, ORDINARY)

# Number of hash buckets for the dimensions that grow with the business.
MEMBER_BUCKETS = 16

YEAR = Field("year", IntegerType(), "Calendar year")
MONTH = Field("month", IntegerType(), "Month of the year, from 1")
DAY = Field("day", IntegerType(), "Day of the month, from 1")

DATE_KEY = Field("date_key", IntegerType(), "The day, as yyyymmdd", parent="dim_date")
CITY_KEY = Field("city_key", LongType(), "The city", parent="dim_city")
STORE_KEY = Field("store_key", LongType(), "The store", parent="dim_store")
PRODUCT_KEY = Field("product_key", LongType(), "The product", parent="dim_product")
CUSTOMER_KEY = Field("customer_key", LongType(), "The customer", parent="dim_customer")

SALES_MEASURES = (
    Field("total_quantity", LongType(), "Units sold"),
    Field("total_sales", TOTAL_TYPE, "Summed amounts"),
)
STOCK_MEASURES = (
    Field("total_inventory", LongType(), "Units counted, summed over all count dates"),
)


def _surrogate_key_field(name: str) -> Field:
    return Field(
        name, LongType(), "Generated number of the row; it never changes", minimum=1
    )


def _cube_spec(
    name: str, comment: str, grain: tuple[Field, ...], measures: tuple[Field, ...]
) -> TableSpec:
    key = tuple(field.name for field in grain)
    partition_cols = ("year", "month") if MONTH in grain else ()
    return TableSpec(
        name, comment, (*grain, *measures), key=key, partitioned_by=partition_cols
    )


DIM_DATE = TableSpec(
    "dim_date",
    "A day on which an order was placed or stock was counted",
    (
        Field("date_key", IntegerType(), "The day, as yyyymmdd"),
        Field("full_date", DateType(), "The day"),
        DAY,
        MONTH,
        Field("quarter", IntegerType(), "Quarter of the year, from 1"),
        YEAR,
        Field("day_of_week", IntegerType(), "From 1 for Sunday to 7 for Saturday"),
        Field("is_weekend", BooleanType(), "Whether it is a Saturday or a Sunday"),
    ),
    key=("date_key",),
)

DIM_CITY = TableSpec(
    "dim_city",
    "A city that has an office or a customer",
    (
        _surrogate_key_field("city_key"),
        *OFFICES.pick("city_code", "city", "state", "office_address"),
    ),
    key=("city_code",),
    surrogate="city_key",
)

DIM_STORE = TableSpec(
    "dim_store",
    "A store, in its current city",
    (_surrogate_key_field("store_key"), *STORES.pick("store_code", "phone"), CITY_KEY),
    key=("store_code",),
    surrogate="store_key",
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    "A product, as the catalog describes it now",
    (
        _surrogate_key_field("product_key"),
        *PRODUCTS.pick(
            "product_code", "product_description", "size", "weight", "list_price"
        ),
    ),
    key=("product_code",),
    surrogate="product_key",
    buckets=MEMBER_BUCKETS,
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    "A customer, with their current name, city and type",
    (
        _surrogate_key_field("customer_key"),
        *CUSTOMERS.pick("customer_code", "customer_name"),
        CITY_KEY,
        *CUSTOMERS.pick("first_order_date"),
        Field(
            "customer_type",
            StringType(),
            "Postal, travel, both or neither",
            allowed=CUSTOMER_TYPES,
        ),
        Field(
            "last_change_id",
            LongType(),
            "The logged change that the row shows, if any",
            nullable=True,
        ),
    ),
    key=("customer_code",),
    surrogate="customer_key",
    buckets=MEMBER_BUCKETS,
)

FACT_SALES = TableSpec(
    "fact_sales",
    "A product sold in an order",
    (
        _surrogate_key_field("fact_order_id"),
        DATE_KEY,
        CUSTOMER_KEY,
        PRODUCT_KEY,
        Field(
            "store_key",
            LongType(),
            "First store in the customer's city",
            nullable=True,
            parent="dim_store",
        ),
        *ORDER_HEADERS.pick("order_code", "order_date"),
        *ORDER_LINES.pick("quantity", "unit_price"),
        Field("amount", AMOUNT_TYPE, "Units times the ordered price"),
        YEAR,
        MONTH,
    ),
    key=("order_code", "product_key"),
    surrogate="fact_order_id",
    partitioned_by=("year", "month"),
)

FACT_INVENTORY = TableSpec(
    "fact_inventory",
    "A day's first count of a product in a store",
    (
        _surrogate_key_field("fact_inventory_id"),
        DATE_KEY,
        STORE_KEY,
        PRODUCT_KEY,
        *STOCK_COUNTS.pick("on_hand"),
        Field(
            "counted_at", TimestampNTZType(), "When the count was taken, in local time"
        ),
        YEAR,
        MONTH,
    ),
    key=("date_key", "store_key", "product_key"),
    surrogate="fact_inventory_id",
    partitioned_by=("year", "month"),
)

AGG_SALES_CITY_DAY = _cube_spec(
    "agg_sales_city_day",
    "Sales by the credited store's city and day",
    (CITY_KEY, YEAR, MONTH, DAY),
    SALES_MEASURES,
)
AGG_SALES_CITY_MONTH = _cube_spec(
    "agg_sales_city_month",
    "Sales by the credited store's city and month",
    (CITY_KEY, YEAR, MONTH),
    SALES_MEASURES,
)
AGG_SALES_PRODUCT_MONTH = _cube_spec(
    "agg_sales_product_month",
    "Sales by product and month, with or without a store",
    (PRODUCT_KEY, YEAR, MONTH),
    SALES_MEASURES,
)
AGG_INVENTORY_STORE_PRODUCT = _cube_spec(
    "agg_inventory_store_product",
    "Stock by store and product",
    (STORE_KEY, PRODUCT_KEY),
    STOCK_MEASURES,
)
AGG_INVENTORY_CITY_PRODUCT = _cube_spec(
    "agg_inventory_city_product",
    "Stock by the store's city and product",
    (CITY_KEY, PRODUCT_KEY),
    STOCK_MEASURES,
)

DIMENSIONS = (DIM_DATE, DIM_CITY, DIM_STORE, DIM_PRODUCT, DIM_CUSTOMER)
FACTS = (FACT_SALES, FACT_INVENTORY)
SALES_CUBES = (AGG_SALES_CITY_DAY, AGG_SALES_CITY_MONTH, AGG_SALES_PRODUCT_MONTH)
STOCK_CUBES = (AGG_INVENTORY_STORE_PRODUCT, AGG_INVENTORY_CITY_PRODUCT)
CUBES = (*SALES_CUBES, *STOCK_CUBES)
STAR_TABLES = (*DIMENSIONS, *FACTS)
WAREHOUSE_TABLES = (*STAR_TABLES, *CUBES)
