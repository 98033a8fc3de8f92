"""Source table specs: two operational databases, two change logs and the order feed."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tillhouse.functions.money import PRICE_TYPE
from tillhouse.model.spec import Field, TableSpec, code_field, text

CREATED_AT = Field(
    "created_at", TimestampNTZType(), "When the source wrote the row, in local time"
)
CHANGE_ID = Field(
    "change_id", LongType(), "Place in the log; a higher number is a later change"
)
CHANGED_AT = Field(
    "changed_at", TimestampNTZType(), "When the change was made, in local time"
)

OFFICES = TableSpec(
    "offices",
    "A city and its representative office",
    (
        code_field("city_code", "Business code of the city"),
        text("city", 200, "Name of the city; different cities can share one"),
        text("office_address", 300, "Address of the representative office"),
        text("state", 100, "State that the city lies in", nullable=True),
        CREATED_AT,
    ),
    key=("city_code",),
)

STORES = TableSpec(
    "stores",
    "A store",
    (
        code_field("store_code", "Business code of the store"),
        code_field("city_code", "City that the store is in", parent="offices"),
        text("phone", 30, "Phone number as typed", nullable=True),
        CREATED_AT,
    ),
    key=("store_code",),
)

PRODUCTS = TableSpec(
    "products",
    "A catalog entry",
    (
        code_field("product_code", "Business code of the product"),
        text(
            "product_description", 300, "Display name; different products can share one"
        ),
        text("size", 50, "Size as typed", nullable=True),
        Field("weight", DecimalType(10, 2), "Weight of one unit", nullable=True),
        Field("list_price", PRICE_TYPE, "Catalog price of one unit"),
        CREATED_AT,
    ),
    key=("product_code",),
)

ORDER_HEADERS = TableSpec(
    "order_headers",
    "An order; it names no store",
    (
        code_field("order_code", "Business code of the order"),
        Field("order_date", DateType(), "Day on which the order was placed"),
        code_field(
            "customer_code", "Customer who placed the order", parent="customers"
        ),
    ),
    key=("order_code",),
)

ORDER_LINES = TableSpec(
    "order_lines",
    "A product in an order",
    (
        code_field(
            "order_code", "Order that the line belongs to", parent="order_headers"
        ),
        code_field("product_code", "Product ordered", parent="products"),
        Field("quantity", IntegerType(), "Units ordered", minimum=1),
        Field("unit_price", PRICE_TYPE, "Price of one unit in this order", minimum=0),
        CREATED_AT,
    ),
    key=("order_code", "product_code"),
)

STOCK_COUNTS = TableSpec(
    "stock_counts",
    "Units of a product in a store at a moment",
    (
        code_field("store_code", "Store that counted", parent="stores"),
        code_field("product_code", "Product counted", parent="products"),
        Field("on_hand", IntegerType(), "Units in the store", minimum=0),
        CREATED_AT,
    ),
    key=("store_code", "product_code", "created_at"),
)

# city_code is not declared as a foreign key because unknown cities are repaired rather than rejected.
CUSTOMERS = TableSpec(
    "customers",
    "A customer",
    (
        code_field("customer_code", "Business code of the customer"),
        text("customer_name", 200, "Display name; different customers can share one"),
        code_field("city_code", "City that the customer lives in"),
        Field("first_order_date", DateType(), "Recorded day of the first order"),
    ),
    key=("customer_code",),
)

TRAVEL_CUSTOMERS = TableSpec(
    "travel_customers",
    "A customer who came with a tour",
    (
        code_field("customer_code", "The customer", parent="customers"),
        text("tour_guide", 200, "Guide who brought the customer"),
        CREATED_AT,
    ),
    key=("customer_code",),
)

POSTAL_CUSTOMERS = TableSpec(
    "postal_customers",
    "A customer who orders by post",
    (
        code_field("customer_code", "The customer", parent="customers"),
        text("postal_address", 300, "Address to deliver to"),
        CREATED_AT,
    ),
    key=("customer_code",),
)

STORE_CHANGES = TableSpec(
    "store_changes",
    "The whole new state of a store after an insert or update",
    (CHANGE_ID, *STORES.pick("store_code", "city_code", "phone"), CHANGED_AT),
    key=("change_id",),
)

CUSTOMER_CHANGES = TableSpec(
    "customer_changes",
    "The whole new state of a customer after an insert or update",
    (CHANGE_ID, *CUSTOMERS.fields, CHANGED_AT),
    key=("change_id",),
)

ORDER_INTAKE = TableSpec(
    "order_intake",
    "An order line with its header fields, as submitted and before any check",
    (
        Field("intake_id", LongType(), "Number of the submission, rising with arrival"),
        text("order_code", None, "Submitted order code", nullable=True),
        text("order_date", None, "Submitted order date", nullable=True),
        Field(
            "customer_code",
            StringType(),
            "Submitted customer code",
            nullable=True,
            parent="customers",
        ),
        Field(
            "product_code",
            StringType(),
            "Submitted product code",
            nullable=True,
            parent="products",
        ),
        text("quantity", None, "Submitted units", nullable=True),
        text("unit_price", None, "Submitted price of one unit", nullable=True),
        Field(
            "created_at",
            TimestampNTZType(),
            "When the line was submitted, if known",
            nullable=True,
        ),
    ),
    key=("intake_id",),
)

SALES_DATABASE = (OFFICES, STORES, PRODUCTS, ORDER_HEADERS, ORDER_LINES, STOCK_COUNTS)
CUSTOMER_DATABASE = (CUSTOMERS, TRAVEL_CUSTOMERS, POSTAL_CUSTOMERS)
SOURCE_TABLES = (*SALES_DATABASE, *CUSTOMER_DATABASE)
INPUT_TABLES = {
    spec.name: spec
    for spec in (*SOURCE_TABLES, STORE_CHANGES, CUSTOMER_CHANGES, ORDER_INTAKE)
}
