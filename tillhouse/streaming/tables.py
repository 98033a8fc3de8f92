"""Specs for tables maintained only by streaming loads."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.types import BooleanType

from tillhouse.model.dimensional import SALES_MEASURES
from tillhouse.model.operational import (
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCTS,
    STOCK_COUNTS,
)
from tillhouse.model.spec import Field, TableSpec
from tillhouse.quality.intake import INTAKE_QUARANTINE

DAILY_TOP_PRODUCT = TableSpec(
    "daily_top_product",
    "A day's best seller by units",
    (
        *ORDER_HEADERS.pick("order_date"),
        *PRODUCTS.pick("product_code", "product_description"),
        *SALES_MEASURES,
    ),
    key=("order_date",),
)
RECEIVED_ORDERS = replace(
    ORDER_HEADERS,
    name="received_orders",
    comment="An order that has come in as a stream",
)
PENDING_LINES = TableSpec(
    "waiting_lines",
    "An order line whose order, customer or product is not known yet",
    ORDER_LINES.pick("order_code", "product_code", "quantity", "unit_price"),
    key=ORDER_LINES.key,
)
PENDING_COUNTS = replace(
    STOCK_COUNTS,
    name="waiting_counts",
    comment="A count whose store or product is not known yet",
)
VALIDATED_INTAKE = TableSpec(
    "screened_intake",
    "A submission as it was sent, with the verdict on it",
    (
        *INTAKE_QUARANTINE.fields,
        Field("is_accepted", BooleanType(), "Whether it breaks no rule"),
    ),
    key=INTAKE_QUARANTINE.key,
    partitioned_by=("is_accepted",),
)

# Maps each streamed source table to the state table maintained for it alongside the star schema.
STREAM_STATE_TABLES = {
    "order_lines": PENDING_LINES,
    "order_headers": RECEIVED_ORDERS,
    "stock_counts": PENDING_COUNTS,
    "order_intake": VALIDATED_INTAKE,
}
