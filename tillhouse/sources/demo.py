"""Synthetic source tables of configurable size for demos.

Random values are derived from a hash of the seed and row ID, so the output is independent of partitioning.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.model.operational import INPUT_TABLES
from tillhouse.sources.extracts import Sources

FIRST_DAY = datetime.date(2022, 1, 1)
LAST_DAY = datetime.date(2024, 12, 31)
STOCKTAKING_DAY = datetime.date(2024, 1, 1)
STATES = ("North", "Center", "South")
SIZES = ("S", "M", "L")


@dataclass(frozen=True)
class DemoChain:
    """Generates retail data with one stock count per store and product, and at least one subtype per customer."""

    orders: int = 100_000
    two_line_orders: int = 21
    customers: int = 1_000
    products: int = 50
    stores: int = 20
    cities: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.customers, self.stores, self.cities) < 1 or self.products < 2:
            raise ValueError(
                "a demo chain needs a city, a store, a customer and two products"
            )

    def sources(self, spark: SparkSession) -> Sources:
        return {
            **self._places(spark),
            **self._catalog(spark),
            **self._people(spark),
            **self._orders(spark),
        }

    def _places(self, spark: SparkSession) -> Sources:
        state = F.get(F.lit(list(STATES)), (F.col("id") % len(STATES)).cast("int"))
        city_code = _generate_code("CY", F.col("id") % self.cities)
        return {
            **_build_demo_table(
                "offices",
                spark.range(self.cities),
                _generate_code("CY"),
                _generate_code("City "),
                _generate_code("Office "),
                state,
            ),
            **_build_demo_table(
                "stores",
                spark.range(self.stores),
                _generate_code("S"),
                city_code,
                F.format_string("000%07d", "id"),
            ),
        }

    def _catalog(self, spark: SparkSession) -> Sources:
        size = F.get(
            F.lit(list(SIZES)), self._draw("size", 0, len(SIZES) - 1).cast("int")
        )
        attributes = (
            _generate_code("Product "),
            size,
            self._draw("weight", 50, 500) / 100,
            self._draw("list price", 100, 1000),
        )
        stock_keys = _generate_code("S", F.col("id") % self.stores), _generate_code(
            "P", F.floor(F.col("id") / self.stores)
        )
        stock_values = self._draw("on hand", 0, 500), timestamp_ntz_literal(
            STOCKTAKING_DAY
        )
        return {
            **_build_demo_table(
                "products", spark.range(self.products), _generate_code("P"), *attributes
            ),
            **_build_demo_table(
                "stock_counts",
                spark.range(self.stores * self.products),
                *stock_keys,
                *stock_values,
            ),
        }

    def _people(self, spark: SparkSession) -> Sources:
        customer_ids = spark.range(self.customers)
        subtype = self._draw("subtype", 0, 2)
        city_code = _generate_code("CY", self._draw("city", 0, self.cities - 1))
        return {
            **_build_demo_table(
                "customers",
                customer_ids,
                _generate_code("C"),
                _generate_code("Customer "),
                city_code,
                F.lit(FIRST_DAY),
            ),
            **_build_demo_table(
                "travel_customers",
                customer_ids.filter(subtype != 0),
                _generate_code("C"),
                _generate_code("Guide "),
            ),
            **_build_demo_table(
                "postal_customers",
                customer_ids.filter(subtype != 1),
                _generate_code("C"),
                _generate_code("Box "),
            ),
        }

    def _orders(self, spark: SparkSession) -> Sources:
        order_ids = spark.range(self.orders)
        order_date = F.date_add(
            F.lit(FIRST_DAY),
            self._draw("day", 0, (LAST_DAY - FIRST_DAY).days).cast("int"),
        )
        customer_code = _generate_code(
            "C", self._draw("customer", 0, self.customers - 1)
        )
        last_line_index = (F.col("id") < self.two_line_orders).cast("int")
        lines = order_ids.withColumn(
            "line", F.explode(F.sequence(F.lit(0), last_line_index))
        )
        # The second line's offset is nonzero modulo the product count, so it always gets a different product.
        product_index = self._draw("product", 0, self.products - 1) + F.col(
            "line"
        ) * self._draw("step", 1, self.products - 1)
        line_values = self._draw("quantity", 1, 10, "line"), self._draw(
            "price", 100, 1000, "line"
        )
        return {
            **_build_demo_table(
                "order_headers",
                order_ids,
                _generate_code("SO-"),
                order_date,
                customer_code,
            ),
            **_build_demo_table(
                "order_lines",
                lines,
                _generate_code("SO-"),
                _generate_code("P", product_index % self.products),
                *line_values,
            ),
        }

    def _draw(self, salt: str, low: int, high: int, *extra_hash_columns: str) -> Column:
        """Return a deterministic, uniformly distributed integer between `low` and `high`, inclusive."""
        return (
            F.pmod(
                F.xxhash64(F.lit(self.seed), F.lit(salt), "id", *extra_hash_columns),
                F.lit(high - low + 1),
            )
            + low
        )


def _generate_code(prefix: str, index: Column | None = None) -> Column:
    return F.concat(F.lit(prefix), (F.col("id") if index is None else index) + 1)


def _build_demo_table(name: str, df: DataFrame, *values: Column) -> Sources:
    """Cast and alias `values` to the table's declared schema. An omitted `created_at` defaults to `FIRST_DAY`."""
    columns = zip(
        [*values, timestamp_ntz_literal(FIRST_DAY)], INPUT_TABLES[name].fields
    )
    return {
        name: df.select(
            *[value.cast(field.type).alias(field.name) for value, field in columns]
        )
    }
