"""The star schema as lazily evaluated views over the source tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.dimensional import (
    AGG_INVENTORY_STORE_PRODUCT,
    DIM_CITY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
)
from tillhouse.model.spec import TableSpec
from tillhouse.operators.frames import repartition_by_row_count
from tillhouse.operators.joins import semi_join_parent
from tillhouse.sources.extracts import Extracts, Sources
from tillhouse.sources.table import StoredTable
from tillhouse.star import facts
from tillhouse.star.cubes import (
    CUBE_SOURCES,
    code_column,
    aggregate_cube,
    to_business_key_spec,
)
from tillhouse.star.dimensions import build_customer_dimension, build_store_dimension
from tillhouse.star.view import StarSchema


class VirtualStarSchema(StarSchema):
    """A virtual equivalent of an initial load, with business keys in place of surrogate keys.

    Supports every report without writing any data, at the cost of recomputing the load's joins for each query.
    """

    def __init__(self, sources: Sources) -> None:
        self.sources = sources
        self._stored_cubes: dict[TableSpec, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> VirtualStarSchema:
        return cls(Extracts(spark, data_dir))

    def table(self, spec: TableSpec) -> DataFrame:
        if spec in self._stored_cubes:
            return _alias_codes_as_keys(self._stored_cubes[spec], spec.columns)
        if spec is AGG_INVENTORY_STORE_PRODUCT:
            return self._stock_totals()
        if spec in CUBE_SOURCES:
            return aggregate_cube(spec, self.table(CUBE_SOURCES[spec]), self.dim_store)
        return getattr(self, spec.name)

    def store_cube(self, cube: TableSpec, folder: str) -> DataFrame:
        """Materialize a cube for later queries, using business keys so it can be read without dimension tables."""
        cube_df = self.table(cube).select(*cube.columns)
        table = StoredTable(cube_df.sparkSession, folder, to_business_key_spec(cube))
        table.replace(cube_df.toDF(*table.spec.columns))
        self._stored_cubes[cube] = table.read()
        return self._stored_cubes[cube]

    def key_of(self, dimension: TableSpec, code: str) -> str:
        return code

    @property
    def city_sales(self) -> DataFrame:
        return self.describe(self.sales, "city_key")

    @property
    def customer_homes(self) -> DataFrame:
        customer_cities = self._untyped_customers.join(
            self.dim_city, "city_key", "left"
        )
        return customer_cities.withColumn("city", F.coalesce("city", "city_key"))

    @property
    def ordered_products(self) -> DataFrame:
        """Partitioned by order, so deduplication, the order join and downstream grouping share one shuffle."""
        lines = repartition_by_row_count(
            self._lines, self.sources["order_lines"].count(), "order_code"
        )
        return self._sales_of(lines).select("order_code", "product_code")

    @cached_property
    def dim_city(self) -> DataFrame:
        """Cities with an office only. These cover all of `dim_store`, and `customer_homes` handles missing cities."""
        return _alias_codes_as_keys(self.sources["offices"], DIM_CITY.columns)

    @cached_property
    def dim_store(self) -> DataFrame:
        return _alias_codes_as_keys(
            build_store_dimension(self.sources["stores"], self.sources["offices"]),
            DIM_STORE.columns,
        )

    @cached_property
    def dim_product(self) -> DataFrame:
        return _alias_codes_as_keys(self.sources["products"], DIM_PRODUCT.columns)

    @cached_property
    def dim_customer(self) -> DataFrame:
        tables = (
            self.sources[name]
            for name in ("customers", "travel_customers", "postal_customers")
        )
        return _alias_codes_as_keys(
            build_customer_dimension(*tables), DIM_CUSTOMER.columns
        )

    @cached_property
    def fact_sales(self) -> DataFrame:
        """Sales of known products. Reports join product attributes later, usually after aggregation."""
        return self._sales_of(self._lines).withColumn(
            "product_key", F.col("product_code")
        )

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return facts.build_inventory_facts(
            self.sources["stock_counts"], self.dim_store, self.dim_product
        )

    @property
    def _untyped_customers(self) -> DataFrame:
        return _alias_codes_as_keys(
            self.sources["customers"],
            ["customer_key", "customer_code", "customer_name", "city_key"],
        )

    @cached_property
    def _orders(self) -> DataFrame:
        return facts.attribute_orders_to_stores(
            self.sources["order_headers"], self._untyped_customers, self.dim_store
        )

    @cached_property
    def _lines(self) -> DataFrame:
        return semi_join_parent(
            self.sources["order_lines"], self.sources["products"], "product_code"
        )

    def _sales_of(self, lines: DataFrame) -> DataFrame:
        # Force a sort-merge join: Spark overestimates the joined orders and could broadcast the larger side, the lines.
        return facts.build_sales_facts(
            facts.deduplicate_order_lines(lines).hint("merge"), self._orders
        )

    def _stock_totals(self) -> DataFrame:
        """Aggregate stock before joining the dimensions, so each join both validates keys and adds attributes."""
        grouped_counts = facts.get_earliest_daily_counts(
            self.sources["stock_counts"]
        ).groupBy("store_code", "product_code")
        totals = grouped_counts.agg(F.sum("on_hand").alias("total_inventory"))
        return facts.join_store_and_product(totals, self.dim_store, self.dim_product)


def _alias_codes_as_keys(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.selectExpr(*[f"{code_column(column)} AS {column}" for column in columns])
