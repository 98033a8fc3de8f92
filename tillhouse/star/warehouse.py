"""Persisted warehouse: a root directory with one subdirectory per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.dimensional import (
    AGG_SALES_CITY_DAY,
    DIM_CITY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_INVENTORY,
    FACT_SALES,
    FACTS,
    WAREHOUSE_TABLES,
)
from tillhouse.model.spec import TableSpec
from tillhouse.runtime import new_scratch_path
from tillhouse.sources.folders import AppendOnlyFolder
from tillhouse.sources.table import StoredTable
from tillhouse.star.tables import DimensionTable, FactTable, SalesFactTable
from tillhouse.star.view import StarSchema


class Warehouse:
    """Tables stored under `folder`, which defaults to a new directory in the session's shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, "warehouse")).rstrip("/")
        self.dim_date = StoredTable(spark, self.folder, DIM_DATE)
        self.dim_city = DimensionTable(spark, self.folder, DIM_CITY)
        self.dim_store = DimensionTable(spark, self.folder, DIM_STORE)
        self.dim_product = DimensionTable(spark, self.folder, DIM_PRODUCT)
        self.dim_customer = DimensionTable(spark, self.folder, DIM_CUSTOMER)
        self.fact_sales = SalesFactTable(spark, self.folder, FACT_SALES)
        self.fact_inventory = FactTable(spark, self.folder, FACT_INVENTORY)

    def table(self, spec: TableSpec) -> StoredTable:
        return getattr(self, spec.name, None) or StoredTable(
            self.spark, self.folder, spec
        )

    def create(self, specs: Iterable[TableSpec]) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        for spec in specs:
            self.table(spec).create()

    def built_tables(self) -> list[TableSpec]:
        """Return the specs of the existing dimensions, facts and cubes."""
        return [spec for spec in WAREHOUSE_TABLES if self.table(spec).exists()]

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Register the tables as temporary views and run a query, binding `parameters` to `:name` markers."""
        for spec in self.built_tables():
            self.table(spec).read().createOrReplaceTempView(spec.name)
        return self.spark.sql(statement, args=parameters)

    def obsolete_paths(self) -> list[str]:
        """The folders, of tables and of the integration layer, that no new query will read."""
        root = AppendOnlyFolder(self.spark, self.folder)
        return [
            path
            for name in root.glob("*")
            for path in AppendOnlyFolder(self.spark, root.child(name)).obsolete_paths()
        ]

    def star(self) -> MaterializedStarSchema:
        """Return a reporting view. Each table is snapshotted on first read, so create a new view after a load."""
        return MaterializedStarSchema(self)


class MaterializedStarSchema(StarSchema):
    """Star schema backed by warehouse tables, joined on their surrogate keys."""

    is_stored = True

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._opened: dict[TableSpec, DataFrame] = {}

    def table(self, spec: TableSpec) -> DataFrame:
        if spec not in self._opened:
            df = self._warehouse.table(spec).read()
            if spec in FACTS:
                df = df.withColumn("day", F.col("date_key") % 100)
            if spec is FACT_INVENTORY:
                df = df.withColumn("counted_on", F.to_date("counted_at"))
            self._opened[spec] = df
        return self._opened[spec]

    def key_of(self, dimension: TableSpec, natural_key: str) -> int | None:
        member_df = self.table(dimension).filter(F.col(dimension.key[0]) == natural_key)
        return member_df.agg(F.min(dimension.surrogate)).first()[0]

    @property
    def city_sales(self) -> DataFrame:
        return self.table(AGG_SALES_CITY_DAY)

    @property
    def customer_homes(self) -> DataFrame:
        return self.describe(self.table(DIM_CUSTOMER), "city", "state")
