"""The query interface that reports use for both materialized and virtual star schemas."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.dimensional import (
    DIM_CITY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_INVENTORY,
    FACT_SALES,
)
from tillhouse.model.spec import TableSpec
from tillhouse.star.cubes import add_measure_columns

# Attributes available by joining each dimension on its surrogate key. A fact's city is always its store's city.
DIMENSION_ATTRIBUTES = {
    DIM_CUSTOMER: (
        "customer_code",
        "customer_name",
        "first_order_date",
        "customer_type",
    ),
    DIM_PRODUCT: (
        "product_code",
        "product_description",
        "size",
        "weight",
        "list_price",
    ),
    DIM_STORE: ("store_code", "phone", "city_key"),
    DIM_CITY: ("city_code", "city", "state", "office_address"),
}


class StarSchema(ABC):
    """Dimensions, facts and cubes that join on their `*_key` columns."""

    # Materialized facts are cheap to rescan, and each of their foreign keys matches exactly one dimension row.
    is_stored = False

    @abstractmethod
    def table(self, spec: TableSpec) -> DataFrame:
        """Return a fact, a cube or a dimension in `DIMENSION_ATTRIBUTES`. Facts and cubes may already include attributes."""

    @abstractmethod
    def key_of(self, dimension: TableSpec, code: str) -> object:
        """Look up the dimension key for business key `code`. If it is unknown, return a key that matches no rows."""

    @property
    @abstractmethod
    def city_sales(self) -> DataFrame:
        """The cheapest source for aggregating sales by `city_key`, `year`, `month` and `day`."""

    @property
    @abstractmethod
    def customer_homes(self) -> DataFrame:
        """Customers with their `city` and `state` of residence."""

    @property
    def sales(self) -> DataFrame:
        """One row per sale, with its `order_date`, `year`, `month` and `day`."""
        return add_measure_columns(self.table(FACT_SALES))

    @property
    def ordered_products(self) -> DataFrame:
        """The `order_code` and `product_code` of each sale, for order-level analysis."""
        return self.select(self.sales, "order_code", "product_code")

    @property
    def stock(self) -> DataFrame:
        """One row per inventory fact, with its date as `counted_on`, `year`, `month` and `day`."""
        return add_measure_columns(self.table(FACT_INVENTORY))

    def describe(
        self, rows: DataFrame, *attributes: str, how: str = "inner"
    ) -> DataFrame:
        """Enrich `rows` with dimension attributes, joining only the required dimensions.

        Requesting a store or city attribute drops sales with no store, unless `how` is 'left'.
        """
        missing_attributes = set(attributes) - set(rows.columns)
        if (
            missing_attributes.intersection(DIMENSION_ATTRIBUTES[DIM_CITY])
            and "city_key" not in rows.columns
        ):
            missing_attributes.add("city_key")
        for dimension, available_attributes in DIMENSION_ATTRIBUTES.items():
            if columns := [
                column
                for column in available_attributes
                if column in missing_attributes
            ]:
                rows = rows.join(
                    self.table(dimension).select(dimension.surrogate, *columns),
                    dimension.surrogate,
                    how,
                )
        return (
            rows.filter("city_key IS NOT NULL")
            if how == "inner" and "city_key" in attributes
            else rows
        )

    def select(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Select `columns` from `rows`, joining dimensions for any missing attributes."""
        return self.describe(rows, *columns).select(*columns)

    def restrict(
        self,
        rows: DataFrame,
        *,
        customer_code: str = "",
        product_code: str = "",
        store_code: str = "",
    ) -> DataFrame:
        """Filter `rows` by the given business keys, ignoring empty ones. Predicates are pushed down to the scan."""
        for dimension, code in {
            DIM_CUSTOMER: customer_code,
            DIM_PRODUCT: product_code,
            DIM_STORE: store_code,
        }.items():
            if code:
                rows = rows.filter(
                    F.col(dimension.surrogate) == F.lit(self.key_of(dimension, code))
                )
        return rows
