"""Aggregate facts into cubes. Each cube is a plain GROUP BY, without subtotal rows or empty cells."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tillhouse.model.dimensional import (
    AGG_INVENTORY_CITY_PRODUCT,
    AGG_INVENTORY_STORE_PRODUCT,
    AGG_SALES_CITY_DAY,
    AGG_SALES_CITY_MONTH,
    AGG_SALES_PRODUCT_MONTH,
    FACT_INVENTORY,
    FACT_SALES,
)
from tillhouse.model.spec import TableSpec, code_field
from tillhouse.operators.frames import sum_by

# The smallest table that each cube can be aggregated from.
CUBE_SOURCES = {
    AGG_SALES_CITY_DAY: FACT_SALES,
    AGG_SALES_CITY_MONTH: AGG_SALES_CITY_DAY,
    AGG_SALES_PRODUCT_MONTH: FACT_SALES,
    AGG_INVENTORY_STORE_PRODUCT: FACT_INVENTORY,
    AGG_INVENTORY_CITY_PRODUCT: AGG_INVENTORY_STORE_PRODUCT,
}

# The fact column that each measure sums.
MEASURE_SOURCE_COLUMNS = {
    "total_quantity": "quantity",
    "total_sales": "amount",
    "total_inventory": "on_hand",
}
SALES_MEASURES = ("total_quantity", "total_sales")
INVENTORY_MEASURES = ("total_inventory",)


def get_base_fact(cube: TableSpec) -> TableSpec:
    return get_base_fact(CUBE_SOURCES[cube]) if cube in CUBE_SOURCES else cube


def add_measure_columns(df: DataFrame) -> DataFrame:
    """Add measure-name aliases for fact columns, so facts and cubes can be aggregated the same way."""
    return df.selectExpr(
        "*",
        *[
            f"{column} AS {measure}"
            for measure, column in MEASURE_SOURCE_COLUMNS.items()
            if column in df.columns
        ],
    )


def aggregate_cube(
    cube: TableSpec, source_df: DataFrame, dim_store: DataFrame
) -> DataFrame:
    """Roll up `source_df` to the cube's grain. City cubes use each store's current city and exclude sales with no store."""
    if "city_key" in cube.key:
        if "city_key" not in source_df.columns:
            source_df = source_df.join(
                dim_store.select("store_key", "city_key"), "store_key"
            )
        source_df = source_df.filter("city_key IS NOT NULL")
    return sum_by(
        add_measure_columns(source_df),
        cube.key,
        [column for column in cube.columns if column not in cube.key],
    )


def code_column(column: str) -> str:
    """Map a surrogate key column name to its business key column name. Other names are returned unchanged."""
    return column.replace("_key", "_code")


def to_business_key_spec(cube: TableSpec) -> TableSpec:
    """Return the cube's spec with business keys in place of surrogate keys."""
    fields = tuple(
        code_field(code_column(field.name), field.comment) if field.parent else field
        for field in cube.fields
    )
    return replace(
        cube,
        name=f"{cube.name}_by_code",
        fields=fields,
        key=tuple(map(code_column, cube.key)),
    )
