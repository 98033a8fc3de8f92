"""Data dictionary tables, stored alongside the tables they describe."""

from __future__ import annotations

from pyspark.sql.types import BooleanType, IntegerType, StringType

from tillhouse.model.dimensional import FACTS, STAR_TABLES
from tillhouse.model.spec import Field, TableSpec, text
from tillhouse.operators.frames import literal_frame
from tillhouse.star.warehouse import Warehouse

METADATA_TABLES = TableSpec(
    "metadata_tables",
    "A dimension or fact table",
    (
        text("table_name", None, "Name of the table"),
        Field(
            "table_type", StringType(), "Its role in the star", allowed=("dim", "fact")
        ),
        text("description", None, "What one row stands for"),
    ),
    key=("table_name",),
)

METADATA_COLUMNS = TableSpec(
    "metadata_columns",
    "A column of a dimension or fact table",
    (
        Field(
            "table_name", StringType(), "Name of the table", parent="metadata_tables"
        ),
        text("column_name", None, "Name of the column"),
        Field("position", IntegerType(), "Place in the table, from 1"),
        text("data_type", None, "Spark SQL type"),
        Field("is_nullable", BooleanType(), "Whether it may be null"),
        Field("is_primary_key", BooleanType(), "Whether other tables point at it"),
        Field(
            "is_natural_key",
            BooleanType(),
            "Whether it is part of what identifies a row to the business",
        ),
        Field("is_foreign_key", BooleanType(), "Whether it points at another table"),
        text("parent_table", None, "The table that it points at", nullable=True),
        text("description", None, "What it holds"),
    ),
    key=("table_name", "column_name"),
)


def write_metadata(warehouse: Warehouse) -> None:
    """Regenerate the data dictionary from the table specs to keep the two in sync."""
    table_rows = [
        (spec.name, "fact" if spec in FACTS else "dim", spec.comment)
        for spec in STAR_TABLES
    ]
    column_rows = [
        _describe_column(spec, position, field)
        for spec in STAR_TABLES
        for position, field in enumerate(spec.fields, start=1)
    ]
    for spec, rows in {
        METADATA_TABLES: table_rows,
        METADATA_COLUMNS: column_rows,
    }.items():
        warehouse.table(spec).replace(literal_frame(warehouse.spark, rows, spec.schema))


def _describe_column(spec: TableSpec, position: int, field: Field) -> tuple:
    primary_key = (spec.surrogate,) if spec.surrogate else spec.key
    flags = (
        field.nullable,
        field.name in primary_key,
        field.name in spec.key,
        field.parent is not None,
    )
    return (
        spec.name,
        field.name,
        position,
        field.type.simpleString(),
        *flags,
        field.parent,
        field.comment,
    )
