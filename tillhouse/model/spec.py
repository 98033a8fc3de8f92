"""Declarative table schemas and column constraints."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DataType, StringType, StructField, StructType

CODE_LENGTH = 20


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    `parent` declares a foreign key: every non-null value must exist in that table's column of the same name.
    """

    name: str
    type: DataType
    comment: str
    nullable: bool = False
    max_length: int | None = None
    minimum: int | None = None
    allowed: tuple[str, ...] = ()
    parent: str | None = None


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition, where `key` is the business key and `surrogate` is the optional surrogate key column.

    The table is partitioned by the `partitioned_by` columns, or else into `buckets` hash buckets
    of its key. A change rewrites only the affected partitions.
    """

    name: str
    comment: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    surrogate: str | None = None
    partitioned_by: tuple[str, ...] = ()
    buckets: int = 0

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def links(self) -> dict[str, str]:
        """Mapping of each foreign key column to its parent table."""
        return {field.name: field.parent for field in self.fields if field.parent}

    def pick(self, *names: str) -> tuple[Field, ...]:
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)


def text(
    name: str, max_length: int | None, comment: str, nullable: bool = False
) -> Field:
    return Field(name, StringType(), comment, nullable, max_length)


def code_field(name: str, comment: str, parent: str | None = None) -> Field:
    """Define a business code column. Code comparisons are case- and whitespace-sensitive."""
    return Field(name, StringType(), comment, max_length=CODE_LENGTH, parent=parent)
