"""Dynamic pivot tables whose row and column labels are derived from the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import PivotTooWideError
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.ordering import number_rows
from tillhouse.operators.paging import (
    DEFAULT_PAGE_SIZE,
    MAX_PAGE_SIZE,
    Page,
    Report,
    validate_page_request,
    count_pages,
)
from tillhouse.runtime import materialize

ROW_COLUMN = "row"
PIVOT_MAX_VALUES_SETTING = "spark.sql.pivotMaxValues"


@dataclass(frozen=True)
class SparsePage(Page):
    """A page containing all non-empty cells of up to `size` consecutive pivot rows."""

    total_columns: int

    def to_frame(self) -> DataFrame:
        page_info = {
            "page": self.number,
            "total_rows": self.total_rows,
            "total_columns": self.total_columns,
        }
        return self.content.ordered().withColumns(
            _to_literal_columns({**page_info, "total_pages": self.total_pages})
        )

    def to_dict(self) -> dict:
        return {**super().to_dict(), "total_columns": self.total_columns}


@dataclass(frozen=True, kw_only=True)
class SparseReport(Report):
    """A pivot table of any width in sparse format. Paginated by pivot row, so a row's cells stay on one page."""

    total_rows: int
    total_columns: int

    def page(self, number: int = 1, size: int = DEFAULT_PAGE_SIZE) -> SparsePage:
        return SparsePage(
            **vars(super().page(number, size)), total_columns=self.total_columns
        )

    def all_pages(self, size: int = MAX_PAGE_SIZE) -> DataFrame:
        validate_page_request(1, size, self.largest_page_size)
        totals = {"total_rows": self.total_rows, "total_columns": self.total_columns}
        paged_df = self.rows.withColumn(
            "page", F.expr(f"(row_no - 1) div {size:d} + 1")
        ).drop(*self.hidden)
        return paged_df.withColumns(
            _to_literal_columns(
                {**totals, "total_pages": count_pages(self.total_rows, size)}
            )
        )

    def _count(self) -> int:
        return self.total_rows

    def _slice(self, before: int, length: int, after: int) -> DataFrame:
        return self.rows.filter(F.col("row_no").between(before + 1, before + length))


@dataclass(frozen=True)
class Pivot:
    """A pivot table in long format, with one row per non-empty cell: `row_label`, `column_label` and the measure."""

    cells: DataFrame
    measure: str
    largest_page_size: int = MAX_PAGE_SIZE

    @classmethod
    def of(
        cls,
        df: DataFrame,
        index_col: str,
        pivot_col: str,
        measure: str,
        largest_page_size: int = MAX_PAGE_SIZE,
    ) -> Pivot:
        """Build a pivot by summing `measure`, grouped by the string columns `index_col` and `pivot_col`."""
        grouped = df.groupBy(
            F.col(index_col).alias("row_label"), F.col(pivot_col).alias("column_label")
        )
        return cls(
            grouped.agg(F.sum(measure).alias(measure)), measure, largest_page_size
        )

    def sparse(self) -> DataFrame:
        """Return the non-empty cells with their row and column numbers. This format has no column limit."""
        cells_df = materialize(self.cells)
        row_numbers_df = number_rows(
            cells_df.select("row_label").distinct(), ["row_label"], "row_no"
        ).rows
        column_numbers_df = number_rows(
            cells_df.select("column_label").distinct(), ["column_label"], "column_no"
        ).rows
        return (
            cells_df.join(column_numbers_df, "column_label")
            .join(row_numbers_df, "row_label")
            .select("row_label", "column_label", "row_no", "column_no", self.measure)
        )

    def sparse_report(self) -> SparseReport:
        """Return the non-empty cells as a report paginated by pivot row. This format has no column limit."""
        cells_df = materialize(self.cells)
        row_numbers_df, total_rows = number_rows(
            cells_df.select("row_label").distinct(), ["row_label"], "row_no"
        )
        return SparseReport(
            cells_df.join(broadcast_if_small(row_numbers_df, total_rows), "row_label"),
            ["row_label", "column_label"],
            ("row_no",),
            self.largest_page_size,
            total_rows=total_rows,
            total_columns=cells_df.select("column_label").distinct().count(),
        )

    def wide(self, labels: Sequence[str] | None = None) -> Report:
        """Return the zero-filled wide table: a `row` column followed by one column per label, in sorted order.

        If `labels` is omitted, every distinct label becomes a column, up to `spark.sql.pivotMaxValues`.
        """
        if labels is None:
            materialized = replace(self, cells=materialize(self.cells))
            return materialized.wide(materialized._occurring_labels())
        labels = sorted(set(labels))
        pivoted_df = (
            self.cells.groupBy("row_label")
            .pivot("column_label", labels)
            .agg(F.sum(self.measure))
        )
        temp_cols = [f"_{index}" for index in range(len(labels))]
        zero = F.lit(0).cast(self.cells.schema[self.measure].dataType)
        columns = [
            F.coalesce(temp_col, zero).alias(name, metadata={"label": label})
            for temp_col, name, label in zip(
                temp_cols, _unique_column_names(labels), labels
            )
        ]
        return Report(
            pivoted_df.toDF(ROW_COLUMN, *temp_cols).select(ROW_COLUMN, *columns),
            [ROW_COLUMN],
            (),
            self.largest_page_size,
        )

    def export(self, path: str) -> DataFrame:
        """Write the wide table to a new Parquet directory and return the stored data unpivoted, including zeros."""
        wide_df = self.wide().rows
        temp_cols = [f"_{index}" for index in range(len(wide_df.columns) - 1)]
        sorted_df, total_rows = number_rows(
            wide_df.toDF("row_label", *temp_cols), ["row_label"], "row_no"
        )
        sorted_df.drop("row_no").toDF(*wide_df.columns).write.parquet(path)

        stored_df = (
            wide_df.sparkSession.read.schema(wide_df.schema)
            .parquet(path)
            .toDF("row_label", *temp_cols)
        )
        numbered_df = stored_df.join(
            broadcast_if_small(sorted_df.select("row_label", "row_no"), total_rows),
            "row_label",
        )
        return self._unpivot(
            numbered_df,
            temp_cols,
            [field.metadata["label"] for field in wide_df.schema.fields[1:]],
        )

    def _occurring_labels(self) -> list[str]:
        limit = int(self.cells.sparkSession.conf.get(PIVOT_MAX_VALUES_SETTING))
        labels = [
            row.column_label
            for row in self.cells.select("column_label").distinct().take(limit + 1)
        ]
        if len(labels) > limit:
            raise PivotTooWideError(
                f"the pivot has more than {limit} columns ({PIVOT_MAX_VALUES_SETTING}); "
                "name the columns to show, or take it in its sparse form"
            )
        return labels

    def _unpivot(
        self, numbered_df: DataFrame, value_cols: list[str], labels: list[str]
    ) -> DataFrame:
        values = F.array(*value_cols).cast(
            f"array<{self.cells.schema[self.measure].dataType.simpleString()}>"
        )
        return numbered_df.select(
            "row_label", "row_no", F.posexplode(values).alias("_slot", self.measure)
        ).select(
            "row_label",
            F.get(F.lit(labels).cast("array<string>"), "_slot").alias("column_label"),
            "row_no",
            (F.col("_slot") + 1).cast("bigint").alias("column_no"),
            self.measure,
        )


def _to_literal_columns(values: dict[str, int]) -> dict[str, Column]:
    return {name: F.lit(value).cast("bigint") for name, value in values.items()}


def _unique_column_names(labels: Sequence[str]) -> list[str]:
    """Convert labels to column names, adding a numeric suffix on collision. Spark names are case-insensitive."""
    used_names = {ROW_COLUMN}
    names = []
    for label in labels:
        candidates = (
            label if suffix == 1 else f"{label} ({suffix})" for suffix in count(1)
        )
        names.append(
            next(name for name in candidates if name.upper().lower() not in used_names)
        )
        used_names.add(names[-1].upper().lower())
    return names
