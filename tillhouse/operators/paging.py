"""Sorted reports and pagination."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.ordering import (
    SortOrder,
    number_rows,
    reversed_order,
    sort_columns,
)
from tillhouse.runtime import materialize, materialize_and_count

DEFAULT_PAGE_SIZE = 100
MAX_PAGE_SIZE = 200

# Pages within this many rows of either end use a top-k query, in which each task keeps that many rows.
TOP_K_DEPTH = 2_000

# Leading sort keys to fetch per row needed from a partial report. Over-fetch because some keys have no rows.
LEADING_KEYS_PER_ROW = 10


def validate_page_request(
    page_number: int, size: int, max_size: int = MAX_PAGE_SIZE
) -> None:
    if page_number < 1:
        raise ValueError(f"pages count from 1, got page {page_number}")
    if not 1 <= size <= max_size:
        raise ValueError(f"the page size must be from 1 to {max_size}, got {size}")


def count_pages(total_rows: int, size: int) -> int:
    """Return the number of pages. An empty result still has one empty page."""
    return max(1, -(-total_rows // size))


@dataclass(frozen=True)
class PagingIndex:
    """An index for counting a large report and fetching pages near either end without computing every row.

    `leads` is a single-column DataFrame containing at least every value of the report's leading sort key.
    `excerpt` takes a small subset of those keys and returns the report filtered to them.
    """

    count: Callable[[], int]
    leads: DataFrame
    excerpt: Callable[[DataFrame], Report]


@dataclass(frozen=True)
class Report:
    """A DataFrame and its sort order. Sorting is deferred until the full result or a page is requested.

    `hidden` columns are used for sorting but dropped from the output.
    """

    rows: DataFrame
    order: SortOrder
    hidden: tuple[str, ...] = ()
    largest_page_size: int = MAX_PAGE_SIZE
    outline: PagingIndex | None = None

    def ordered(self) -> DataFrame:
        """Return the full report in sort order."""
        return self.rows.orderBy(*sort_columns(self.order)).drop(*self.hidden)

    def materialized(self) -> Report:
        """Return a materialized copy. Useful before paginating a report that is expensive but fairly small."""
        return replace(self, rows=materialize(self.rows), outline=None)

    def page(self, page_number: int = 1, size: int = DEFAULT_PAGE_SIZE) -> Page:
        """Return one page. A page number past the end is clamped to the last page."""
        validate_page_request(page_number, size, self.largest_page_size)
        total_rows = self.outline.count() if self.outline else self._count()
        total_pages = count_pages(total_rows, size)
        page_number = min(page_number, total_pages)
        before = (page_number - 1) * size
        length = min(size, total_rows - before)
        page_df = self._page_rows(before, length, after=total_rows - before - length)
        return Page(
            Report(page_df, self.order, self.hidden),
            page_number,
            size,
            total_rows,
            total_pages,
        )

    def all_pages(self, size: int = MAX_PAGE_SIZE) -> DataFrame:
        """Return every row with its page number and position on that page, using one sort instead of one per page."""
        validate_page_request(1, size, self.largest_page_size)
        numbered, total_rows = number_rows(self.rows, self.order, "_position")
        row_offset = F.col("_position") - 1
        return numbered.withColumns(
            {
                "page": F.call_function("div", row_offset, F.lit(size)) + 1,
                "row_in_page": (row_offset % size + 1).cast("int"),
                "total_rows": F.lit(total_rows).cast("bigint"),
                "total_pages": F.lit(count_pages(total_rows, size)).cast("bigint"),
            }
        ).drop("_position", *self.hidden)

    def _page_rows(self, before: int, length: int, after: int) -> DataFrame:
        """Fetch a page from a partial report at the nearer end, falling back to the full report if rows are missing."""
        offset, order = (
            (before, self.order)
            if before <= after
            else (after, reversed_order(self.order))
        )
        key_count = LEADING_KEYS_PER_ROW * (offset + length)
        if self.outline and offset <= TOP_K_DEPTH and key_count < max(before, after):
            top_keys = self.outline.leads.orderBy(*sort_columns(order[:1])).limit(
                key_count
            )
            partial_report = self.outline.excerpt(materialize(top_keys))
            page_df, row_count = materialize_and_count(
                partial_report._slice(before, length, after)
            )
            if row_count == length:
                return page_df
        return self._slice(before, length, after)

    def _count(self) -> int:
        return self.rows.count()

    def _slice(self, before: int, length: int, after: int) -> DataFrame:
        offset, order = (
            (before, self.order)
            if before <= after
            else (after, reversed_order(self.order))
        )
        if offset <= TOP_K_DEPTH:
            return self.rows.orderBy(*sort_columns(order)).offset(offset).limit(length)
        numbered = number_rows(self.rows, self.order, "_position").rows
        return numbered.filter(
            F.col("_position").between(before + 1, before + length)
        ).drop("_position")


@dataclass(frozen=True, kw_only=True)
class NestedReport(Report):
    """A report with several members for each of its `groups`. It is sorted and paginated by group, then exploded.

    Each group has a non-empty `members` array of structs, sorted by the last sort column.
    The other sort columns must uniquely identify each group.
    """

    groups: DataFrame

    @classmethod
    def of(cls, groups: DataFrame, order: SortOrder) -> NestedReport:
        return cls(_explode_members(groups), order, groups=groups)

    def ordered(self) -> DataFrame:
        return _explode_members(self.groups.orderBy(*sort_columns(self.order[:-1])))

    def materialized(self) -> NestedReport:
        return self.of(materialize(self.groups), self.order)

    def _count(self) -> int:
        return self.groups.agg(F.sum(F.size("members"))).first()[0] or 0

    def _slice(self, before: int, length: int, after: int) -> DataFrame:
        offset, order = (
            (before, self.order)
            if before <= after
            else (after, reversed_order(self.order))
        )
        if offset <= TOP_K_DEPTH:
            top_groups = self.groups.orderBy(*sort_columns(order[:-1])).limit(
                offset + length
            )
            return (
                _explode_members(top_groups)
                .orderBy(*sort_columns(order))
                .offset(offset)
                .limit(length)
            )
        with_size = self.groups.withColumn("_size", F.size("members"))
        numbered = number_rows(
            with_size, self.order[:-1], "_position", {"_through": "_size"}
        ).rows
        group_start = F.col("_through") - F.col("_size")
        page_members = F.filter(
            "members",
            lambda _, index: (group_start + index).between(before, before + length - 1),
        )
        page_groups = numbered.filter(
            (F.col("_through") > before) & (group_start < before + length)
        )
        return _explode_members(
            page_groups.withColumn("members", page_members).select(*self.groups.columns)
        )


def _explode_members(groups: DataFrame) -> DataFrame:
    return groups.select("*", F.inline("members")).drop("members")


@dataclass(frozen=True)
class Page:
    """Up to `size` consecutive rows of a report, with pagination metadata."""

    content: Report
    number: int
    size: int
    total_rows: int
    total_pages: int

    def to_frame(self) -> DataFrame:
        """Return the rows with their position in the full report and the pagination metadata as columns."""
        row_in_page = F.row_number().over(
            Window.orderBy(*sort_columns(self.content.order))
        )
        metadata_cols = {
            "position": row_in_page.cast("bigint") + (self.number - 1) * self.size,
            "page": F.lit(self.number).cast("bigint"),
            "page_size": F.lit(self.size),
            "total_rows": F.lit(self.total_rows).cast("bigint"),
            "total_pages": F.lit(self.total_pages).cast("bigint"),
        }
        return (
            self.content.rows.withColumns(metadata_cols)
            .drop(*self.content.hidden)
            .orderBy("position")
        )

    def to_dict(self) -> dict:
        """Collect the page into a response payload for clients."""
        df = self.content.ordered()
        return {
            "columns": df.columns,
            "rows": [row.asDict() for row in df.collect()],
            "page": self.number,
            "page_size": self.size,
            "total_rows": self.total_rows,
            "total_pages": self.total_pages,
        }
