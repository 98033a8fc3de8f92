"""Dimension and fact tables that generate their own surrogate keys."""

from __future__ import annotations

import datetime
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import OutdatedTableError
from tillhouse.functions.dates import date_parts
from tillhouse.functions.money import compute_line_amount
from tillhouse.operators.frames import estimate_row_count, repartition_by_row_count
from tillhouse.operators.joins import prefilter_by_keys, anti_join_keys
from tillhouse.operators.merge import classify_changes
from tillhouse.operators.ordering import number_rows
from tillhouse.runtime import materialize_and_count
from tillhouse.sources.table import CommitMetadata, StoredTable

MAX_ID_KEY = "highest_id"


class DimensionTable(StoredTable):
    """An SCD Type 1 dimension: attributes are overwritten, surrogate keys are stable and rows are never deleted."""

    def merge(self, members: DataFrame, max_rows: int | None = None) -> None:
        """Upsert `members` (one row per business key). New rows get sequential surrogate keys in business key order.

        Nothing is written if nothing changed, and buckets are only rewritten when an existing row is updated.
        For small batches, pass an upper bound on the row count as `max_rows` to avoid shuffling the table.
        """
        surrogate_key = self.spec.surrogate
        business_key = self.spec.key
        members = members.select(
            *[column for column in self.spec.columns if column != surrogate_key]
        )
        if self.is_blank():
            self.append(number_rows(members, business_key, surrogate_key).rows)
            return

        existing = self.read_as_written()
        if missing := [
            column for column in self.spec.columns if column not in existing.columns
        ]:
            raise OutdatedTableError(
                f"{self.spec.name} lacks the columns {missing}; migrate it first"
            )
        candidates = (
            existing
            if max_rows is None
            else prefilter_by_keys(existing, members.select(*business_key), max_rows)
        )
        changes = classify_changes(
            members, candidates, business_key, members.columns
        ).filter("outcome != 'unchanged'")
        # Materialize first: the sort samples its input for range boundaries and would run the comparison twice.
        changes, change_count = materialize_and_count(
            changes.select(f"earlier.{surrogate_key}", *members.columns)
        )
        if change_count == 0:
            return
        # Null surrogate keys sort first, so new members are numbered from 1.
        numbered_changes = number_rows(
            changes, [surrogate_key, *business_key], "position"
        ).rows
        max_key = existing.agg(_max_or_zero(surrogate_key)).first()[0]
        keyed_changes = numbered_changes.withColumn(
            surrogate_key, F.coalesce(surrogate_key, F.col("position") + max_key)
        )
        if numbered_changes.filter(F.isnotnull(surrogate_key)).isEmpty():
            self.append(keyed_changes)
        else:
            self.upsert(keyed_changes, change_count)


class FactTable(StoredTable):
    """A fact table partitioned by month and sorted by day. Rows without an ID are assigned one on write."""

    def next_id(self) -> int:
        """Return an ID greater than any ever written to the table."""
        return self.folder.marker().notes.get(MAX_ID_KEY, 0) + 1

    def _metrics(self) -> list[Column]:
        return [_max_or_zero(self.spec.surrogate).alias(MAX_ID_KEY)]

    def _notes_after(
        self, observed_metrics: Mapping[str, int], metadata: CommitMetadata
    ) -> dict[str, int]:
        return {MAX_ID_KEY: max(self.next_id() - 1, observed_metrics[MAX_ID_KEY])}

    def _conformed(self, rows: DataFrame) -> DataFrame:
        if self.spec.surrogate not in rows.columns:
            rows = rows.withColumn(self.spec.surrogate, F.lit(None).cast("bigint"))
        return super()._conformed(rows)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance, sort and assign IDs. A small month gets one file and a large one is split across tasks.

        IDs are generated in the write tasks, after the final shuffle, so a retry cannot produce duplicates.
        """
        id_column = self.spec.surrogate
        partition_columns = self.spec.partitioned_by
        sorted_rows = self._by_month(self._conformed(rows)).sortWithinPartitions(
            *partition_columns, "date_key"
        )
        return sorted_rows.withColumn(
            id_column,
            F.coalesce(id_column, F.monotonically_increasing_id() + self.next_id()),
        )

    def _by_month(self, facts: DataFrame) -> DataFrame:
        return facts.hint("rebalance", *self.spec.partitioned_by)


class SalesFactTable(FactTable):
    """The sales fact table. As by far the largest table, it minimizes both shuffle count and shuffled row width."""

    def absent(self, rows: DataFrame, row_count: int | None = None) -> DataFrame:
        """Return rows with new keys, partitioned by order. Pass an approximate `row_count` to avoid counting the input."""
        row_count = rows.count() if row_count is None else row_count
        if self.is_blank():
            return repartition_by_row_count(rows, row_count, "order_code")
        existing_keys = self.read().select(*self.spec.key)
        return anti_join_keys(
            rows, existing_keys, row_count + estimate_row_count(existing_keys)
        )

    def _by_month(self, facts: DataFrame) -> DataFrame:
        """Rebalance by month, then add derived columns. Order-level columns stay adjacent for better compression."""
        line_columns = (self.spec.surrogate, "product_key", "quantity", "unit_price")
        order_columns = (
            "customer_key",
            "store_key",
            "order_date",
            *self.spec.partitioned_by,
            "order_code",
        )
        derived_columns = {
            "date_key": date_parts("order_date")["date_key"],
            "amount": compute_line_amount(),
        }
        return (
            super()
            ._by_month(facts.select(*line_columns, *order_columns))
            .withColumns(derived_columns)
            .select(*facts.columns)
        )


def build_date_filter(date_keys: Collection[int]) -> Column:
    """Build a predicate on `date_keys` that enables partition pruning by month and row group skipping by day."""
    if not date_keys:
        return F.lit(False)
    days = ", ".join(f"{date_key:d}" for date_key in date_keys)
    months = ", ".join({f"{date_key // 100:d}" for date_key in date_keys})
    return F.expr(f"year * 100 + month IN ({months}) AND date_key IN ({days})")


def build_start_month_filter(start_date: datetime.date | None) -> Column:
    """Build a predicate for facts from the month of `start_date` onward, or for all facts if it is None."""
    return (
        F.expr(f"year * 100 + month >= {start_date.year * 100 + start_date.month}")
        if start_date
        else F.lit(True)
    )


def _max_or_zero(column: str) -> Column:
    return F.coalesce(F.max(column), F.lit(0))
