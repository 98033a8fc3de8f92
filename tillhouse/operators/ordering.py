"""Sort orders, top-N per group and distributed row numbering.

A sort order is a sequence of column names, where a leading minus sign means descending.
"""

from __future__ import annotations

import decimal
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.runtime import materialize

SortOrder = Sequence[str]


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def sort_columns(order: SortOrder) -> list[Column]:
    return [F.desc(key[1:]) if key.startswith("-") else F.asc(key) for key in order]


def reversed_order(order: SortOrder) -> list[str]:
    return [key[1:] if key.startswith("-") else f"-{key}" for key in order]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so even a huge group shuffles only a few rows per task.
    """
    window = Window.partitionBy(*group_cols).orderBy(*sort_columns(order))
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return exactly one row per group: the first in `order`."""
    return top_n_per_group(df, group_cols, order, 1, "_rank").drop("_rank")


def first_per_group_with_ties(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return all rows of each group that tie for first in `order`."""
    window = Window.partitionBy(*group_cols).orderBy(*sort_columns(order))
    return (
        df.withColumn("_rank", F.rank().over(window))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def number_rows(
    df: DataFrame,
    order: SortOrder,
    output_col: str,
    running_totals: Mapping[str, str] | None = None,
) -> NumberedRows:
    """Assign global row numbers from 1 in `order`, and return the rows with their total count.

    An unpartitioned window would run in a single task. Instead, the rows are range-partitioned, sorted and
    checkpointed so their positions are stable, and each partition is offset by the sizes of the preceding
    ones. `running_totals` maps output column names to columns whose cumulative sums are computed the same way.
    """
    running_totals = running_totals or {}
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*sort_columns(order)).withColumns(position_cols))
    sums = [
        F.sum(measure).alias(total_col) for total_col, measure in running_totals.items()
    ]
    stats_df = sorted_df.groupBy("_range").agg(
        F.count("*").alias("_size"), F.min("_place").alias("_first"), *sums
    )
    partition_stats = sorted(stats_df.collect())

    def compute_partition_offsets(column: str) -> dict[int, int | decimal.Decimal]:
        with decimal.localcontext(decimal.Context(prec=decimal.MAX_PREC)):
            prefix_sums = accumulate(
                (row[column] or 0 for row in partition_stats), initial=0
            )
            return {
                row["_range"]: value for row, value in zip(partition_stats, prefix_sums)
            }

    row_offsets = compute_partition_offsets("_size")
    id_offsets = {
        row["_range"]: row_offsets[row["_range"]] - row["_first"] + 1
        for row in partition_stats
    }
    columns = {output_col: F.col("_place") + _lookup_by_range(id_offsets, "bigint")}
    for total_col, measure in running_totals.items():
        running_window = (
            Window.partitionBy("_range")
            .orderBy("_place")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        offset = _lookup_by_range(
            compute_partition_offsets(total_col),
            stats_df.schema[total_col].dataType.simpleString(),
        )
        columns[total_col] = F.sum(measure).over(running_window) + offset
    return NumberedRows(
        sorted_df.withColumns(columns).drop(*position_cols),
        sum(row["_size"] for row in partition_stats),
    )


def _lookup_by_range(values: Mapping[int, object], value_type: str) -> Column:
    """Index a constant array by partition ID. The array is sent as one string literal regardless of its length."""
    serialized = ",".join(
        str(values.get(index, 0)) for index in range(max(values, default=0) + 1)
    )
    return F.get(F.split(F.lit(serialized), ",").cast(f"array<{value_type}>"), "_range")
