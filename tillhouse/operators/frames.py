"""Helpers for creating, combining and repartitioning DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Number of narrow rows that one task can aggregate or sort in a few hundred megabytes of memory.
ROWS_PER_TASK = 1_000_000

# Low estimate of the compressed size of a row of codes and measures. Larger rows only result in smaller tasks.
MIN_BYTES_PER_ROW = 4


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Embed a few rows of strings, numbers and booleans in the plan as a literal, so no Python worker is needed."""
    records_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(schema)))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def sum_by(rows: DataFrame, grain: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum the measures at a coarser grain, preserving their column names."""
    return rows.groupBy(*grain).agg(
        *[F.sum(measure).alias(measure) for measure in measures]
    )


def estimate_row_count(rows: DataFrame) -> int:
    """Estimate the row count for `repartition_by_row_count`, erring on the high side.

    A single file-backed table is estimated from its size without running a job. Anything else is counted.
    """
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    if leaf_nodes.size() != 1 or len(rows._jdf.inputFiles()) == 0:
        return rows.count()
    return leaf_nodes.head().stats().sizeInBytes() // MIN_BYTES_PER_ROW


def repartition_by_row_count(rows: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Hash-partition by `key`, scaling the number of partitions with the approximate `row_count`.

    Use this before a high-cardinality aggregation that barely reduces its input. Spark sizes tasks by
    compressed bytes, so each would otherwise hold many millions of groups on both sides of the shuffle.
    """
    if row_count <= ROWS_PER_TASK:
        return rows.repartition(*key)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        parallelism * -(-row_count // (parallelism * ROWS_PER_TASK)), *key
    )
