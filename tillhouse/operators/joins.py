"""Size- and skew-aware join helpers. Broadcast hints are only applied when the row count is known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import repartition_by_row_count
from tillhouse.runtime import materialize

# Maximum number of rows to broadcast. For short keys this is some tens of megabytes.
BROADCAST_KEY_LIMIT = 200_000


def broadcast_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a DataFrame of short keys if `row_count` is small. If it is zero, let the optimizer prune the join."""
    if row_count == 0:
        return keys.limit(0)
    return F.broadcast(keys) if row_count <= BROADCAST_KEY_LIMIT else keys


def prefilter_by_keys(df: DataFrame, keys: DataFrame, max_key_count: int) -> DataFrame:
    """Drop rows that cannot match a later join on `keys`, using a broadcast semi join.

    This lets a small batch join a large table without shuffling all of it. With too many keys, `df` is not filtered.
    """
    return (
        df.join(F.broadcast(keys), keys.columns, "left_semi")
        if max_key_count <= BROADCAST_KEY_LIMIT
        else df
    )


def semi_join_parent(df: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose `column` exists in the parent table, avoiding a shuffle on that often skewed column.

    Spark broadcasts a small parent automatically. For a large one, anti join against the orphan values instead.
    """
    parent_keys = parent.select(column)
    broadcast_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if (
        parent_keys._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= broadcast_threshold
    ):
        return df.join(parent_keys, column, "left_semi")
    orphans = materialize(
        df.select(column).distinct().join(parent_keys, column, "left_anti")
    )
    return df.filter(F.isnotnull(column)).join(
        broadcast_if_small(orphans, orphans.count()), column, "left_anti"
    )


def anti_join_keys(df: DataFrame, keys: DataFrame, row_count: int) -> DataFrame:
    """Anti join on all columns of `keys`, leaving the result partitioned by the first key column only.

    A later aggregation or join on that column needs no extra shuffle. `row_count` covers both sides.
    """
    combined = df.unionByName(
        keys.dropna().withColumn("_listed", F.lit(True)), allowMissingColumns=True
    )
    # The leading hash only speeds up the sort.
    has_match = F.max("_listed").over(
        Window.partitionBy(F.xxhash64(*keys.columns), *keys.columns)
    )
    flagged = repartition_by_row_count(combined, row_count, keys.columns[0]).withColumn(
        "_listed", has_match
    )
    return flagged.filter(F.isnull("_listed")).drop("_listed")


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping key to a DataFrame that is skewed on that key.

    Spark splits skewed join partitions only if both sides come directly from a shuffle, and would otherwise
    reuse the partitioning of the aggregate.
    """
    return aggregated_df.hint("rebalance")
