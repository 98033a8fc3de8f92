"""Upsert, conditional overwrite and change detection for DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import broadcast_if_small


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    source_count: int | None = None,
) -> DataFrame:
    """Upsert source rows into the target by key, keeping unmatched target rows.

    If `source_count` shows that the source is small, the target is not shuffled.
    """
    source_keys = source.select(*key)
    if source_count is not None:
        source_keys = broadcast_if_small(source_keys, source_count)
    return target.join(source_keys, list(key), "left_anti").unionByName(source)


def replace_where(target: DataFrame, condition: Column, source: DataFrame) -> DataFrame:
    """Replace all target rows for which `condition` is true with the source rows."""
    return target.filter(~F.coalesce(condition, F.lit(False))).unionByName(source)


def classify_changes(
    after: DataFrame, before: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the rows of `after` with their previous version (the `earlier` struct) and an `outcome`.

    The outcome is 'inserted' for a new key, 'updated' if any of `columns` differs, and otherwise 'unchanged'.
    """
    previous = before.select(*key, F.struct(*before.columns).alias("earlier"))
    is_unchanged = F.struct(*columns) == F.struct(
        *[f"earlier.{column}" for column in columns]
    )
    outcome = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return after.join(previous, list(key), "left").withColumn("outcome", outcome)
