"""Distributed checks for uniqueness, foreign key and value constraints, which file storage does not enforce."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.spec import TableSpec
from tillhouse.operators.frames import repartition_by_row_count, union_all
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.runtime import materialize, map_concurrently

VIOLATION_COUNTS = ("key_violations", "link_violations", "value_violations")


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], payload: Sequence[str]
) -> DataFrame:
    """Return duplicate keys with their `row_count` and number of distinct payloads (`versions`).

    Rows with a null in any key column are skipped.
    """
    payload_counts = (
        df.dropna(subset=list(key))
        .groupBy(*key, *payload)
        .agg(F.count("*").alias("_copies"))
    )
    key_counts = payload_counts.groupBy(*key).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("versions")
    )
    return key_counts.filter(F.col("row_count") > 1)


def find_orphan_values(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return the non-null values of `column` that are missing from the parent table, with their `row_count`."""
    value_counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    return value_counts.join(parent, column, "left_anti")


def deduplicate_and_flag_orphans(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return distinct rows with their count (`copies`) and first violated foreign key column (`broken_link`).

    The few orphan values are computed first from each column's distinct values. Joining to those instead
    of the parent tables saves a large table one shuffle per foreign key and avoids skew from hot keys.
    """

    def build_orphan_lookup(column: str) -> DataFrame:
        values = materialize(
            find_orphan_values(df, column, parents[spec.links[column]]).select(column)
        )
        return broadcast_if_small(
            values.withColumn(f"_lacks_{column}", F.lit(column)), values.count()
        )

    deduped = (
        repartition_by_row_count(df, df.count(), *spec.columns)
        .groupBy(*spec.columns)
        .agg(F.count("*").alias("copies"))
    )
    for column, orphans in zip(
        spec.links, map_concurrently(df.sparkSession, build_orphan_lookup, spec.links)
    ):
        deduped = deduped.join(orphans, column, "left")
    violated_fk = F.coalesce(
        *[f"_lacks_{column}" for column in spec.links], F.lit(None).cast("string")
    )
    return deduped.select(*spec.columns, "copies", violated_fk.alias("broken_link"))


def violates_value_rule(spec: TableSpec) -> Column:
    """Build a predicate for rows that violate a not-null, maximum length, minimum or allowed-values constraint."""
    violations = [F.lit(False)]
    for field in spec.fields:
        value = F.col(field.name)
        if not field.nullable:
            violations.append(value.isNull())
        if field.max_length is not None:
            violations.append(F.length(value) > field.max_length)
        if field.minimum is not None:
            violations.append(value < field.minimum)
        if field.allowed:
            violations.append(~value.isin(*field.allowed))
    return F.coalesce(reduce(operator.or_, violations), F.lit(False))


def count_violations(
    spark: SparkSession, tables: Mapping[str, DataFrame], specs: Iterable[TableSpec]
) -> DataFrame:
    """Return one row per table, counting its distinct rows and their uniqueness, foreign key and value violations."""
    return union_all(
        map_concurrently(
            spark,
            lambda spec: materialize(_count_table_violations(spec, tables)),
            specs,
        )
    )


def _count_table_violations(
    spec: TableSpec, tables: Mapping[str, DataFrame]
) -> DataFrame:
    deduped = deduplicate_and_flag_orphans(tables[spec.name], spec, tables)
    counts_per_key = deduped.groupBy(*spec.key).agg(
        F.count("*").alias("rows_checked"),
        (F.count("*") - 1).alias("key_violations"),
        F.count("broken_link").alias("link_violations"),
        F.count_if(violates_value_rule(spec)).alias("value_violations"),
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("rows_checked", *VIOLATION_COUNTS)
    ]
    return counts_per_key.agg(F.lit(spec.name).alias("table_name"), *totals)
