"""Helpers for keying document tables and joining per-document results back to the input rows.

A document is identified by its `doc_id` and `text` together, so ids may be null or duplicated. Rows that match
on both count as one document and get the same result. Result columns overwrite input columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_KEY = ("doc_id", "text_key")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def text_key() -> Column:
    return F.xxhash64("text").alias("text_key")


def document_sort_key() -> Column:
    """Return a sort key that orders documents by ascending id, nulls last, then by text hash."""
    return F.struct(F.isnull("doc_id").alias("no_id"), *DOCUMENT_KEY)


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, computing the struct once."""
    temp_col = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results` to `docs` on `DOCUMENT_KEY`. Unmatched rows get nulls in the result columns."""
    left_key, right_id, right_key = (
        unique_column_name(docs, name) for name in ("own_key", "their_id", "their_key")
    )
    keyed = docs.withColumn(left_key, text_key()).drop(
        *(name for name in results.columns if name not in DOCUMENT_KEY)
    )
    renamed = results.withColumnsRenamed({"doc_id": right_id, "text_key": right_key})
    join_condition = F.col("doc_id").eqNullSafe(F.col(right_id)) & (
        F.col(left_key) == F.col(right_key)
    )
    return keyed.join(renamed, join_condition, "left").drop(
        left_key, right_id, right_key
    )
