"""Materialize intermediate tables in the shared scratch directory so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime import new_scratch_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Materialize `df` as a table that persists for the lifetime of the shared scratch directory."""
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, "result"))


@contextmanager
def scratch_tables(
    spark: SparkSession, options: Mapping[str, str] | None = None
) -> Iterator[Store]:
    """Yield a function like `materialize_to_scratch` whose tables are deleted when the context exits.

    Each table is written to a new directory. `options` are passed to the Parquet writer.
    """
    table_dirs: list[str] = []

    def materialize(df: DataFrame) -> DataFrame:
        table_dirs.append(new_scratch_path(spark, "step"))
        return _write_and_read_back(df, table_dirs[-1], options)

    try:
        yield materialize
    finally:
        for table_dir in table_dirs:
            path = spark._jvm.org.apache.hadoop.fs.Path(table_dir)
            path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(path, True)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a session config to `value`. Use only for settings that do not affect results."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        # If another thread had already set this value, that thread is responsible for restoring it.
        if previous_value != value:
            spark.conf.set(name, previous_value)


def _write_and_read_back(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Round-trip `df` through Parquet. This truncates lineage, so shuffle files are released right after the write."""
    spark = df.sparkSession
    with session_setting(spark, SHUFFLE_CLEANUP, "true"):
        df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
