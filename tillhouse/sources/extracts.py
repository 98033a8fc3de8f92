"""Read and write source extracts stored as `<table>.parquet` files or directories."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.operational import INPUT_TABLES
from tillhouse.runtime import map_concurrently
from tillhouse.sources.folders import AppendOnlyFolder

Sources = Mapping[str, DataFrame]
"""Source DataFrames by table name. Accepting any mapping decouples jobs from where their input is stored."""


class Extracts(Mapping[str, DataFrame]):
    """Lazily loads extracts with their declared schemas. A table's file listing is fixed on first access."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def write(cls, spark: SparkSession, sources: Sources, folder: str) -> Extracts:
        """Write the source tables to `folder` as Parquet. None of them may already exist there."""
        reader = cls(spark, folder)
        map_concurrently(
            spark, lambda name: sources[name].write.parquet(reader.path(name)), sources
        )
        return reader

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._spark.read.schema(
                INPUT_TABLES[name].schema
            ).parquet(self.path(name))
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_TABLES)

    def __len__(self) -> int:
        return len(INPUT_TABLES)

    def reopened(self) -> Extracts:
        """Return a new reader for the same folder that picks up its current files."""
        return Extracts(self._spark, self._folder)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and newly arriving files."""
        reader = self._spark.readStream.schema(INPUT_TABLES[name].schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if AppendOnlyFolder(self._spark, self.path(name)).exists():
            return reader.parquet(self.path(name))
        # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
        return reader.parquet(f"{self._folder}/{{{name}.parquet}}")
