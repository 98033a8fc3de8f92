"""Copy-on-write Parquet tables that support safe updates by a single writer.

Each partition has one active folder. Spark cannot overwrite a folder it is reading, and an interrupted
overwrite loses the table, so modified partitions are written to new folders and committed with a marker.
Appended files are staged and then moved into their partition's folder. The move is not atomic: a failure
leaves a partial append, which a rerun that skips existing keys completes. `read` returns a point-in-time snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import MissingTableError
from tillhouse.model.spec import TableSpec
from tillhouse.operators import merge
from tillhouse.operators.frames import empty_frame, sum_by
from tillhouse.runtime import materialize
from tillhouse.sources.folders import AppendOnlyFolder, CommitMarker

BUCKET = "bucket"

CommitMetadata = Mapping[str, int] | None


class StoredTable:
    """A table defined by a `TableSpec` and stored at `<parent_folder>/<spec.name>`.

    A write can attach commit metadata as `notes`, which is committed with it and lasts until the next write.
    """

    def __init__(
        self, spark: SparkSession, parent_folder: str, spec: TableSpec
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.folder = AppendOnlyFolder(spark, f"{parent_folder}/{spec.name}")
        self._partitioning = (BUCKET,) if spec.buckets else spec.partitioned_by

    def exists(self) -> bool:
        return self.folder.exists()

    def is_blank(self) -> bool:
        """Return whether the table has no committed data files."""
        return not self.folder.marker().folders

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.folder.create()

    def read(self) -> DataFrame:
        if not self.exists():
            raise MissingTableError(f"there is no table at {self.folder.path}")
        return self._read(self.folder.marker().folders)

    def read_as_written(self) -> DataFrame:
        """Read the table with the schema inferred from its files instead of the declared schema."""
        paths = [self.folder.child(folder) for folder in self.folder.marker().folders]
        return self._reader().parquet(*paths) if paths else self.read()

    def absent(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table."""
        return (
            rows
            if self.is_blank()
            else rows.join(self.read(), list(self.spec.key), "left_anti")
        )

    def replace(self, rows: DataFrame, notes: CommitMetadata = None) -> None:
        self._write(self._arranged(rows), notes=notes)

    def replace_as_given(self, rows: DataFrame) -> None:
        """Overwrite both the data and the schema. Intended for migrations."""
        self._write(self._with_bucket(rows))

    def append(self, rows: DataFrame) -> None:
        self._write(
            self._arranged(rows), staying=self.folder.marker().folders, revises=False
        )

    def insert_absent(self, rows: DataFrame) -> None:
        """Append the rows whose key is not in the table, leaving existing rows unchanged."""
        self.append(self.absent(rows))

    def upsert(
        self,
        rows: DataFrame,
        row_count: int | None = None,
        notes: CommitMetadata = None,
    ) -> None:
        """Update existing rows by key and insert the rest. A key must always map to the same partition."""
        self._combine(
            rows,
            lambda existing, incoming: merge.upsert(
                existing, incoming, self.spec.key, row_count
            ),
            notes=notes,
        )

    def add_up(self, rows: DataFrame, notes: CommitMetadata = None) -> None:
        """Add the measures (all non-key columns) of `rows` to the existing totals for each key."""
        measures = [
            column for column in self.spec.columns if column not in self.spec.key
        ]
        self._combine(
            rows,
            lambda existing, incoming: sum_by(
                existing.unionByName(incoming), self.spec.key, measures
            ),
            notes=notes,
        )

    def replace_where(self, condition: Column, rows: DataFrame) -> None:
        """Delete the rows matching `condition` and insert `rows` in a single commit."""
        self._combine(
            rows,
            lambda existing, incoming: merge.replace_where(
                existing, condition, incoming
            ),
            deleted=condition,
        )

    def compact(self, condition: Column | None = None) -> None:
        """Compact small files in all partitions, or only in those with rows matching `condition`."""
        affected_folders, retained_folders = self._folders_of(
            None if condition is None else self.read().filter(condition)
        )
        compacted = (
            self._read(affected_folders)
            if self._partitioning
            else self._read(affected_folders).hint("rebalance")
        )
        self._write(
            self._arranged(compacted),
            retained_folders,
            revises=False,
            notes=self.folder.marker().notes,
        )

    def _combine(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        deleted: Column | None = None,
        notes: CommitMetadata = None,
    ) -> None:
        """Merge incoming and existing rows with `merge_fn`, rewriting only the affected partitions."""
        affected_rows = rows = self._conformed(rows)
        if self.is_blank():
            self.replace(rows, notes)
            return
        if self._partitioning:
            rows = materialize(rows)
            affected_rows = (
                rows
                if deleted is None
                else rows.unionByName(self.read().filter(deleted))
            )
        affected_folders, retained_folders = self._folders_of(affected_rows)
        self._write(
            self._arranged(merge_fn(self._read(affected_folders), rows)),
            retained_folders,
            notes=notes,
        )

    def _folders_of(self, rows: DataFrame | None) -> tuple[list[str], list[str]]:
        """Split the active folders into (affected, retained) by the partitions of `rows`. None affects all folders."""
        folders = self.folder.marker().folders
        partition_columns = self._partitioning
        if rows is None or not partition_columns:
            return folders, []
        partition_path = F.concat_ws(
            "/",
            *[F.concat(F.lit(f"{column}="), column) for column in partition_columns],
        )
        partitions = {
            row[0]
            for row in self._with_bucket(rows)
            .select(*partition_columns)
            .distinct()
            .select(partition_path)
            .collect()
        }
        return (
            [folder for folder in folders if _get_partition_path(folder) in partitions],
            [
                folder
                for folder in folders
                if _get_partition_path(folder) not in partitions
            ],
        )

    def _reader(self) -> DataFrameReader:
        # Spark treats reads of the same paths as identical unless their options differ, so tag each with its commit.
        return self.spark.read.option("readAfter", self.folder.last_write())

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, self.spec.schema)
        reader = (
            self._reader().schema(self.spec.schema).option("basePath", self.folder.path)
        )
        return reader.parquet(*map(self.folder.child, folders)).select(
            *self.spec.columns
        )

    def _conformed(self, rows: DataFrame) -> DataFrame:
        """Project incoming rows to the declared columns. Subclasses may derive some of them."""
        return rows.select(*self.spec.columns)

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        """Add the hash bucket column if the table is bucketed. Unmigrated rows lack the key and share one bucket."""
        if not self.spec.buckets:
            return rows
        key_columns = [
            column for column in self.spec.key if column in rows.columns
        ] or [F.lit(0)]
        return rows.withColumn(
            BUCKET, F.pmod(F.xxhash64(*key_columns), F.lit(self.spec.buckets))
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Prepare rows for writing. Rebalancing gives a small partition one file and splits a large one across tasks."""
        rows = self._with_bucket(self._conformed(rows))
        return (
            rows.hint("rebalance", *self._partitioning) if self._partitioning else rows
        )

    def _metrics(self) -> list[Column]:
        """Return the aggregates to observe during each write, without an extra scan. Subclasses may override this."""
        return []

    def _notes_after(
        self, observed_metrics: Mapping[str, int], metadata: CommitMetadata
    ) -> dict[str, int]:
        """Return the commit metadata for a write. Subclasses may derive it from their `_metrics`."""
        return dict(metadata or {})

    def _write(
        self,
        rows: DataFrame,
        staying: Sequence[str] = (),
        revises: bool = True,
        notes: CommitMetadata = None,
    ) -> None:
        """Commit a snapshot consisting of `rows` and the existing folders listed in `staying`."""
        write_dir = self.folder.next_write()
        previous_marker = self.folder.marker()
        observation = Observation()
        if metrics := self._metrics():
            rows = rows.observe(observation, *metrics)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.option("compression", "zstd").partitionBy(*self._partitioning).parquet(
            self.folder.child(write_dir)
        )

        written_folders = self.folder.glob(
            write_dir + "".join(f"/{column}=*" for column in self._partitioning)
        )
        folder_by_partition = {
            _get_partition_path(folder): folder
            for folder in [*written_folders, *staying]
        }
        notes = self._notes_after(observation.get if metrics else {}, notes)
        new_marker = CommitMarker(
            sorted(folder_by_partition.values()),
            previous_marker.revision + revises,
            notes,
        )
        # Skip the commit for a no-op write, so reads from before and after it can share one scan.
        if written_folders or new_marker != previous_marker:
            self.folder.finish(write_dir, new_marker)
        for folder in written_folders:
            if folder != folder_by_partition[_get_partition_path(folder)]:
                self.folder.move_data_files(
                    folder, folder_by_partition[_get_partition_path(folder)]
                )


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]
