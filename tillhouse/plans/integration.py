"""The integration layer: the nine tables of both source databases, made consistent with each other."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import MissingTableError
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.model.operational import (
    OFFICES,
    ORDER_HEADERS,
    ORDER_LINES,
    SOURCE_TABLES,
    STOCK_COUNTS,
    STORES,
)
from tillhouse.model.spec import TableSpec
from tillhouse.operators.constraints import (
    VIOLATION_COUNTS,
    count_violations,
    deduplicate_and_flag_orphans,
)
from tillhouse.operators.frames import union_all
from tillhouse.runtime import map_concurrently
from tillhouse.sources.conform import conform
from tillhouse.sources.extracts import Sources
from tillhouse.sources.folders import AppendOnlyFolder, CommitMarker
from tillhouse.star.dimensions import build_placeholder_offices

# These tables are validated last, because their parent tables can have rejected rows of their own.
GRANDCHILD_TO_PARENT = {ORDER_LINES: ORDER_HEADERS, STOCK_COUNTS: STORES}
ACCEPTED, QUARANTINED = "accepted", "quarantined"


class IntegrationLayer:
    """Publishes all nine tables atomically: readers see the previous version until the new one is committed.

    Each table's `status=accepted` and `status=quarantined` partitions are written in a single pass.
    """

    def __init__(self, spark: SparkSession, parent_folder: str) -> None:
        self._spark = spark
        self._folder = AppendOnlyFolder(spark, f"{parent_folder}/integration")

    def rebuild(
        self, sources: Sources, load_time: datetime.datetime | None = None
    ) -> None:
        """Deduplicate rows, quarantine those with a missing or rejected parent, and add placeholders for missing cities."""
        sources = _conformed(sources)
        parents = dict(sources)
        folder_name = self._folder.next_write()
        path = self._folder.child(folder_name)

        def write_table(spec: TableSpec) -> None:
            _validate_and_deduplicate(
                sources, spec, parents, load_time
            ).write.partitionBy("status").parquet(f"{path}/{spec.name}")

        map_concurrently(
            self._spark,
            write_table,
            [spec for spec in SOURCE_TABLES if spec not in GRANDCHILD_TO_PARENT],
        )
        parents.update(
            {
                spec.name: self._accepted(path, spec)
                for spec in GRANDCHILD_TO_PARENT.values()
            }
        )
        map_concurrently(self._spark, write_table, GRANDCHILD_TO_PARENT)
        self._folder.finish(folder_name, CommitMarker([folder_name]))

    def rebuild_if_valid(
        self, sources: Sources, load_time: datetime.datetime | None = None
    ) -> DataFrame:
        """Validate all table constraints and rebuild only if they pass. Always return the violation counts."""
        violations_df = count_violations(
            self._spark, _conformed(sources), SOURCE_TABLES
        )
        is_valid = violations_df.filter(F.greatest(*VIOLATION_COUNTS) > 0).isEmpty()
        if is_valid:
            self.rebuild(sources, load_time)
        return violations_df.withColumn("published", F.lit(is_valid))

    def tables(self) -> Sources:
        """Return the accepted rows of each table."""
        path = self.current_folder()
        return {spec.name: self._accepted(path, spec) for spec in SOURCE_TABLES}

    def quarantine(self, spec: TableSpec) -> DataFrame:
        """Return a table's rejected rows, unmodified, with their `reject_reason`."""
        rejected_df = self._read(self.current_folder(), spec).filter(
            F.col("status") == QUARANTINED
        )
        return rejected_df.select(*spec.columns, "reject_reason")

    def rejections(self) -> DataFrame:
        """Count quarantined rows by table, reject reason and unmatched foreign key value."""

        def count_rejections(spec: TableSpec) -> DataFrame:
            unmatched_keys = [
                F.when(F.col("reject_reason") == f"unknown {column}", F.col(column))
                for column in spec.links
            ]
            group_cols = (
                F.lit(spec.name).alias("table_name"),
                "reject_reason",
                F.coalesce(*unmatched_keys).alias("unknown_code"),
            )
            return (
                self.quarantine(spec)
                .groupBy(*group_cols)
                .agg(F.count("*").alias("row_count"))
            )

        return union_all(count_rejections(spec) for spec in SOURCE_TABLES if spec.links)

    def summary(self) -> DataFrame:
        """Return row counts by outcome for each table. Rows with `copies` = 0 are placeholders, not source rows."""
        path = self.current_folder()
        metrics = (
            F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"),
            F.coalesce(
                F.sum(F.greatest(F.col("copies") - 1, F.lit(0))), F.lit(0)
            ).alias("rows_repeated"),
            F.count_if(F.col("status") == QUARANTINED).alias("rows_rejected"),
            F.count_if(F.col("copies") == 0).alias("rows_added"),
            F.count_if(F.col("status") == ACCEPTED).alias("rows_written"),
        )
        return union_all(
            self._read(path, spec).agg(F.lit(spec.name).alias("table_name"), *metrics)
            for spec in SOURCE_TABLES
        )

    def current_folder(self) -> str:
        """Return the path of the committed layer, or raise `MissingTableError` if there is none."""
        if not (folders := self._folder.marker().folders):
            raise MissingTableError(
                f"there is no integration layer at {self._folder.path}; integrate first"
            )
        return self._folder.child(folders[0])

    def _read(self, path: str, spec: TableSpec) -> DataFrame:
        schema = (
            spec.schema.add("copies", "long")
            .add("reject_reason", "string")
            .add("status", "string")
        )
        return self._spark.read.schema(schema).parquet(f"{path}/{spec.name}")

    def _accepted(self, path: str, spec: TableSpec) -> DataFrame:
        return (
            self._read(path, spec)
            .filter(F.col("status") == ACCEPTED)
            .select(*spec.columns)
        )


def _conformed(sources: Sources) -> Sources:
    return {spec.name: conform(sources[spec.name], spec) for spec in SOURCE_TABLES}


def _validate_and_deduplicate(
    sources: Sources,
    spec: TableSpec,
    parents: Sources,
    load_time: datetime.datetime | None,
) -> DataFrame:
    """Return a table's distinct rows with their `copies` count, `status` and, if quarantined, `reject_reason`."""
    df = deduplicate_and_flag_orphans(sources[spec.name], spec, parents)
    if spec is OFFICES:
        placeholders_df = build_placeholder_offices(
            sources["offices"], sources["customers"]
        )
        audit_cols = {
            "created_at": timestamp_ntz_literal(load_time),
            "copies": F.lit(0),
        }
        df = df.unionByName(
            placeholders_df.withColumns(audit_cols), allowMissingColumns=True
        )
    status_cols = {
        "reject_reason": F.concat(F.lit("unknown "), "broken_link"),
        "status": F.when(F.isnull("broken_link"), ACCEPTED).otherwise(QUARANTINED),
    }
    return df.withColumns(status_cols).drop("broken_link")
