"""A persisted copy of the order tables that ingests submitted order lines."""

from __future__ import annotations

import datetime
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.model.operational import ORDER_HEADERS, ORDER_LINES
from tillhouse.model.spec import Field, TableSpec
from tillhouse.operators.ordering import first_per_group
from tillhouse.quality.intake import (
    INTAKE_QUARANTINE,
    get_accepted_rows,
    get_rejected_rows,
    validate_intake,
)
from tillhouse.runtime import (
    materialize,
    map_concurrently,
    run_concurrently,
    new_scratch_path,
)
from tillhouse.sources.extracts import Sources
from tillhouse.sources.table import StoredTable

LINE_KEY = list(ORDER_LINES.key)
SERIES = Field(
    "series", IntegerType(), "Code point of the order code's first character"
)


class _OrderTable(StoredTable):
    """Order table partitioned by the order code's first character, so a batch reload skips other partitions."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec) -> None:
        super().__init__(
            spark,
            folder,
            replace(spec, fields=(*spec.fields, SERIES), partitioned_by=(SERIES.name,)),
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return super()._conformed(df.withColumn(SERIES.name, F.ascii("order_code")))


class OrderBook:
    """Order and quarantine tables under `folder`, which defaults to a new path in the session's shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        folder = folder or new_scratch_path(spark, "orders")
        self._spark = spark
        self.headers = _OrderTable(spark, folder, ORDER_HEADERS)
        self.lines = _OrderTable(spark, folder, ORDER_LINES)
        self.quarantine = StoredTable(spark, folder, INTAKE_QUARANTINE)

    def start_from(self, sources: Sources) -> None:
        """Seed order tables that have never been written with the source headers and deduplicated lines."""
        seed_data = {
            self.headers: sources["order_headers"],
            self.lines: sources["order_lines"].dropDuplicates(LINE_KEY),
        }
        map_concurrently(
            self._spark,
            lambda table: table.replace(seed_data[table]),
            filter(StoredTable.is_blank, seed_data),
        )

    def order_lines(self) -> DataFrame:
        """Return the stored order lines inner-joined to their headers."""
        return (
            self.lines.read().join(self.headers.read(), "order_code").drop(SERIES.name)
        )

    def append_intake(
        self, sources: Sources, load_time: datetime.datetime | None = None
    ) -> DataFrame:
        """Append the first valid submission of each new line and quarantine invalid ones. No rows are updated.

        Returns each submission's `outcome` ('rejected', 'existing', 'repeat' or 'appended') and, for
        appended submissions, the stored values.
        """
        validated_df = materialize(
            validate_intake(
                sources["order_intake"], sources["customers"], sources["products"]
            )
        )
        new_lines = materialize(
            self.lines.absent(
                first_per_group(
                    get_accepted_rows(validated_df), LINE_KEY, ["intake_id"]
                )
            )
        )

        def append_orders() -> None:
            # Write headers first: once an order's lines are stored, a rerun would no longer treat it as new.
            self.headers.insert_absent(
                first_per_group(new_lines, ORDER_HEADERS.key, ["intake_id"])
            )
            self.lines.append(_fill_created_at(new_lines, load_time))

        run_concurrently(
            self._spark,
            append_orders,
            lambda: self.quarantine.insert_absent(get_rejected_rows(validated_df)),
        )
        return self._outcomes(validated_df, new_lines)

    def reload_batch(
        self, sources: Sources, prefix: str, load_time: datetime.datetime | None = None
    ) -> None:
        """Overwrite all orders whose code starts with `prefix` with their latest valid submissions."""
        if not prefix:
            raise ValueError("an empty prefix would replace every order")
        in_batch = F.col("order_code").startswith(prefix)
        validated_df = validate_intake(
            sources["order_intake"].filter(in_batch),
            sources["customers"],
            sources["products"],
        )
        lines = materialize(
            first_per_group(get_accepted_rows(validated_df), LINE_KEY, ["-intake_id"])
        )
        run_concurrently(
            self._spark,
            lambda: self.headers.replace_where(
                in_batch, first_per_group(lines, ORDER_HEADERS.key, ["-intake_id"])
            ),
            lambda: self.lines.replace_where(
                in_batch, _fill_created_at(lines, load_time)
            ),
        )

    def _outcomes(self, validated_df: DataFrame, new_lines: DataFrame) -> DataFrame:
        values = F.struct(*ORDER_LINES.columns, "order_date", "customer_code")
        appended_lines = self.lines.read().join(
            new_lines.select(*LINE_KEY, F.col("intake_id").alias("added_by")), LINE_KEY
        )
        stored_df = appended_lines.join(self.headers.read(), "order_code").select(
            *LINE_KEY, "added_by", values.alias("stored")
        )
        was_appended = F.col("added_by") == F.col("intake_id")
        outcome = (
            F.when(F.col("reject_reason").isNotNull(), "rejected")
            .when(F.col("added_by").isNull(), "existing")
            .when(was_appended, "appended")
            .otherwise("repeat")
        )
        return (
            validated_df.join(stored_df, LINE_KEY, "left")
            .select(
                "intake_id",
                outcome.alias("outcome"),
                F.when(was_appended, F.col("stored")).alias("stored"),
            )
            .select("intake_id", "outcome", "stored.*")
        )


def _fill_created_at(
    lines: DataFrame, load_time: datetime.datetime | None
) -> DataFrame:
    return lines.withColumn(
        "created_at", F.coalesce("created_at", timestamp_ntz_literal(load_time))
    )
