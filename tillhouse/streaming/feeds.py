"""Streaming queries that load a warehouse. Only one query or batch load may write to a warehouse at a time."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import date_parts
from tillhouse.functions.money import compute_line_amount
from tillhouse.model.dimensional import CUBES, SALES_CUBES, STAR_TABLES
from tillhouse.model.spec import TableSpec
from tillhouse.operators.frames import empty_frame
from tillhouse.plans.build import create_warehouse
from tillhouse.plans.loads import load_members
from tillhouse.quality.intake import get_accepted_rows
from tillhouse.runtime import spooled
from tillhouse.sources.extracts import Extracts
from tillhouse.star.listings import build_sales_listing
from tillhouse.star.warehouse import Warehouse
from tillhouse.streaming.batches import STREAMED_TABLES, apply_batch
from tillhouse.streaming.tables import (
    DAILY_TOP_PRODUCT,
    STREAM_STATE_TABLES,
    RECEIVED_ORDERS,
    VALIDATED_INTAKE,
    PENDING_LINES,
)


@dataclass(frozen=True)
class StreamingLoader:
    """Starts streaming queries that incrementally update the fact tables and all existing cubes.

    Each micro-batch is joined to the current state of the dimensions and `sources`. Order lines and stock counts
    with a missing parent record are saved to a pending table and retried in every batch and on every start.

    With a trigger `interval` such as '5 minutes', queries run until stopped. Without one, they process the
    available data and stop. Checkpoints are stored in the warehouse, so each run resumes from the previous one.
    """

    warehouse: Warehouse
    sources: Extracts
    interval: str | None = None

    def sales(self, order_lines: DataFrame, *aggregates: TableSpec) -> StreamingQuery:
        """Append each order line to the sales fact once. `aggregates` lists sales cubes or `DAILY_TOP_PRODUCT` to create."""
        if unsupported := [
            spec.name
            for spec in aggregates
            if spec not in (*SALES_CUBES, DAILY_TOP_PRODUCT)
        ]:
            raise ValueError(f"the sales feed cannot keep {unsupported} current")
        self.warehouse.create(aggregates)
        return self.together({"order_lines": order_lines})

    def stock(self, stock_counts: DataFrame) -> StreamingQuery:
        """Upsert stock counts into the inventory fact."""
        return self.together({"stock_counts": stock_counts})

    def customers(self, changes: DataFrame) -> StreamingQuery:
        """Upsert customer changes into the customer dimension."""
        return self.together({"customer_changes": changes})

    def intake(self, submissions: DataFrame) -> StreamingQuery:
        """Validate each submission and store it once, as accepted or quarantined."""
        return self.together({"order_intake": submissions})

    def follow(self, *table_names: str) -> StreamingQuery:
        """Stream the existing and new files of the given `sources` tables through `together`."""
        return self.together(
            {table: self.sources.stream(table) for table in table_names}
        )

    def together(self, streams: Mapping[str, DataFrame]) -> StreamingQuery:
        """Process streams, keyed by table name, in one query so that pending rows load when their parent arrives."""
        if not streams or streams.keys() - set(STREAMED_TABLES):
            raise ValueError(
                f"a feed takes some of {STREAMED_TABLES}, got {list(streams)}"
            )
        spark = self.warehouse.spark
        self.warehouse.create(
            [
                *STAR_TABLES,
                *(
                    spec
                    for table, spec in STREAM_STATE_TABLES.items()
                    if table in streams
                ),
            ]
        )
        self._apply(
            {
                table: empty_frame(spark, stream.schema)
                for table, stream in streams.items()
            }
        )

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            if len(streams) > 1:
                self._apply_mixed(batch_df)
            else:
                self._apply({table: batch_df.select(f"{table}.*") for table in streams})

        tagged_streams = [
            streams[table].select(F.struct("*").alias(table))
            for table in sorted(streams)
        ]
        writer = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
        ).writeStream
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        checkpoint_path = f"{self.warehouse.folder}/feeds/{'-'.join(sorted(streams))}"
        return (
            writer.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )

    def routed_intake(self) -> tuple[DataFrame, DataFrame]:
        """Return the submissions processed so far as (accepted, quarantined)."""
        validated_df = self.warehouse.table(VALIDATED_INTAKE).read()
        accepted_df, quarantined_df = (
            validated_df.filter(F.col("is_accepted") == flag) for flag in (True, False)
        )
        return get_accepted_rows(accepted_df.drop("is_accepted")), quarantined_df.drop(
            "is_accepted"
        )

    def line_states(self) -> DataFrame:
        """Return every order line received so far, with a `status` of 'loaded' or its first missing dependency."""
        warehouse = self.warehouse
        orders_table = self.warehouse.table(RECEIVED_ORDERS)
        headers_df = (
            orders_table.read()
            if orders_table.exists()
            else self.sources.reopened()["order_headers"]
        )
        pending_df = (
            warehouse.table(PENDING_LINES).read().join(headers_df, "order_code", "left")
        )
        pending_df = pending_df.join(
            warehouse.dim_customer.read(), "customer_code", "left"
        )
        status = F.when(F.isnull("order_date"), "no_order").when(
            F.isnull("customer_key"), "no_customer"
        )
        derived_columns = {
            **date_parts("order_date"),
            "amount": compute_line_amount(),
            "status": status.otherwise("no_product"),
        }
        output_columns = (
            *PENDING_LINES.key,
            "status",
            "customer_code",
            "date_key",
            "quantity",
            "unit_price",
            "amount",
        )
        loaded_df = build_sales_listing(warehouse).withColumn("status", F.lit("loaded"))
        return loaded_df.select(*output_columns).unionByName(
            pending_df.withColumns(derived_columns).select(*output_columns)
        )

    def _apply_mixed(self, batch_df: DataFrame) -> None:
        """Split a multi-table micro-batch by source table and apply it.

        Filters are not pushed down to a micro-batch's files, so each use of one table would scan them all.
        The batch is instead staged once in Parquet, where each table's scan skips the other tables' row groups.
        """
        table_names = batch_df.columns
        observation = Observation()
        source_table = F.coalesce(
            *[F.when(F.isnotnull(table), table) for table in table_names]
        )
        observed_df = batch_df.observe(
            observation, *[F.count(table).alias(table) for table in table_names]
        )
        with spooled(observed_df.withColumn("origin", source_table)) as staged_df:
            batch = {
                table: staged_df.filter(F.col("origin") == table).select(f"{table}.*")
                for table in table_names
            }
            self._apply(batch, observation.get)

    def _apply(
        self,
        batch: Mapping[str, DataFrame],
        row_counts: Mapping[str, int] | None = None,
    ) -> None:
        apply_batch(self.warehouse, self.sources.reopened(), batch, row_counts)


def await_completion(query: StreamingQuery) -> None:
    """Block until a query started without an interval has processed all available data."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def update_warehouse(warehouse: Warehouse, sources: Extracts) -> None:
    """Run an incremental load: upsert the dimensions, then load order lines and stock counts from new files.

    Late rows are accepted regardless of age, and only the affected months are rewritten in the sales cubes.
    The integration layer is neither read nor written.
    """
    create_warehouse(warehouse, require_integration=False)
    warehouse.create(CUBES)
    load_members(warehouse, sources)
    await_completion(
        StreamingLoader(warehouse, sources).follow("order_lines", "stock_counts")
    )
