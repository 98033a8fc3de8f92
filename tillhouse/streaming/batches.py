"""Apply micro-batches to the warehouse tables.

Duplicates, corrections and missing parent records can arrive arbitrarily late, so no watermark could
bound Spark's state store. State is kept in the warehouse tables instead. Applying a batch is
idempotent, which makes restarts safe.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.dimensional import (
    FACT_INVENTORY,
    FACT_SALES,
    SALES_CUBES,
    STOCK_CUBES,
)
from tillhouse.model.spec import TableSpec
from tillhouse.operators.frames import repartition_by_row_count
from tillhouse.operators.joins import (
    BROADCAST_KEY_LIMIT,
    prefilter_by_keys,
    anti_join_keys,
)
from tillhouse.plans.cubes import (
    get_facts_since_watermark,
    get_fact_watermark,
    update_cubes,
)
from tillhouse.plans.loads import add_dates, load_cities, load_customers
from tillhouse.quality.intake import validate_intake
from tillhouse.reports.leaders import PRODUCT_UNITS
from tillhouse.runtime import materialize, materialize_and_count
from tillhouse.sources.changes import get_latest_changes
from tillhouse.sources.extracts import Sources
from tillhouse.sources.table import StoredTable
from tillhouse.star.facts import (
    attribute_orders_to_stores,
    deduplicate_order_lines,
    build_sales_facts,
    build_inventory_facts,
)
from tillhouse.star.tables import build_date_filter
from tillhouse.star.warehouse import Warehouse
from tillhouse.streaming.tables import (
    DAILY_TOP_PRODUCT,
    RECEIVED_ORDERS,
    VALIDATED_INTAKE,
    PENDING_COUNTS,
    PENDING_LINES,
)

STREAMED_TABLES = (
    "customer_changes",
    "order_headers",
    "order_lines",
    "stock_counts",
    "order_intake",
)


def apply_batch(
    warehouse: Warehouse,
    sources: Sources,
    batch: Sources,
    row_counts: Mapping[str, int] | None = None,
) -> None:
    """Apply new rows for any of the `STREAMED_TABLES` in dependency order. Other tables are read from `sources`.

    `row_counts` covers the tables in `batch` that are already materialized and therefore cheap to re-read.
    """
    row_counts = row_counts or {}
    if "customer_changes" in batch:
        apply_customer_changes(warehouse, sources, batch["customer_changes"])
    if "order_headers" in batch:
        _insert_new_orders(
            warehouse.table(RECEIVED_ORDERS),
            batch["order_headers"],
            row_counts.get("order_headers"),
        )
        sources = ChainMap(
            {"order_headers": warehouse.table(RECEIVED_ORDERS).read()}, sources
        )
    if "order_lines" in batch:
        load_sales_facts(
            warehouse,
            sources["order_headers"],
            batch["order_lines"],
            row_counts.get("order_lines"),
        )
        _refresh_aggregates(warehouse, FACT_SALES, SALES_CUBES)
    if "stock_counts" in batch:
        load_inventory_facts(warehouse, batch["stock_counts"])
        _refresh_aggregates(warehouse, FACT_INVENTORY, STOCK_CUBES)
    if "order_intake" in batch:
        validated_df = validate_intake(
            batch["order_intake"], sources["customers"], sources["products"]
        )
        _insert_new_rows(
            warehouse.table(VALIDATED_INTAKE),
            validated_df.withColumn("is_accepted", F.isnull("reject_reason")),
        )


def load_sales_facts(
    warehouse: Warehouse,
    order_headers: DataFrame,
    order_lines: DataFrame,
    line_count: int | None = None,
) -> None:
    """Load new and pending order lines as facts, skipping those already loaded. Unmatched lines stay pending.

    Existing facts are checked across all months, since the source may have changed an order's date.
    If `line_count` is given, `order_lines` must be cheap to re-read; otherwise the lines are checkpointed first.
    """
    pending_table = warehouse.table(PENDING_LINES)
    lines_df = order_lines.select(*PENDING_LINES.columns).unionByName(
        pending_table.read()
    )
    if line_count is None:
        lines_df, size = materialize_and_count(lines_df)
    else:
        size = line_count + pending_table.read().count()
    if not size:
        return
    products_df = prefilter_by_keys(
        warehouse.dim_product.read(), lines_df.select("product_code"), size
    )
    existing_df = prefilter_by_keys(
        warehouse.fact_sales.read(), lines_df.select("order_code"), size
    ).select(*FACT_SALES.key)
    product_columns = ["product_code", "product_key"]
    keyed_df = lines_df.join(
        products_df.select(*product_columns), "product_code", "left"
    )
    # The anti-join, deduplication and order lookup share a single shuffle on the order key.
    existing_count = size if size <= BROADCAST_KEY_LIMIT else existing_df.count()
    new_lines_df = deduplicate_order_lines(
        anti_join_keys(keyed_df, existing_df, size + existing_count), product_columns
    )
    joined_df = build_sales_facts(
        new_lines_df,
        _lookup_attributed_orders(warehouse, order_headers, lines_df, size),
        how="left",
    )
    joined_df = materialize(
        joined_df.drop("customer_code", "customer_name", "city_key")
    )

    is_matched = F.isnotnull("product_key") & F.isnotnull("customer_key")
    sales_df = joined_df.filter(is_matched)
    if not sales_df.isEmpty():
        add_dates(warehouse, sales_df.select("order_date"))
        warehouse.fact_sales.append(sales_df)
    pending_table.replace(joined_df.filter(~is_matched))


def load_inventory_facts(warehouse: Warehouse, stock_counts: DataFrame) -> None:
    """Load new and pending stock counts. Counts with an unknown store or product stay pending."""
    pending_table = warehouse.table(PENDING_COUNTS)
    counts_df = stock_counts.unionByName(pending_table.read())
    if not (size := counts_df.count()):
        return
    stores_df = warehouse.dim_store.read()
    products_df = prefilter_by_keys(
        warehouse.dim_product.read(), counts_df.select("product_code"), size
    )
    _upsert_inventory_facts(
        warehouse, build_inventory_facts(counts_df, stores_df, products_df)
    )

    keyed_df = (
        counts_df.distinct()
        .join(products_df, "product_code", "left")
        .join(stores_df, "store_code", "left")
    )
    pending_table.replace(
        keyed_df.filter(F.isnull("product_key") | F.isnull("store_key"))
    )


def apply_customer_changes(
    warehouse: Warehouse, sources: Sources, changes_df: DataFrame
) -> None:
    """Upsert each customer's latest change, unless the dimension already has a newer version."""
    if not (size := changes_df.count()):
        return
    latest_df = materialize(get_latest_changes(changes_df, "customer_code"))
    keys_df = latest_df.select("customer_code")
    subtypes = {
        name: prefilter_by_keys(sources[name], keys_df, size)
        for name in ("travel_customers", "postal_customers")
    }
    batch_sources = ChainMap({"customers": latest_df}, subtypes, sources)
    load_cities(warehouse, batch_sources)
    load_customers(warehouse, batch_sources, at_most=size)


def _lookup_attributed_orders(
    warehouse: Warehouse, order_headers: DataFrame, lines_df: DataFrame, size: int
) -> DataFrame:
    """Return the lines' orders, attributed to stores. Small batches prefilter the large tables to avoid shuffling them."""
    headers_df = prefilter_by_keys(order_headers, lines_df.select("order_code"), size)
    if size <= BROADCAST_KEY_LIMIT:
        headers_df = materialize(headers_df)
    customers_df = prefilter_by_keys(
        warehouse.dim_customer.read(), headers_df.select("customer_code"), size
    )
    return attribute_orders_to_stores(
        headers_df, customers_df, warehouse.dim_store.read()
    )


def _upsert_inventory_facts(warehouse: Warehouse, facts_df: DataFrame) -> None:
    """Insert counts with new keys, and update an existing count if a late-arriving one was taken earlier that day."""
    table = warehouse.fact_inventory
    key_columns = list(FACT_INVENTORY.key)
    surrogate_key = FACT_INVENTORY.surrogate
    facts_df = materialize(
        facts_df.select(
            *[column for column in FACT_INVENTORY.columns if column != surrogate_key]
        )
    )
    if not (rows_per_day := dict(facts_df.groupBy("date_key").count().collect())):
        return
    existing_df = prefilter_by_keys(
        table.read().filter(build_date_filter(rows_per_day)),
        facts_df.select(*key_columns),
        sum(rows_per_day.values()),
    )
    joined_df = materialize(
        facts_df.join(
            existing_df.select(
                *key_columns, surrogate_key, F.col("counted_at").alias("stored_at")
            ),
            key_columns,
            "left",
        )
    )
    corrections_df = joined_df.filter(F.col("counted_at") < F.col("stored_at"))

    add_dates(warehouse, joined_df.select(F.to_date("counted_at")))
    if correction_count := corrections_df.count():
        table.upsert(corrections_df, correction_count)
    table.append(joined_df.filter(F.col("stored_at").isNull()))


def _insert_new_orders(
    orders_table: StoredTable, headers_df: DataFrame, header_count: int | None
) -> None:
    """Deduplicate and insert new orders. The initial load has no existing rows to check, so it needs no checkpoint."""
    if header_count:
        headers_df = repartition_by_row_count(headers_df, header_count, "order_code")
    orders_df = headers_df.dropDuplicates(["order_code"])
    if header_count and orders_table.is_blank():
        orders_table.append(orders_df)
    else:
        _insert_new_rows(orders_table, orders_df)


def _insert_new_rows(table: StoredTable, rows: DataFrame) -> None:
    key_columns = list(table.spec.key)
    rows, size = materialize_and_count(rows)
    if size:
        table.append(
            rows.join(
                prefilter_by_keys(table.read(), rows.select(*key_columns), size),
                key_columns,
                "left_anti",
            )
        )


def _refresh_aggregates(
    warehouse: Warehouse, fact: TableSpec, cubes: tuple[TableSpec, ...]
) -> None:
    """Refresh the fact's cubes and, for sales, the daily top product table, skipping any that do not exist."""
    if warehouse.table(fact).is_blank():
        return
    update_cubes(warehouse, [cube for cube in cubes if warehouse.table(cube).exists()])
    if fact is FACT_SALES and warehouse.table(DAILY_TOP_PRODUCT).exists():
        _refresh_daily_top_product(warehouse)


def _refresh_daily_top_product(warehouse: Warehouse) -> None:
    """Recompute the top product for each day with new sales."""
    star = warehouse.star()
    new_facts_df = get_facts_since_watermark(warehouse, DAILY_TOP_PRODUCT, FACT_SALES)
    sales_df = star.sales
    if new_facts_df is not None:
        if not (
            date_keys := [
                row.date_key
                for row in new_facts_df.select("date_key").distinct().collect()
            ]
        ):
            return
        sales_df = sales_df.filter(build_date_filter(date_keys))
    top_products_df = PRODUCT_UNITS.winners(star, sales_df, DAILY_TOP_PRODUCT.key)
    warehouse.table(DAILY_TOP_PRODUCT).upsert(
        top_products_df, notes=get_fact_watermark(warehouse, FACT_SALES)
    )
