"""Backfill jobs that run an initial and an incremental load, and report what the second load changed.

The initial load reads the extracts as of `cutoff`. The incremental load reads all rows and applies the
change logs. This backfills the warehouse without attributing historical sales to current stores.
Each job creates a new warehouse in `target_dir`, or in a scratch directory if it is omitted.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import period_label
from tillhouse.model.dimensional import CUBES, SALES_CUBES, STAR_TABLES
from tillhouse.model.spec import TableSpec
from tillhouse.operators.frames import union_all
from tillhouse.operators.merge import classify_changes
from tillhouse.plans import cubes, loads
from tillhouse.plans.summaries import compute_cube_totals, compute_table_totals
from tillhouse.sources.changes import apply_change_logs, filter_created_before
from tillhouse.sources.extracts import Extracts
from tillhouse.star.cubes import SALES_MEASURES, code_column
from tillhouse.star.listings import build_sales_listing
from tillhouse.star.warehouse import Warehouse

CUTOFF = datetime.date(2024, 7, 1)
LAST_MONTH = datetime.date(2024, 12, 1)


def load_warehouse_incremental(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Run the initial and incremental star schema loads, rerun the latter, and count the rows each one inserted."""
    warehouse = Warehouse(spark, target_dir)
    sources = Extracts(spark, data_dir)
    initial_sources = filter_created_before(
        sources, cutoff, "order_lines", "stock_counts"
    )
    current_sources = apply_change_logs(sources, "stores", "customers")

    def get_row_counts(load_no: int) -> DataFrame:
        return compute_table_totals(warehouse, STAR_TABLES).select(
            F.lit(load_no).alias("load_no"), "table_name", "row_count"
        )

    warehouse.create(STAR_TABLES)
    count_dfs = [get_row_counts(0)]
    for load_no, snapshot in enumerate(
        [initial_sources, current_sources, current_sources], start=1
    ):
        loads.load_warehouse(warehouse, snapshot)
        count_dfs.append(get_row_counts(load_no))
    rows_inserted = F.col("row_count") - F.lag("row_count").over(
        Window.partitionBy("table_name").orderBy("load_no")
    )
    load_stats_df = union_all(count_dfs).select(
        "load_no", "table_name", rows_inserted.alias("rows_inserted"), "row_count"
    )
    return load_stats_df.filter(F.col("load_no") > 0)


def load_dim_store(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load stores, then apply their changes. New stores get higher keys, so they never displace a city's first store."""
    warehouse = Warehouse(spark, target_dir)
    sources = Extracts(spark, data_dir)
    loads.load_office_cities(warehouse, sources)
    loads.load_stores(warehouse, sources)
    before_df = warehouse.dim_store.read()
    loads.load_stores(warehouse, apply_change_logs(sources, "stores"))
    stores_df = classify_changes(
        warehouse.dim_store.read(), before_df, ["store_code"], ["phone", "city_key"]
    )
    return (
        warehouse.star()
        .describe(stores_df, "city_code")
        .select("store_code", "store_key", "phone", "city_code", "outcome")
    )


def load_dim_product(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Load products created before `cutoff`, then all products, and return their surrogate keys after each load."""
    warehouse = Warehouse(spark, target_dir)
    sources = Extracts(spark, data_dir)
    attributes = ["product_description", "size", "weight", "list_price"]
    loads.load_products(warehouse, filter_created_before(sources, cutoff, "products"))
    before_df = warehouse.dim_product.read()
    loads.load_products(warehouse, sources)
    return classify_changes(
        warehouse.dim_product.read(), before_df, ["product_code"], attributes
    ).select(
        "product_code",
        "product_key",
        F.col("earlier.product_key").alias("earlier_key"),
        F.when(F.col("outcome") == "inserted", 2).otherwise(1).alias("load_no"),
        *attributes,
    )


def upsert_dim_customer(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Load customers, upsert their changes and later subtype records, and report which were inserted or updated."""
    warehouse = Warehouse(spark, target_dir)
    sources = Extracts(spark, data_dir)
    initial_sources = filter_created_before(
        sources, cutoff, "travel_customers", "postal_customers"
    )
    customer_dfs = []
    for snapshot in (initial_sources, apply_change_logs(sources, "customers")):
        loads.load_cities(warehouse, snapshot)
        loads.load_customers(warehouse, snapshot)
        customer_dfs.append(warehouse.dim_customer.read())
    before_df, after_df = customer_dfs
    attributes = ["customer_name", "city_key", "first_order_date", "customer_type"]
    changes_df = warehouse.star().describe(
        classify_changes(after_df, before_df, ["customer_code"], attributes),
        "city_code",
    )
    return changes_df.select(
        "customer_code",
        "customer_key",
        F.col("earlier.customer_key").alias("earlier_key"),
        "customer_name",
        "city_code",
        "first_order_date",
        "customer_type",
        "outcome",
    )


def append_fact_sales(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Load pre-cutoff sales, apply customer and store changes, then append the rest. Existing facts keep their store."""
    warehouse = Warehouse(spark, target_dir)
    sources = Extracts(spark, data_dir)
    loads.load_members(warehouse, sources)
    loads.load_sales(warehouse, filter_created_before(sources, cutoff, "order_lines"))
    first_incremental_id = warehouse.fact_sales.next_id()
    loads.load_members(warehouse, apply_change_logs(sources, "stores", "customers"))
    loads.load_sales(warehouse, sources)
    load_no = F.when(F.col("fact_order_id") < first_incremental_id, 1).otherwise(2)
    return build_sales_listing(warehouse, load_no.alias("load_no"))


def refresh_cubes(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert the cubes before and after applying store changes, and count the stale cells left behind."""
    warehouse = Warehouse(spark, target_dir)
    sources = Extracts(spark, data_dir)
    loads.load_warehouse(warehouse, sources)
    cubes.refresh_cubes(warehouse)
    loads.load_stores(warehouse, apply_change_logs(sources, "stores"))
    return compute_cube_totals(warehouse, cubes.refresh_cubes(warehouse))


def rebuild_cubes(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the cubes before and after applying store changes. City totals shift, but grand totals are preserved."""
    warehouse = Warehouse(spark, target_dir)
    sources = Extracts(spark, data_dir)
    loads.load_warehouse(warehouse, sources)
    cubes.rebuild_cubes(warehouse)
    loads.load_stores(warehouse, apply_change_logs(sources, "stores"))
    cubes.rebuild_cubes(warehouse)
    return compute_table_totals(warehouse, CUBES)


def refresh_recent_cubes(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    cutoff: datetime.date = LAST_MONTH,
) -> DataFrame:
    """Load pre-cutoff order lines, then the rest, refresh only months with new sales, and verify the sales cubes."""
    warehouse = Warehouse(spark, target_dir)
    sources = Extracts(spark, data_dir)
    warehouse.create(STAR_TABLES)
    loads.load_members(warehouse, sources)
    loads.load_sales(warehouse, filter_created_before(sources, cutoff, "order_lines"))
    cubes.update_cubes(warehouse, SALES_CUBES)
    before_dfs = {cube: warehouse.table(cube).read() for cube in SALES_CUBES}
    is_new = F.col("fact_order_id") >= warehouse.fact_sales.next_id()

    loads.load_sales(warehouse, sources)
    cubes.update_cubes(warehouse, SALES_CUBES)
    cubes.verify_cubes(warehouse, SALES_CUBES)
    affected_months_df = (
        warehouse.fact_sales.read().filter(is_new).groupBy("year", "month").count()
    )

    def build_cube_listing(cube: TableSpec) -> DataFrame:
        member_col = code_column(cube.key[0])
        period_cols = cube.key[1:]
        cells_df = warehouse.star().describe(
            classify_changes(
                warehouse.table(cube).read(), before_dfs[cube], cube.key, SALES_MEASURES
            ),
            member_col,
        )
        return cells_df.join(affected_months_df, ["year", "month"], "left").select(
            F.lit(cube.name).alias("table_name"),
            F.col(member_col).alias("member_code"),
            period_label(*period_cols).alias("period"),
            *SALES_MEASURES,
            F.col("earlier.total_sales").alias("earlier_sales"),
            F.isnotnull("count").alias("refreshed"),
        )

    return union_all(map(build_cube_listing, SALES_CUBES))
