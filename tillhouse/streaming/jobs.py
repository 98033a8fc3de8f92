"""Jobs that stream all available data from a directory of extracts into a warehouse, then stop.

When rerun with the same `target_dir`, a job processes only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import compute_line_amount
from tillhouse.model.dimensional import AGG_SALES_CITY_DAY
from tillhouse.plans import loads
from tillhouse.reports.questions import get_all_leaders
from tillhouse.sources.extracts import Extracts
from tillhouse.star.cubes import code_column
from tillhouse.star.listings import (
    build_customer_listing,
    build_sales_listing,
    build_inventory_listing,
)
from tillhouse.star.warehouse import Warehouse
from tillhouse.streaming.feeds import (
    StreamingLoader,
    await_completion,
    update_warehouse,
)
from tillhouse.streaming.tables import DAILY_TOP_PRODUCT


def stream_load_fact_sales(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Stream order lines into the sales fact table and return its rows."""
    warehouse = Warehouse(spark, target_dir)
    sources = Extracts(spark, data_dir)
    loads.load_members(warehouse, sources)
    await_completion(
        StreamingLoader(warehouse, sources).sales(sources.stream("order_lines"))
    )
    return build_sales_listing(warehouse).drop("fact_order_id")


def stream_load_fact_inventory(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Stream stock counts into the inventory fact table and return its rows."""
    warehouse = Warehouse(spark, target_dir)
    sources = Extracts(spark, data_dir)
    loads.load_stock_dimensions(warehouse, sources)
    await_completion(
        StreamingLoader(warehouse, sources).stock(sources.stream("stock_counts"))
    )
    return build_inventory_listing(warehouse).drop("fact_inventory_id")


def stream_refresh_city_day_cube(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Refresh the city/day sales cube from streamed order lines and return the cube."""
    warehouse = Warehouse(spark, target_dir)
    sources = Extracts(spark, data_dir)
    loads.load_members(warehouse, sources)
    await_completion(
        StreamingLoader(warehouse, sources).sales(
            sources.stream("order_lines"), AGG_SALES_CITY_DAY
        )
    )
    star = warehouse.star()
    return star.select(
        star.table(AGG_SALES_CITY_DAY), *map(code_column, AGG_SALES_CITY_DAY.columns)
    )


def stream_daily_top_product(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Update each day's best-selling product from streamed order lines and return the results."""
    warehouse = Warehouse(spark, target_dir)
    sources = Extracts(spark, data_dir)
    loads.load_members(warehouse, sources)
    await_completion(
        StreamingLoader(warehouse, sources).sales(
            sources.stream("order_lines"), DAILY_TOP_PRODUCT
        )
    )
    return warehouse.table(DAILY_TOP_PRODUCT).read()


def stream_upsert_dim_customer(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert streamed customer changes into the customer dimension and return its rows."""
    warehouse = Warehouse(spark, target_dir)
    sources = Extracts(spark, data_dir)
    loads.load_cities(warehouse, sources)
    loads.load_customers(warehouse, sources)
    await_completion(
        StreamingLoader(warehouse, sources).customers(
            sources.stream("customer_changes")
        )
    )
    return build_customer_listing(warehouse)


def stream_validate_order_intake(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Accept or quarantine streamed order line submissions and return the validation result for each."""
    sources = Extracts(spark, data_dir)
    loader = StreamingLoader(Warehouse(spark, target_dir), sources)
    await_completion(loader.intake(sources.stream("order_intake")))
    accepted_df, quarantined_df = loader.routed_intake()

    def select_results(
        df: DataFrame, is_accepted: bool, *extra_columns: str
    ) -> DataFrame:
        return df.select(
            "intake_id",
            F.lit(is_accepted).alias("accepted"),
            "order_code",
            "product_code",
            *extra_columns,
        )

    typed_df = select_results(
        accepted_df, True, "order_date", "quantity", "unit_price"
    ).withColumn("amount", compute_line_amount())
    return typed_df.unionByName(
        select_results(quarantined_df, False), allowMissingColumns=True
    )


def stream_match_orders(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Join order lines, headers and new customers arriving in any order, and return the status of every line."""
    loader = StreamingLoader(Warehouse(spark, target_dir), Extracts(spark, data_dir))
    loads.load_members(loader.warehouse, loader.sources)
    await_completion(loader.follow("order_lines", "order_headers", "customer_changes"))
    return loader.line_states()


def stream_maintain_warehouse(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Update facts and cubes from streamed sales and stock counts, and return the top performers by day, month and year."""
    warehouse = Warehouse(spark, target_dir)
    update_warehouse(warehouse, Extracts(spark, data_dir))
    return get_all_leaders(warehouse.star())
