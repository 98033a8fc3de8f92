"""Entry points that run each standard report against a directory of extracts.

The jobs query a virtual star schema over the sources. For repeated queries, load a `Warehouse` and pass
its star schema to the underlying report functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.dimensional import AGG_SALES_CITY_DAY, STOCK_CUBES
from tillhouse.operators.frames import union_all
from tillhouse.operators.paging import DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE
from tillhouse.operators.pivot import Pivot
from tillhouse.plans.cubes import update_cubes
from tillhouse.plans.loads import load_stock, load_stock_dimensions, load_warehouse
from tillhouse.reports import cuboids, explorers, leaders, lookups, pivots
from tillhouse.reports.navigation import Timeframe
from tillhouse.reports.questions import (
    PIVOT,
    QUESTIONS,
    STOCK_QUESTIONS,
    answer_question,
    build_question_report,
)
from tillhouse.reports.trends import sales_trend
from tillhouse.runtime import materialize, map_concurrently, new_scratch_path
from tillhouse.sources.extracts import Extracts
from tillhouse.star.live import VirtualStarSchema
from tillhouse.star.warehouse import Warehouse

MONTHLY_TIMEFRAME = Timeframe.after("drill_down", "year")
DAILY_TIMEFRAME = Timeframe.after("slice_dice", "day")
OUT_OF_RANGE_PAGE = 2_000_000_000

_load_live_star = VirtualStarSchema.from_folder


def answer_all_questions(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load a warehouse, fetch the first page of all fourteen questions, and return their row and page counts."""
    warehouse = Warehouse(spark, target_dir)
    load_warehouse(warehouse, Extracts(spark, data_dir))
    update_cubes(warehouse)
    star = warehouse.star()

    def get_answer_counts(question: int) -> DataFrame:
        page = answer_question(star, question)
        return materialize(page.content.ordered()).agg(
            F.lit(question).alias("question_id"),
            F.lit(page.total_rows).cast("bigint").alias("total_rows"),
            F.lit(page.total_pages).cast("bigint").alias("total_pages"),
            F.count("*").cast("int").alias("page_rows"),
        )

    return union_all(map_concurrently(spark, get_answer_counts, QUESTIONS))


def cuboid_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the city-by-day sales cube and return it with city names and month labels."""
    star = _load_live_star(spark, data_dir)
    star.store_cube(AGG_SALES_CITY_DAY, new_scratch_path(spark, "cubes"))
    return cuboids.city_days(star)


def cuboid_product_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by product and day, with product descriptions and month labels."""
    return cuboids.product_days(_load_live_star(spark, data_dir))


def cuboid_inventory_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory by day, city, store and product."""
    return cuboids.inventory_days(_load_live_star(spark, data_dir))


def store_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each store with the products it stocks."""
    return lookups.store_catalog(_load_live_star(spark, data_dir)).ordered()


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders with their customer and date, one row per order line."""
    return lookups.customer_orders(_load_live_star(spark, data_dir)).ordered()


def stores_for_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stores that stock the products each customer ordered."""
    return lookups.stores_for_customer(_load_live_star(spark, data_dir)).ordered()


def offices_by_stock(
    spark: SparkSession, data_dir: str, min_inventory: int = 100
) -> DataFrame:
    """List the offices of stores that hold at least `min_inventory` units of a product."""
    return lookups.offices_by_stock(
        _load_live_star(spark, data_dir), min_inventory=min_inventory
    ).ordered()


def order_sourcing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each order line with the stores that could supply it."""
    return lookups.order_sourcing(_load_live_star(spark, data_dir)).ordered()


def customer_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's city and state."""
    return lookups.customer_location(_load_live_star(spark, data_dir)).ordered()


def city_stock(
    spark: SparkSession, data_dir: str, city_name: str = "p_rt"
) -> DataFrame:
    """Return inventory by store and product for cities that match a wildcard pattern."""
    return lookups.city_stock(
        _load_live_star(spark, data_dir), city_name=city_name
    ).ordered()


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each order line with its customer, product, attributed store and amount."""
    return lookups.order_details(_load_live_star(spark, data_dir)).ordered()


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all travel and postal customers."""
    return lookups.customer_segments(_load_live_star(spark, data_dir)).ordered()


def sales_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales with period-over-period change, using the default roll-up from month to year."""
    return sales_trend(_load_live_star(spark, data_dir)).ordered()


def sales_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales with period-over-period change, across all years."""
    return sales_trend(_load_live_star(spark, data_dir), MONTHLY_TIMEFRAME).ordered()


def sales_trend_city_slice(
    spark: SparkSession, data_dir: str, city_name: str = "^port|đèo"
) -> DataFrame:
    """Return daily sales for cities that match a regular expression."""
    return sales_trend(
        _load_live_star(spark, data_dir), DAILY_TIMEFRAME, city_name=city_name
    ).ordered()


def sales_drill_into_year(
    spark: SparkSession, data_dir: str, year: int = 2023, city_text: str = "ĐÈO"
) -> DataFrame:
    """Return monthly sales in `year` for cities whose name contains `city_text`."""
    return sales_trend(
        _load_live_star(spark, data_dir), Timeframe.inside(year), city_text=city_text
    ).ordered()


def top_city_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city with the highest sales in each month."""
    return (
        leaders.cities_by_sales(_load_live_star(spark, data_dir))
        .leaders(MONTHLY_TIMEFRAME)
        .ordered()
    )


def top_product_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product with the most units sold in each month."""
    return (
        leaders.products_by_units(_load_live_star(spark, data_dir))
        .leaders(MONTHLY_TIMEFRAME)
        .ordered()
    )


def product_sales_slice(
    spark: SparkSession, data_dir: str, product_code: str = "P00000001"
) -> DataFrame:
    """Return one product's daily sales by slicing the top-product report to that product."""
    return (
        leaders.products_by_units(
            _load_live_star(spark, data_dir), product_code=product_code
        )
        .leaders(DAILY_TIMEFRAME)
        .ordered()
    )


def top_inventory_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city with the most inventory in each month."""
    return (
        leaders.cities_by_stock(_load_live_star(spark, data_dir))
        .leaders(MONTHLY_TIMEFRAME)
        .ordered()
    )


def top_inventory_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store with the most inventory in each month."""
    return (
        leaders.stores_by_stock(_load_live_star(spark, data_dir))
        .leaders(MONTHLY_TIMEFRAME)
        .ordered()
    )


def dashboard_top_city(
    spark: SparkSession, data_dir: str, path: tuple[int, ...] = ()
) -> DataFrame:
    """Return the top city per period within `path`, by sales on the days it ranked first."""
    return (
        leaders.cities_by_sales(_load_live_star(spark, data_dir))
        .leaders_by_days_won(Timeframe.inside(*path))
        .ordered()
    )


def dashboard_top_product(
    spark: SparkSession, data_dir: str, path: tuple[int, ...] = (2024,)
) -> DataFrame:
    """Return the top product per period within `path`, by units sold on the days it ranked first."""
    return (
        leaders.products_by_units(_load_live_star(spark, data_dir))
        .leaders_by_days_won(Timeframe.inside(*path))
        .ordered()
    )


def dashboard_top_inventory_city(
    spark: SparkSession, data_dir: str, path: tuple[int, ...] = (2024,)
) -> DataFrame:
    """Return the top city per period within `path`, by inventory on the days it ranked first."""
    return (
        leaders.cities_by_stock(_load_live_star(spark, data_dir))
        .leaders_by_days_won(Timeframe.inside(*path))
        .ordered()
    )


def dashboard_top_inventory_store(
    spark: SparkSession, data_dir: str, path: tuple[int, ...] = (2024, 3)
) -> DataFrame:
    """Return the top store per period within `path`, by inventory on the days it ranked first."""
    return (
        leaders.stores_by_stock(_load_live_star(spark, data_dir))
        .leaders_by_days_won(Timeframe.inside(*path))
        .ordered()
    )


def sales_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by year, city, product and customer, without pagination."""
    return explorers.explore_sales(_load_live_star(spark, data_dir)).ordered()


def sales_explorer_page(
    spark: SparkSession,
    data_dir: str,
    page: int = 3,
    city: str = "p_rt",
    product: str = "steel",
    customer: str = "van%jor",
) -> DataFrame:
    """Return one page of monthly sales, filtered by city, product and customer search patterns."""
    report = explorers.explore_sales(
        _load_live_star(spark, data_dir),
        "month",
        city=city,
        product=product,
        customer=customer,
    )
    return report.materialized().page(page).to_frame()


def inventory_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory by city, store and product, without pagination."""
    return explorers.explore_inventory(_load_live_star(spark, data_dir)).ordered()


def inventory_explorer_last_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last page of the inventory explorer by requesting an out-of-range page, which is clamped."""
    return (
        explorers.explore_inventory(_load_live_star(spark, data_dir))
        .materialized()
        .page(OUT_OF_RANGE_PAGE)
        .to_frame()
    )


def export_report_pages(
    spark: SparkSession, data_dir: str, page_size: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Return the full inventory ranking, split into numbered pages."""
    return lookups.stock_ranking(_load_live_star(spark, data_dir)).all_pages(page_size)


def pivot_city_month(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Export a pivot table of sales by city and month, and return its cells."""
    return _export_pivot(
        pivots.city_by_month(_load_live_star(spark, data_dir)), target_dir
    )


def pivot_product_month(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Export a pivot table of units sold by product and month, and return its cells."""
    return _export_pivot(
        pivots.product_by_month(_load_live_star(spark, data_dir)), target_dir
    )


def pivot_sales_explorer(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Export a pivot table of sales by product description and city, and return its cells."""
    return _export_pivot(
        explorers.pivot_sales(_load_live_star(spark, data_dir)), target_dir
    )


def pivot_inventory_explorer(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Export a pivot table of inventory by product description and city, and return its cells."""
    return _export_pivot(
        explorers.pivot_inventory(_load_live_star(spark, data_dir)), target_dir
    )


def pivot_city_product(
    spark: SparkSession, data_dir: str, products: Sequence[str] | None = None
) -> DataFrame:
    """Pivot inventory by city and product. Return sparse cells, or zero-filled columns if `products` is given."""
    return _to_sparse_or_wide(
        pivots.city_by_product(_load_live_star(spark, data_dir)), products
    )


def pivot_store_product(
    spark: SparkSession, data_dir: str, products: Sequence[str] | None = None
) -> DataFrame:
    """Pivot inventory by store and product. Return sparse cells, or zero-filled columns if `products` is given."""
    return _to_sparse_or_wide(
        pivots.store_by_product(_load_live_star(spark, data_dir)), products
    )


def answer_stock_pivots(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load inventory into a warehouse and return all pivot pages for both inventory questions."""
    warehouse = Warehouse(spark, target_dir)
    sources = Extracts(spark, data_dir)
    load_stock_dimensions(warehouse, sources)
    load_stock(warehouse, sources)
    update_cubes(warehouse, STOCK_CUBES)
    star = warehouse.star()

    def get_pivot_pages(question: int) -> DataFrame:
        cells = build_question_report(star, question, operation=PIVOT).all_pages(
            DEFAULT_PAGE_SIZE
        )
        return cells.select(F.lit(question).alias("question_id"), "*")

    return union_all(map_concurrently(spark, get_pivot_pages, STOCK_QUESTIONS))


def _to_sparse_or_wide(pivot: Pivot, labels: Sequence[str] | None) -> DataFrame:
    return pivot.sparse() if labels is None else pivot.wide(labels).ordered()


def _export_pivot(pivot: Pivot, target_dir: str | None) -> DataFrame:
    return pivot.export(
        target_dir or new_scratch_path(pivot.cells.sparkSession, "pivot")
    )
