"""Ad hoc exploration of sales and inventory.

Explorers group by display name, so entities that share a name are aggregated together. Filters are
optional `contains_pattern` searches on those names, combined with AND.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.search import contains_pattern
from tillhouse.operators.frames import sum_by
from tillhouse.operators.paging import Report
from tillhouse.operators.pivot import Pivot
from tillhouse.reports.navigation import Timeframe
from tillhouse.star.cubes import SALES_MEASURES, INVENTORY_MEASURES
from tillhouse.star.view import StarSchema

MAX_EXPLORER_PAGE_SIZE = 100

# Maps each explorer display name to its dimension attribute.
DISPLAY_NAMES = {
    "city": "city",
    "store": "store_code",
    "product": "product_description",
    "customer": "customer_name",
}


def explore_sales(
    star: StarSchema,
    level: str = "year",
    *,
    city: str = "",
    product: str = "",
    customer: str = "",
) -> Report:
    """Aggregate sales by period, city, product and customer."""
    grain = [*Timeframe(level).columns, "city", "product", "customer"]
    sales = _join_names_and_filter(
        star, star.sales, city=city, product=product, customer=customer
    )
    return Report(
        sum_by(sales, grain, SALES_MEASURES),
        grain,
        largest_page_size=MAX_EXPLORER_PAGE_SIZE,
    )


def explore_inventory(star: StarSchema, *, city: str = "", product: str = "") -> Report:
    """Aggregate inventory by city, store and product, summed over all count dates."""
    grain = ["city", "store", "product"]
    stock = _join_names_and_filter(
        star, star.stock, city=city, store="", product=product
    )
    return Report(
        sum_by(stock, grain, INVENTORY_MEASURES),
        grain,
        largest_page_size=MAX_EXPLORER_PAGE_SIZE,
    )


def pivot_sales(
    star: StarSchema, *, city: str = "", product: str = "", customer: str = ""
) -> Pivot:
    """Pivot sales by product and city, summed over all dates and customers."""
    sales = (
        _join_names_and_filter(star, star.sales, customer=customer)
        if customer
        else star.sales
    )
    sales = _join_names_and_filter(star, sales, city=city, product=product)
    return Pivot.of(sales, "product", "city", "total_sales", MAX_EXPLORER_PAGE_SIZE)


def pivot_inventory(star: StarSchema, *, city: str = "", product: str = "") -> Pivot:
    """Pivot inventory by product and city, summed over all dates and stores."""
    stock = _join_names_and_filter(star, star.stock, city=city, product=product)
    return Pivot.of(stock, "product", "city", "total_inventory", MAX_EXPLORER_PAGE_SIZE)


def _join_names_and_filter(
    star: StarSchema, facts: DataFrame, **patterns: str
) -> DataFrame:
    """Join the given display name columns to the facts and filter each by its search pattern."""
    renames = {DISPLAY_NAMES[name]: name for name in patterns}
    facts = star.describe(facts, *renames).withColumnsRenamed(renames)
    for name, pattern in patterns.items():
        facts = facts.filter(contains_pattern(name, pattern))
    return facts
