"""Pivot tables over all dates for the trend and ranking questions. `city_name` is a regular expression."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.search import contains_regex
from tillhouse.model.dimensional import (
    AGG_INVENTORY_STORE_PRODUCT,
    AGG_SALES_PRODUCT_MONTH,
)
from tillhouse.operators.frames import sum_by
from tillhouse.operators.pivot import Pivot
from tillhouse.reports.cuboids import period_month
from tillhouse.star.view import StarSchema


def city_by_month(star: StarSchema, *, city_name: str = "") -> Pivot:
    """Pivot sales by city name and month."""
    sales = star.describe(star.city_sales, "city").filter(
        contains_regex("city", city_name)
    )
    monthly_sales = sum_by(sales, ["city", "year", "month"], ["total_sales"])
    return _pivot_from_cells(
        monthly_sales.select("city", period_month(), "total_sales")
    )


def product_by_month(star: StarSchema, *, product_code: str = "") -> Pivot:
    """Pivot units sold by product and month."""
    monthly_sales = star.restrict(
        star.table(AGG_SALES_PRODUCT_MONTH), product_code=product_code
    )
    return _pivot_from_cells(
        star.describe(monthly_sales, "product_code").select(
            "product_code", period_month(), "total_quantity"
        )
    )


def city_by_product(
    star: StarSchema, *, city_name: str = "", product_code: str = ""
) -> Pivot:
    """Pivot inventory by city name and product. The result can have a column for every product in the catalog."""
    stock = star.restrict(
        star.table(AGG_INVENTORY_STORE_PRODUCT), product_code=product_code
    )
    stock = star.describe(stock, "city", "product_code").filter(
        contains_regex("city", city_name)
    )
    return Pivot.of(stock, "city", "product_code", "total_inventory")


def store_by_product(
    star: StarSchema, *, store_code: str = "", product_code: str = ""
) -> Pivot:
    """Pivot inventory by store and product. The result can have a column for every product in the catalog."""
    stock = star.restrict(
        star.table(AGG_INVENTORY_STORE_PRODUCT),
        store_code=store_code,
        product_code=product_code,
    )
    return _pivot_from_cells(
        star.select(stock, "store_code", "product_code", "total_inventory")
    )


def _pivot_from_cells(cells: DataFrame) -> Pivot:
    """Build a pivot from pre-aggregated rows of (row label, column label, measure)."""
    measure = cells.columns[-1]
    return Pivot(cells.toDF("row_label", "column_label", measure), measure)
