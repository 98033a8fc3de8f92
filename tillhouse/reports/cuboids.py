"""Daily-grain base cuboids for the sales and inventory reports, with display names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label
from tillhouse.model.dimensional import AGG_SALES_CITY_DAY
from tillhouse.operators.frames import sum_by
from tillhouse.reports.navigation import LEVELS
from tillhouse.star.cubes import SALES_MEASURES, INVENTORY_MEASURES
from tillhouse.star.view import StarSchema


def period_month() -> Column:
    return month_label(F.col("year"), F.col("month")).alias("period_month")


def city_days(star: StarSchema) -> DataFrame:
    """Return the daily city sales cube with city names. Cities that share a name remain separate rows."""
    return star.select(
        star.table(AGG_SALES_CITY_DAY), *LEVELS, "city", *SALES_MEASURES
    ).select("*", period_month())


def product_days(star: StarSchema) -> DataFrame:
    """Aggregate sales by product and day, including sales not attributed to a store."""
    daily_sales = sum_by(star.sales, [*LEVELS, "product_key"], SALES_MEASURES)
    return star.select(
        daily_sales, *LEVELS, "product_code", "product_description", *SALES_MEASURES
    ).select("*", period_month())


def inventory_days(star: StarSchema) -> DataFrame:
    """Return daily stock counts by city, store and product. Days without a count are not forward-filled."""
    counts = star.select(
        star.stock, *LEVELS, "city", "store_code", "product_code", *INVENTORY_MEASURES
    )
    return counts.withColumn("total_inventory", F.col("total_inventory").cast("bigint"))
