"""Sales trends with period-over-period change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import percent, total_or_zero
from tillhouse.functions.search import contains_regex, contains_text
from tillhouse.operators.frames import sum_by
from tillhouse.operators.paging import Report
from tillhouse.reports.navigation import ALL_YEARS, Timeframe
from tillhouse.star.cubes import SALES_MEASURES
from tillhouse.star.view import StarSchema


def sales_trend(
    star: StarSchema,
    timeframe: Timeframe = ALL_YEARS,
    *,
    city_name: str = "",
    city_text: str = "",
) -> Report:
    """Return sales per period for cities that match the regular expression `city_name` and contain `city_text`.

    Each year or month is compared with the previous period in the result, across gaps and year boundaries.
    The first row therefore has no previous period, even if earlier data exists outside the timeframe's path.
    """
    sales = timeframe.restrict(star.city_sales)
    if city_name or city_text:
        sales = star.describe(sales, "city").filter(
            contains_regex("city", city_name) & contains_text("city", city_text)
        )
    period_totals = sum_by(sales, timeframe.columns, SALES_MEASURES)
    return Report(
        (
            period_totals
            if timeframe.level == "day"
            else _with_period_change(period_totals, timeframe)
        ),
        timeframe.columns,
    )


def _with_period_change(period_totals: DataFrame, timeframe: Timeframe) -> DataFrame:
    """Add period-over-period change columns. The unpartitioned window is safe with only one row per period."""
    period_window = Window.orderBy(*timeframe.columns)
    lagged_df = period_totals.withColumn(
        "previous_period_sales", F.lag("total_sales").over(period_window)
    )
    change = F.col("total_sales") - total_or_zero("previous_period_sales")
    return lagged_df.withColumns(
        {
            "sales_change": change,
            "sales_change_pct": percent(change, F.col("previous_period_sales")),
        }
    )
