"""Top-ranked city, product or store per period. Filters are applied before ranking."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.search import contains_regex
from tillhouse.model.dimensional import AGG_SALES_PRODUCT_MONTH
from tillhouse.operators.frames import sum_by
from tillhouse.operators.ordering import first_per_group, first_per_group_with_ties
from tillhouse.operators.paging import Report
from tillhouse.reports.navigation import ALL_YEARS, LEVELS, Timeframe
from tillhouse.star.cubes import SALES_MEASURES, INVENTORY_MEASURES
from tillhouse.star.view import StarSchema


@dataclass(frozen=True)
class RankingSpec:
    """Ranks `member` values by summed `scores` descending, breaking ties by the first `shown` column ascending."""

    member: str
    shown: Sequence[str]
    measures: Sequence[str]
    scores: Sequence[str]

    def winners(
        self, star: StarSchema, df: DataFrame, period_columns: Sequence[str]
    ) -> DataFrame:
        """Return the single top-ranked member of each period, with its totals."""
        score_order = [f"-{score}" for score in self.scores]
        totals = sum_by(df, [*period_columns, self.member], self.measures)
        if self.member not in self.shown:
            # Look up names only for members tied for first, to keep the dimension out of the large shuffle.
            totals = star.describe(
                first_per_group_with_ties(totals, period_columns, score_order),
                *self.shown,
            )
        return first_per_group(totals, period_columns, [*score_order, self.shown[0]])


CITY_SALES = RankingSpec("city", ["city"], SALES_MEASURES, scores=["total_sales"])
PRODUCT_UNITS = RankingSpec(
    "product_key",
    ["product_code", "product_description"],
    SALES_MEASURES,
    scores=SALES_MEASURES,
)
CITY_STOCK = RankingSpec(
    "city", ["city"], INVENTORY_MEASURES, scores=INVENTORY_MEASURES
)
STORE_STOCK = RankingSpec(
    "store_key", ["store_code", "city"], INVENTORY_MEASURES, scores=INVENTORY_MEASURES
)


@dataclass(frozen=True)
class Ranking:
    """A ranking spec bound to filtered data. `rows_for` returns the smallest table that supports a time level."""

    star: StarSchema
    contest: RankingSpec
    rows_for: Callable[[str], DataFrame]

    def leaders(self, timeframe: Timeframe = ALL_YEARS) -> Report:
        """Return the member with the highest total in each period."""
        return self._report(
            timeframe.restrict(self.rows_for(timeframe.level)), timeframe
        )

    def leaders_by_days_won(self, timeframe: Timeframe = ALL_YEARS) -> Report:
        """Return the top member per period, summing only the days it ranked first (the dashboard metric).

        A member that often ranks a close second can have the highest overall total and still not appear here.
        """
        if timeframe.level == "day":
            return self.leaders(timeframe)
        daily_leaders = self.contest.winners(
            self.star, timeframe.restrict(self.rows_for("day")), LEVELS
        )
        return self._report(daily_leaders, timeframe)

    def _report(self, df: DataFrame, timeframe: Timeframe) -> Report:
        period_columns = timeframe.columns
        top_ranked = self.contest.winners(self.star, df, period_columns)
        return Report(
            top_ranked.select(
                *period_columns, *self.contest.shown, *self.contest.measures
            ),
            period_columns,
        )


def cities_by_sales(star: StarSchema, *, city_name: str = "") -> Ranking:
    """Rank cities by sales, combining cities that share a name. `city_name` is a regular expression."""
    sales = star.describe(star.city_sales, "city").filter(
        contains_regex("city", city_name)
    )
    return Ranking(star, CITY_SALES, lambda _level: sales)


def products_by_units(star: StarSchema, *, product_code: str = "") -> Ranking:
    """Rank products by units sold, then by sales amount. Sales with no store are included."""

    def get_sales_for_level(level: str) -> DataFrame:
        sales = star.sales if level == "day" else star.table(AGG_SALES_PRODUCT_MONTH)
        return star.restrict(sales, product_code=product_code)

    return Ranking(star, PRODUCT_UNITS, get_sales_for_level)


def cities_by_stock(
    star: StarSchema, *, city_name: str = "", product_code: str = ""
) -> Ranking:
    """Rank city names by the sum of their inventory counts per period. `city_name` is a regular expression."""
    stock = star.describe(star.restrict(star.stock, product_code=product_code), "city")
    return Ranking(
        star, CITY_STOCK, lambda _level: stock.filter(contains_regex("city", city_name))
    )


def stores_by_stock(
    star: StarSchema, *, store_code: str = "", product_code: str = ""
) -> Ranking:
    """Rank stores by the sum of their inventory counts per period."""
    stock = star.restrict(star.stock, store_code=store_code, product_code=product_code)
    return Ranking(star, STORE_STOCK, lambda _level: stock)
