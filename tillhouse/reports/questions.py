"""One entry point for the fourteen business questions."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import period_label
from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.operators.frames import union_all
from tillhouse.operators.paging import (
    DEFAULT_PAGE_SIZE,
    Page,
    Report,
    validate_page_request,
)
from tillhouse.reports import leaders, lookups, pivots, trends
from tillhouse.reports.navigation import (
    DEFAULT_LEVEL,
    DEFAULT_OPERATION,
    LEVEL_STEPS,
    LEVELS,
    Timeframe,
)
from tillhouse.star.view import StarSchema

PIVOT = "pivot"
OPERATIONS = (*LEVEL_STEPS, PIVOT)

QUESTIONS = {
    1: "Which products does each store stock?",
    2: "Which orders did each customer place, and when?",
    3: "Which stores stock what a customer ordered?",
    4: "Which offices have a store with at least a given stock of a product?",
    5: "Which stores could supply each order line?",
    6: "Where does each customer live?",
    7: "How much of a product do the stores of a city hold?",
    8: "What is in each order?",
    9: "Who are the travel and postal customers?",
    10: "How do sales change over time?",
    11: "Which city sells most?",
    12: "Which product sells best?",
    13: "Which city holds most stock?",
    14: "Which store holds most stock?",
}

_LOOKUPS = {
    1: lookups.store_catalog,
    2: lookups.customer_orders,
    3: lookups.stores_for_customer,
    4: lookups.offices_by_stock,
    5: lookups.order_sourcing,
    6: lookups.customer_location,
    7: lookups.city_stock,
    8: lookups.order_details,
    9: lookups.customer_segments,
}
_TREND_QUESTION = 10
_RANKINGS = {
    11: leaders.cities_by_sales,
    12: leaders.products_by_units,
    13: leaders.cities_by_stock,
    14: leaders.stores_by_stock,
}
_PIVOTS = {
    10: pivots.city_by_month,
    11: pivots.city_by_month,
    12: pivots.product_by_month,
    13: pivots.city_by_product,
    14: pivots.store_by_product,
}
STOCK_QUESTIONS = (13, 14)


@dataclass(frozen=True)
class Filters:
    """All filters that any question has. Each question uses its own and ignores the others."""

    customer_code: str = ""
    order_code: str = ""
    store_code: str = ""
    product_code: str = ""
    city_name: str = ""
    customer_type: str = ""
    min_inventory: int = 0

    def taken_by(self, report: Callable) -> dict:
        parameters = inspect.signature(report).parameters
        return {
            name: value for name, value in asdict(self).items() if name in parameters
        }


NO_FILTERS = Filters()


def build_question_report(
    star: StarSchema,
    question: int,
    filters: Filters = NO_FILTERS,
    *,
    operation: str = DEFAULT_OPERATION,
    level: str = DEFAULT_LEVEL,
    path: Sequence[int] = (),
    products: Sequence[str] | None = None,
) -> Report:
    """The whole answer to a question of `QUESTIONS`.

    From question 10 on, `operation` is applied to `level`, so the default call gives years, and `path`
    narrows the answer to a year or a month. A pivot covers all dates, whatever the level and the path.

    The pivots of questions 13 and 14 are as wide as the catalog, so they come as their non-empty cells.
    Given a list of `products`, they come as a zero-filled table with those columns.
    """
    if question not in QUESTIONS:
        raise ValueError(
            f"questions are numbered from 1 to {len(QUESTIONS)}, got {question}"
        )
    if operation not in OPERATIONS:
        raise ValueError(
            f"the operation must be one of {OPERATIONS}, got {operation!r}"
        )
    timeframe = (
        Timeframe(level, path)
        if operation == PIVOT
        else Timeframe.after(operation, level, path)
    )

    def filtered(report: Callable, *arguments: object):
        return report(star, *arguments, **filters.taken_by(report))

    if question in _LOOKUPS:
        return filtered(_LOOKUPS[question])
    if operation == PIVOT:
        pivot = filtered(_PIVOTS[question])
        if question not in STOCK_QUESTIONS:
            return pivot.wide()
        return pivot.sparse_report() if products is None else pivot.wide(products)
    if question in _RANKINGS:
        return filtered(_RANKINGS[question]).leaders(timeframe)
    return filtered(trends.sales_trend, timeframe)


def build_dashboard_report(
    star: StarSchema,
    question: int,
    filters: Filters = NO_FILTERS,
    *,
    path: Sequence[int] = (),
) -> Report:
    """Questions 10 to 14 as a dashboard drills into them: all years, a year's months, or a month's days.

    Here `city_name` is plain text, and leaders are ranked by the days that they won.
    """
    timeframe = Timeframe.inside(*path)
    if question in _RANKINGS:
        ranking = _RANKINGS[question]
        literal = replace(filters, city_name=re.escape(filters.city_name))
        return ranking(star, **literal.taken_by(ranking)).leaders_by_days_won(timeframe)
    if question == _TREND_QUESTION:
        return trends.sales_trend(star, timeframe, city_text=filters.city_name)
    raise ValueError(
        f"only questions {_TREND_QUESTION} to {max(_RANKINGS)} can be drilled into, got {question}"
    )


def answer_question(
    star: StarSchema,
    question: int,
    filters: Filters = NO_FILTERS,
    *,
    operation: str = DEFAULT_OPERATION,
    level: str = DEFAULT_LEVEL,
    path: Sequence[int] = (),
    products: Sequence[str] | None = None,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> Page:
    """One page of `question_report`. A bad argument raises `ValueError` before any work is done."""
    validate_page_request(page, page_size)
    report = build_question_report(
        star,
        question,
        filters,
        operation=operation,
        level=level,
        path=path,
        products=products,
    )
    if question not in _LOOKUPS and operation != PIVOT:
        # Trends and leaders have one row a period, so one run of their sums serves both the count and the page.
        report = report.materialized()
    return report.page(page, page_size)


def get_all_leaders(star: StarSchema) -> DataFrame:
    """The answers to questions 11 to 14 for every year, month and day, in one shape."""

    def listing(question: int, level: str) -> DataFrame:
        rows = build_question_report(
            star, question, operation="slice_dice", level=level
        ).rows
        rows = rows.withColumnsRenamed(
            {"total_quantity": "units", "total_inventory": "units"}
        )
        period = Timeframe(level).columns
        return rows.select(
            F.lit(question).alias("question_id"),
            period_label(*period).alias("period"),
            rows[len(period)].alias("leader"),
            "units",
            (
                "total_sales"
                if "total_sales" in rows.columns
                else F.lit(None).cast(TOTAL_TYPE).alias("total_sales")
            ),
        )

    return union_all(
        listing(question, level) for question in _RANKINGS for level in LEVELS
    )
