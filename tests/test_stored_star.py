"""Check that a stored warehouse matches the virtual star schema, which is validated through the job entry points."""

from __future__ import annotations

import datetime
from functools import partial

import pytest

from tests.support import collect_row_counts
from tillhouse.analytics import baskets, percentiles, sales, sketches, stock
from tillhouse.learning.forecast import forecast_demand
from tillhouse.learning.offers import recommend
from tillhouse.learning.repeat_buyers import repeat_probabilities
from tillhouse.learning.segments import customer_traits
from tillhouse.plans.build import build_warehouse
from tillhouse.reports import cuboids
from tillhouse.runtime import map_concurrently
from tillhouse.sources.extracts import Extracts
from tillhouse.star.live import VirtualStarSchema
from tillhouse.star.warehouse import Warehouse

JULY = datetime.date(2024, 7, 1)
DECEMBER = datetime.date(2024, 12, 31)

ANALYSES = [
    cuboids.city_days,
    cuboids.product_days,
    cuboids.inventory_days,
    sales.subtotals,
    sales.by_customer_type,
    sales.price_realization,
    sales.cohort_retention,
    sales.abc_classes,
    stock.assortment_grid,
    stock.stock_value,
    stock.month_end_levels,
    stock.local_availability,
    stock.stockouts,
    stock.whole_order_stores,
    partial(stock.stock_cover, as_of=DECEMBER),
    sketches.distinct_buyers,
    percentiles.order_value_percentiles,
    sketches.frequent_products,
    baskets.frequent_sets,
    baskets.product_families,
    customer_traits,
    partial(forecast_demand, first_day=JULY, last_day=DECEMBER),
    partial(repeat_probabilities, first_day=JULY, last_day=DECEMBER),
    partial(recommend, cutoff=JULY),
]


@pytest.fixture(scope="module")
def stars(spark, awkward_dir, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    sources = Extracts(spark, awkward_dir)
    build_warehouse(warehouse, sources)
    return warehouse.star(), VirtualStarSchema(sources)


@pytest.mark.parametrize(
    "analysis",
    ANALYSES,
    ids=lambda analysis: getattr(analysis, "func", analysis).__name__,
)
def test_stored_star_matches_virtual_star(spark, stars, analysis):
    stored_rows, virtual_rows = map_concurrently(
        spark, lambda star: collect_row_counts(analysis(star)), stars
    )
    assert stored_rows
    assert stored_rows == virtual_rows


def test_assortment_grid_is_independent_of_block_size(stars):
    stored_star, _ = stars
    assert collect_row_counts(
        stock.assortment_grid(stored_star, stores_per_block=2)
    ) == collect_row_counts(stock.assortment_grid(stored_star))
