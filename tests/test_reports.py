"""Test reports against hand-computed results for the small dataset, on both the virtual and stored star schemas."""

from __future__ import annotations

import pytest

from tests.chains import DEFAULT_DATE, SMALL_TABLES
from tests.support import collect_rows, write_extracts
from tillhouse.reports import explorers, jobs, leaders
from tillhouse.reports.navigation import Timeframe
from tillhouse.reports.questions import Filters, answer_question, build_question_report
from tillhouse.reports.trends import sales_trend
from tillhouse.star.live import VirtualStarSchema

MONTHLY_TIMEFRAME = Timeframe("month")


@pytest.fixture(scope="module", params=["live", "stored"])
def star(request, small, small_warehouse):
    return (
        VirtualStarSchema(small) if request.param == "live" else small_warehouse.star()
    )


@pytest.mark.parametrize(
    ("operation", "reached"),
    [
        ("roll_up", ["year", "year", "month"]),
        ("drill_down", ["month", "day", "day"]),
        ("slice_dice", ["year", "month", "day"]),
    ],
)
def test_olap_operations_move_at_most_one_level(operation, reached):
    assert [
        Timeframe.after(operation, level).level for level in ("year", "month", "day")
    ] == reached


def test_drill_path_resolves_to_next_level():
    assert [Timeframe.inside(*path).level for path in [(), (2024,), (2024, 1)]] == [
        "year",
        "month",
        "day",
    ]
    assert Timeframe.after().level == "year"


@pytest.mark.parametrize(
    ("question", "filters", "column", "expected"),
    [
        (1, Filters(), "store_code", ["ST1", "ST2", "ST3"]),
        (
            1,
            Filters(city_name="h_ n", store_code="ST2", product_code="PR1"),
            "store_code",
            ["ST2"],
        ),
        (1, Filters(city_name="hcm", product_code="PR1"), "store_code", []),
        (2, Filters(), "order_code", ["OR1", "OR1", "OR4", "OR5", "OR3", "OR2", "OR6"]),
        (
            2,
            Filters(customer_code="CU2", order_code="OR3", store_code="ignored"),
            "order_code",
            ["OR3"],
        ),
        (2, Filters(customer_code="' OR ''='"), "order_code", []),
        (3, Filters(customer_code="CU2"), "store_code", ["ST3", "ST1", "ST2"]),
        (3, Filters(product_code="PR2"), "customer_code", ["CU1", "CU2", "CU3"]),
        (4, Filters(), "store_code", ["ST1", "ST3", "ST2"]),
        (4, Filters(min_inventory=10, product_code="PR1"), "store_code", ["ST1"]),
        (5, Filters(order_code="OR1"), "inventory_available", [10, 0, 10]),
        (5, Filters(customer_code="CU2", product_code="PR2"), "order_code", ["OR3"]),
        (6, Filters(), "city", ["Ha Noi", "TP.HCM", "Da Nang", "XX"]),
        (6, Filters(customer_code="CU2"), "state", ["South"]),
        (7, Filters(city_name="NOI", product_code="PR1"), "total_inventory", [10, 0]),
        (8, Filters(product_code="PR2"), "city", ["Ha Noi", "TP.HCM", None]),
        (8, Filters(customer_code="CU1", order_code="OR5"), "total_sales", [80]),
        (9, Filters(), "customer_code", ["CU2", "CU1", "CU3"]),
        (9, Filters(customer_type="du_lich"), "customer_code", ["CU3"]),
        (10, Filters(), "total_sales", [580]),
        (10, Filters(city_name="^ha|nang$"), "total_sales", [280]),
        (11, Filters(), "city", ["TP.HCM"]),
        (11, Filters(city_name="noi"), "city", ["Ha Noi"]),
        (12, Filters(), "product_code", ["PR2"]),
        (12, Filters(product_code="PR1"), "total_quantity", [5]),
        (13, Filters(), "city", ["Ha Noi"]),
        (13, Filters(product_code="PR2", city_name="."), "city", ["TP.HCM"]),
        (14, Filters(), "store_code", ["ST1"]),
        (14, Filters(store_code="ST2", product_code="PR1"), "total_inventory", [0]),
    ],
)
def test_question_reports_apply_filters(star, question, filters, column, expected):
    assert [
        row[column]
        for row in build_question_report(star, question, filters).ordered().collect()
    ] == expected


def test_sales_trend_compares_across_missing_periods(star):
    assert collect_rows(sales_trend(star, MONTHLY_TIMEFRAME).ordered()) == [
        (2024, 1, 6, 500, None, 500, None),
        (2024, 3, 1, 0, 500, -500, -100),
        (2024, 4, 1, 80, 0, 80, None),
    ]


def test_daily_trend_omits_comparison_columns(star):
    daily_trend = sales_trend(star, Timeframe.inside(2024, 1), city_text="p.h")
    assert collect_rows(daily_trend.ordered()) == [
        (2024, 1, 6, 1, 150),
        (2024, 1, 7, 1, 150),
    ]


def test_dashboard_ranking_counts_only_days_ranked_first(star):
    ranking = leaders.cities_by_sales(star)
    assert collect_rows(ranking.leaders(MONTHLY_TIMEFRAME).ordered())[0] == (
        2024,
        1,
        "TP.HCM",
        2,
        300,
    )
    assert collect_rows(ranking.leaders_by_days_won(MONTHLY_TIMEFRAME).ordered())[
        0
    ] == (2024, 1, "Ha Noi", 4, 200)


def test_drill_path_filters_before_ranking_and_lowest_code_breaks_ties(star):
    page = answer_question(star, 12, path=(2024, 1)).to_dict()
    assert [tuple(row.values()) for row in page["rows"]] == [
        (2024, "PR1", "Bag", 3, 250)
    ]


@pytest.mark.parametrize(
    ("question", "columns", "rows"),
    [
        (
            10,
            ["2024-01", "2024-03", "2024-04"],
            [("Ha Noi", 200, 0, 80), ("TP.HCM", 300, 0, 0)],
        ),
        (12, ["2024-01", "2024-03", "2024-04"], [("PR1", 3, 1, 1), ("PR2", 3, 0, 5)]),
        (13, ["PR1", "PR2"], [("Ha Noi", 10, 0), ("TP.HCM", 0, 10)]),
        (14, ["PR1", "PR2"], [("ST1", 10, 0), ("ST2", 0, 0), ("ST3", 0, 10)]),
    ],
)
def test_question_reports_support_pivot(star, question, columns, rows):
    pivot_df = build_question_report(
        star, question, operation="pivot", products=["PR1", "PR2"]
    ).ordered()
    assert (pivot_df.columns, collect_rows(pivot_df)) == (["row", *columns], rows)


def test_inventory_pivot_handles_large_catalog(spark, tmp_path):
    product_codes = [f"P{i:05d}" for i in range(10_050)]
    products = [(code, "Thing", None, None, 1, DEFAULT_DATE) for code in product_codes]
    stock_counts = [
        ("ST1", product_codes[0], 0, DEFAULT_DATE),
        *[("ST3", code, 2, DEFAULT_DATE) for code in product_codes],
    ]
    data_dir = write_extracts(
        tmp_path, {**SMALL_TABLES, "products": products, "stock_counts": stock_counts}
    )

    page = answer_question(
        VirtualStarSchema.from_folder(spark, data_dir),
        14,
        operation="pivot",
        page=9,
        page_size=1,
    )

    assert (
        page.number,
        page.total_rows,
        page.total_pages,
        page.to_dict()["total_columns"],
    ) == (2, 2, 2, len(product_codes))
    assert collect_rows(page.to_frame()) == [
        ("ST3", code, 2, 2, 2, len(product_codes), 2) for code in product_codes
    ]
    assert collect_rows(
        jobs.pivot_store_product(spark, data_dir, [product_codes[-1], "none"])
    ) == [("ST1", 0, 0), ("ST3", 2, 0)]


@pytest.mark.parametrize("question", [3, 5])
def test_fan_out_report_pages_match_slices_of_full_result(
    spark, generated_dir, question
):
    report = build_question_report(
        VirtualStarSchema.from_folder(spark, generated_dir), question
    ).materialized()
    all_rows = collect_rows(report.ordered())
    for page_number in (2, 300, 10**6):
        page = report.page(page_number, 97)
        assert page.total_rows == len(all_rows)
        assert (
            collect_rows(page.content.ordered())
            == all_rows[(page.number - 1) * 97 : page.number * 97]
        )


def test_explorers_filter_and_pivot(star):
    sales_report = explorers.explore_sales(
        star, "day", city="hcm", product="b_g", customer="BINH"
    )
    assert collect_rows(sales_report.ordered()) == [
        (2024, 1, 7, "TP.HCM", "Bag", "Binh", 1, 150)
    ]
    inventory_report = explorers.explore_inventory(star, city="tp", product="case")
    assert collect_rows(inventory_report.ordered()) == [("TP.HCM", "ST3", "Case", 10)]
    assert collect_rows(explorers.pivot_sales(star).wide().ordered()) == [
        ("Bag", 180, 150),
        ("Case", 100, 150),
    ]
    assert collect_rows(
        explorers.pivot_sales(star, customer="an").wide().ordered()
    ) == [("Bag", 180), ("Case", 100)]


@pytest.mark.parametrize(
    "call",
    [
        lambda star: answer_question(star, 15),
        lambda star: answer_question(star, 1, operation="spin"),
        lambda star: answer_question(star, 1, level="quarter"),
        lambda star: answer_question(star, 10, operation="pivot", level="quarter"),
        lambda star: answer_question(star, 10, path=(2024, 13)),
        lambda star: answer_question(star, 1, page=0),
        lambda star: answer_question(star, 1, page_size=201),
        lambda star: answer_question(star, 4, Filters(min_inventory=-1)),
        lambda star: answer_question(star, 9, Filters(customer_type="thuong")),
        lambda star: explorers.explore_sales(star, "week"),
        lambda star: explorers.explore_sales(star).page(1, 101),
        lambda star: explorers.explore_inventory(star).page(1, 101),
    ],
)
def test_invalid_requests_raise_value_error(small_warehouse, call):
    with pytest.raises(ValueError):
        call(small_warehouse.star())
