from __future__ import annotations

import datetime
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows
from tillhouse.functions import dates, search
from tillhouse.functions.money import percent
from tillhouse.functions.parsing import parse_date, parse_number

# Synthetic city names.
CITIES = ["Port Đèo", "PERT", "p\nrt", "100%", "a\\b", "x' OR '1'='1", "PİRT", "ΟΣΑ"]


def test_percent_is_exact(spark):
    rng = random.Random(0)
    cent_pairs = [
        (1, 20_000),
        (-1, 20_000),
        (1, -20_000),
        (49_999_999, 10**12),
        (10**29, 1),
        (10**29 + 1, 3 * 10**29),
    ]
    cent_pairs += [
        (rng.randint(-(10**12), 10**12), rng.randint(1, 10**9)) for _ in range(300)
    ]
    pairs_df = spark.createDataFrame(
        [
            (Decimal(f"{numerator}e-2"), Decimal(f"{denominator}e-2"))
            for numerator, denominator in cent_pairs
        ],
        "a decimal(38,2), b decimal(38,2)",
    )

    def expected_percent(numerator, denominator):
        magnitude = math.floor(
            abs(Fraction(numerator * 10_000, denominator)) + Fraction(1, 2)
        )
        return (
            Decimal(f"{magnitude if numerator * denominator >= 0 else -magnitude}e-2"),
        )

    assert collect_rows(pairs_df.select(percent(F.col("a"), F.col("b")))) == [
        expected_percent(*pair) for pair in cent_pairs
    ]


def test_percent_is_null_for_zero_or_null_denominator(spark):
    null_int = F.lit(None).cast("int")
    assert collect_rows(
        spark.range(1).select(percent(F.lit(1), F.lit(0)), percent(F.lit(1), null_int))
    ) == [(None, None)]


@pytest.mark.parametrize(
    ("kind", "text", "found"),
    [
        (search.equals, "PERT", ["PERT"]),
        (search.equals, "pert", []),
        (search.equals, "x' OR '1'='1", ["x' OR '1'='1"]),
        (search.contains_pattern, "P_rt", ["Port Đèo", "PERT", "p\nrt", "PİRT"]),
        (search.contains_pattern, "ΟΣ", ["ΟΣΑ"]),
        (search.contains_pattern, "p.rt", []),
        (search.contains_pattern, "port%ĐÈO", ["Port Đèo"]),
        (search.contains_pattern, "\\", ["a\\b"]),
        (search.contains_regex, "^pe|đÈo$", ["Port Đèo", "PERT"]),
        (search.contains_regex, "deo", []),
        (search.contains_text, "%", ["100%"]),
        (search.contains_text, "ĐÈO", ["Port Đèo"]),
    ],
)
def test_search_predicates(spark, kind, text, found):
    cities_df = spark.range(1).select(F.explode(F.lit(CITIES)).alias("city"))
    assert [row.city for row in cities_df.filter(kind("city", text)).collect()] == found
    assert cities_df.filter(kind("city", "")).count() == len(CITIES)


def test_parsers_accept_only_well_formed_values(spark):
    # Synthetic inputs, including malformed values that should parse to null.
    number_cases = {
        " 3 ": 3,
        "-.5": -0.5,
        "1E3": 1000,
        "3\n": None,
        "3d": None,
        "1e999": None,
        "NaN": None,
        "３": None,
    }
    number_cases["1" * 100_000 + "x"] = None
    date_cases = {
        "2024-02-29": datetime.date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
        "2024-02-29\n": None,
    }
    parsed_columns = [
        *[parse_number(F.lit(text)) for text in number_cases],
        *[parse_date(F.lit(text)) for text in date_cases],
    ]
    assert list(spark.range(1).select(*parsed_columns).first()) == [
        *number_cases.values(),
        *date_cases.values(),
    ]


def test_calendar_columns(spark):
    date_df = spark.range(1).select(
        dates.timestamp_ntz_literal(datetime.datetime(2024, 1, 6, 23, 59))
        .cast("date")
        .alias("moment")
    )
    date_parts_df = date_df.withColumns(dates.date_parts("moment"))
    previous_month = dates.month_number_parts(
        dates.month_number(F.col("year"), F.col("month")) - 1
    )
    result_df = date_parts_df.select(
        "date_key",
        "day",
        dates.is_weekend("moment"),
        dates.month_label(*previous_month.values()),
    )
    assert collect_rows(result_df) == [(20240106, 6, True, "2023-12")]
