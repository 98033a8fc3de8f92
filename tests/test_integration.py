from __future__ import annotations

import datetime

from tests.chains import DEFAULT_DATE, SMALL_TABLES
from tests.support import (
    collect_row_counts,
    collect_rows,
    stopping_while_writing,
    write_extracts,
)
from tillhouse.model.operational import (
    ORDER_HEADERS,
    ORDER_LINES,
    SOURCE_TABLES,
    STOCK_COUNTS,
    STORES,
)
from tillhouse.plans.integration import IntegrationLayer
from tillhouse.sources.extracts import Extracts

LOAD_TIME = datetime.datetime(2025, 2, 1, 3, 4, 5)


def create_small_extracts(spark, folder, **extra_rows):
    tables = {
        name: [*rows, *extra_rows.get(name, [])] for name, rows in SMALL_TABLES.items()
    }
    return Extracts(spark, write_extracts(folder, tables))


def snapshot_layer(layer):
    return {name: collect_row_counts(df) for name, df in layer.tables().items()}


def test_rejections_cascade_before_missing_cities_are_backfilled(spark, tmp_path):
    sources = create_small_extracts(
        spark,
        tmp_path,
        stores=[("ST9", "XX", None, DEFAULT_DATE)],
        stock_counts=[("ST9", "PR1", 1, DEFAULT_DATE)],
        order_headers=[("OR9", "2024-01-01", "NOBODY")],
        order_lines=[("OR9", "PR1", 1, 1, DEFAULT_DATE)] * 3
        + [("OR1", "pr1", 1, 1, DEFAULT_DATE)],
    )
    layer = IntegrationLayer(spark, str(tmp_path))
    layer.rebuild(sources, LOAD_TIME)

    def get_quarantined_rows(spec):
        return sorted(
            collect_rows(layer.quarantine(spec), spec.key[0], "reject_reason")
        )

    assert get_quarantined_rows(STORES) == [("ST9", "unknown city_code")]
    assert get_quarantined_rows(STOCK_COUNTS) == [("ST9", "unknown store_code")]
    assert get_quarantined_rows(ORDER_HEADERS) == [("OR9", "unknown customer_code")]
    assert get_quarantined_rows(ORDER_LINES) == [
        ("OR1", "unknown product_code"),
        ("OR9", "unknown order_code"),
    ]
    assert ("XX", "XX", "chua_cap_nhat", None, LOAD_TIME) in collect_rows(
        layer.tables()["offices"]
    )


def test_interrupted_rebuild_leaves_previous_layer_intact(spark, loaded, small_later):
    layer = IntegrationLayer(spark, loaded.folder)
    initial_snapshot = snapshot_layer(layer)
    with stopping_while_writing("order_lines"):
        layer.rebuild(small_later)
    assert snapshot_layer(layer) == initial_snapshot

    layer.rebuild(small_later)
    for name, df in layer.tables().items():
        assert name == "offices" or collect_row_counts(df) == collect_row_counts(
            small_later[name]
        )


def test_strict_rebuild_publishes_valid_sources(spark, tmp_path, small):
    layer = IntegrationLayer(spark, str(tmp_path))
    assert collect_rows(layer.rebuild_if_valid(small), "published") == [(True,)] * len(
        SOURCE_TABLES
    )
    assert layer.tables()["offices"].count() == 4


def test_strict_rebuild_counts_violations_by_type_and_keeps_previous_layer(
    spark, tmp_path, loaded
):
    # Synthetic rows that each violate one constraint.
    sources = create_small_extracts(
        spark,
        tmp_path,
        customers=[
            ("C" * 21, "Long Code", "HN", "2024-01-01"),
            ("CU8", None, "HN", "2024-01-01"),
        ],
        order_headers=[("OR9", "2024-01-01", "NOBODY")],
        order_lines=[
            ("OR1", "PR1", 3, 50, DEFAULT_DATE),
            ("OR9", "PR1", 0, 1, DEFAULT_DATE),
            ("OR9", "PR2", 1, -1, DEFAULT_DATE),
        ],
        stock_counts=[
            ("ST1", "PR2", -1, DEFAULT_DATE),
            ("NOWHERE", "NOTHING", 1, DEFAULT_DATE),
        ],
    )
    layer = IntegrationLayer(spark, loaded.folder)
    initial_snapshot = snapshot_layer(layer)

    violation_counts = [
        row for row in collect_rows(layer.rebuild_if_valid(sources)) if any(row[2:])
    ]

    assert sorted(violation_counts) == [
        ("customers", 6, 0, 0, 2, False),
        ("order_headers", 7, 0, 1, 0, False),
        ("order_lines", 10, 1, 0, 2, False),
        ("stock_counts", 5, 0, 1, 1, False),
    ]
    assert snapshot_layer(layer) == initial_snapshot
