"""Streaming loads must produce the same tables regardless of arrival order, batch boundaries and restarts."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pytest

from tests.chains import SMALL_TABLES, generate_edge_case_tables
from tests.support import (
    append_extract_file,
    arrow_to_tuples,
    collect_row_counts,
    collect_rows,
    run_duckdb_query,
    write_extracts,
)
from tillhouse.model.dimensional import AGG_INVENTORY_CITY_PRODUCT, AGG_SALES_CITY_DAY
from tillhouse.plain_sql import load_plain_sql
from tillhouse.plans.build import build_warehouse
from tillhouse.plans.cubes import verify_cubes
from tillhouse.reports.questions import build_question_report
from tillhouse.reports.trends import sales_trend
from tillhouse.sources.extracts import Extracts
from tillhouse.star.listings import build_customer_listing, build_sales_listing
from tillhouse.streaming import jobs
from tillhouse.streaming.feeds import StreamingLoader
from tillhouse.streaming.tables import DAILY_TOP_PRODUCT


def split_into_batches(table_name, num_batches):
    """Return the edge-case dataset with `table_name` emptied, and that table's rows split into random batches."""
    tables = generate_edge_case_tables()
    rows = random.Random(0).sample(tables[table_name], len(tables[table_name]))
    return {**tables, table_name: []}, [
        rows[start::num_batches] for start in range(num_batches)
    ]


def test_customer_upserts_are_order_independent_and_preserve_surrogate_keys(
    spark, tmp_path
):
    tables, batches = split_into_batches("customer_changes", 3)
    data_dir = write_extracts(tmp_path / "extracts", tables)
    keys = {}
    for batch in batches:
        append_extract_file(data_dir, "customer_changes", batch)
        customers_df = jobs.stream_upsert_dim_customer(
            spark, data_dir, str(tmp_path / "warehouse")
        )
        previous_keys = keys
        keys = dict(collect_rows(customers_df, "customer_key", "customer_code"))
        assert previous_keys.items() <= keys.items()

    expected = run_duckdb_query(
        data_dir, load_plain_sql(jobs.stream_upsert_dim_customer)
    ).drop_columns("customer_key")
    assert collect_row_counts(customers_df.drop("customer_key")) == Counter(
        arrow_to_tuples(expected)
    )
    assert len(keys) == expected.num_rows


def test_order_intake_is_routed_exactly_once_across_restarts(
    spark, tmp_path, warehouse
):
    tables, batches = split_into_batches("order_intake", 2)
    data_dir = write_extracts(tmp_path / "extracts", tables)
    for batch in [*batches, []]:
        append_extract_file(data_dir, "order_intake", batch)
        validation_df = jobs.stream_validate_order_intake(
            spark, data_dir, warehouse.folder
        )

    assert collect_row_counts(validation_df) == Counter(
        arrow_to_tuples(
            run_duckdb_query(
                data_dir, load_plain_sql(jobs.stream_validate_order_intake)
            )
        )
    )
    sources = Extracts(spark, data_dir)
    quarantined_df = StreamingLoader(warehouse, sources).routed_intake()[1]
    assert quarantined_df.filter("reject_reason IS NULL").isEmpty()
    assert collect_row_counts(
        quarantined_df.drop("reject_reason")
    ) <= collect_row_counts(sources["order_intake"])


def test_late_arriving_earlier_stock_count_updates_row_and_preserves_id(
    spark, tmp_path, loaded
):
    data_dir = write_extracts(
        tmp_path / "extracts", {**SMALL_TABLES, "stock_counts": []}
    )
    sources = Extracts(spark, data_dir)
    append_extract_file(
        data_dir, "stock_counts", [("ST1", "PR1", 4, "2024-01-31 08:00")]
    )
    append_extract_file(
        data_dir,
        "stock_counts",
        [("ST1", "PR1", 5, "2024-01-31 08:30"), ("ST1", "PR2", 6, "2024-01-31")],
    )
    columns = ("fact_inventory_id", "store_key", "product_key", "on_hand")
    rows_before = sorted(collect_rows(loaded.fact_inventory.read(), *columns))

    StreamingLoader(loaded, sources).stock(
        sources.stream("stock_counts", files_per_batch=1)
    ).awaitTermination()

    *existing_rows, inserted_row = sorted(
        collect_rows(loaded.fact_inventory.read(), *columns)
    )
    assert existing_rows == [
        (*row[:3], 4) if row[1:3] == (1, 1) else row for row in rows_before
    ]
    assert inserted_row[0] > existing_rows[-1][0]
    assert inserted_row[1:] == (1, 2, 6)
    verify_cubes(loaded)


def test_sales_stream_updates_fact_table_and_daily_aggregates(spark, tmp_path, loaded):
    data_dir = write_extracts(tmp_path / "extracts", SMALL_TABLES)
    sources = Extracts(spark, data_dir)
    loader = StreamingLoader(loaded, sources, interval="1 second")
    query = loader.sales(
        sources.stream("order_lines"), AGG_SALES_CITY_DAY, DAILY_TOP_PRODUCT
    )
    try:
        query.processAllAvailable()
        append_extract_file(
            data_dir, "order_lines", [("OR2", "PR2", 9, 1, "2024-12-31")] * 2
        )
        query.processAllAvailable()
    finally:
        query.stop()

    assert loaded.fact_sales.read().count() == 8
    assert collect_rows(sales_trend(loaded.star()).ordered(), "total_sales") == [(589,)]
    assert (datetime.date(2024, 1, 7), "PR2", "Case", 9, 9) in collect_rows(
        loaded.table(DAILY_TOP_PRODUCT).read()
    )


NEW_ORDERS = [("OR7", "2024-05-02", "CU1"), ("OR8", "2024-06-02", "CU9")]
NEW_LINES = [("OR7", "PR2", 3, 1, "2024-05-02"), ("OR8", "PR1", 4, 1, "2024-06-02")]
NEW_CUSTOMER = ("CU9", "Em", "HCM", "2024-06-02")


def collect_new_sales(warehouse):
    return sorted(
        collect_rows(
            build_sales_listing(warehouse).filter("order_code > 'OR6'"),
            "order_code",
            "store_code",
        )
    )


def test_sales_stream_picks_up_new_orders_and_retains_pending_lines_across_restart(
    spark, tmp_path, loaded
):
    data_dir = write_extracts(
        tmp_path / "extracts", {**SMALL_TABLES, "order_lines": []}
    )
    sources = Extracts(spark, data_dir)
    query = StreamingLoader(loaded, sources, interval="1 second").sales(
        sources.stream("order_lines")
    )
    try:
        query.processAllAvailable()
        append_extract_file(data_dir, "order_headers", NEW_ORDERS[:1])
        append_extract_file(data_dir, "order_lines", NEW_LINES)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_new_sales(loaded) == [("OR7", "ST1")]

    append_extract_file(data_dir, "order_headers", NEW_ORDERS[1:])
    append_extract_file(data_dir, "customers", [NEW_CUSTOMER])
    jobs.stream_load_fact_sales(spark, data_dir, loaded.folder)

    assert collect_new_sales(loaded) == [("OR7", "ST1"), ("OR8", "ST3")]
    best_sellers_df = build_question_report(
        loaded.star(), 12, operation="slice_dice", level="month"
    ).ordered()
    assert collect_rows(best_sellers_df, "month", "product_code", "total_quantity")[
        -2:
    ] == [(5, "PR2", 3), (6, "PR1", 4)]


def test_pending_lines_load_when_parent_records_arrive(spark, tmp_path, loaded):
    data_dir = write_extracts(
        tmp_path / "extracts", {**SMALL_TABLES, "order_lines": NEW_LINES * 2}
    )
    loader = StreamingLoader(loaded, Extracts(spark, data_dir), interval="1 second")
    query = loader.follow("order_lines", "order_headers", "customer_changes")

    def process_and_get_statuses():
        query.processAllAvailable()
        return [
            row.status
            for row in loader.line_states()
            .filter("order_code > 'OR6'")
            .orderBy("order_code")
            .collect()
        ]

    try:
        assert process_and_get_statuses() == ["no_order", "no_order"]
        append_extract_file(data_dir, "order_headers", NEW_ORDERS)
        assert process_and_get_statuses() == ["loaded", "no_customer"]
        append_extract_file(
            data_dir, "customer_changes", [(1, *NEW_CUSTOMER, "2025-01-01")]
        )
        assert process_and_get_statuses() == ["loaded", "loaded"]
    finally:
        query.stop()
    assert collect_new_sales(loaded) == [("OR7", "ST1"), ("OR8", "ST3")]


def test_stock_count_is_deferred_until_product_arrives(spark, tmp_path, loaded):
    data_dir = write_extracts(
        tmp_path / "extracts",
        {**SMALL_TABLES, "stock_counts": [("ST1", "PR3", 8, "2024-02-01")]},
    )
    assert jobs.stream_load_fact_inventory(spark, data_dir, loaded.folder).count() == 3
    append_extract_file(
        data_dir, "products", [("PR3", "Cap", None, None, 5, "2024-02-02")]
    )
    assert (20240201, "ST1", "PR3", 8) in collect_rows(
        jobs.stream_load_fact_inventory(spark, data_dir, loaded.folder)
    )
    verify_cubes(loaded)


def test_streamed_customer_change_is_not_overwritten_by_later_jobs_or_builds(
    spark, tmp_path, loaded
):
    change = (9, "CU1", "Moved", "HCM", "2024-01-06", "2025-01-01")
    data_dir = write_extracts(
        tmp_path / "extracts", {**SMALL_TABLES, "customer_changes": [change]}
    )
    jobs.stream_upsert_dim_customer(spark, data_dir, loaded.folder)
    append_extract_file(data_dir, "order_headers", NEW_ORDERS[:1])
    append_extract_file(data_dir, "order_lines", NEW_LINES[:1])

    jobs.stream_load_fact_sales(spark, data_dir, loaded.folder)
    build_warehouse(loaded, Extracts(spark, data_dir))

    customer_df = build_customer_listing(loaded).filter("customer_code = 'CU1'")
    assert collect_rows(
        customer_df, "customer_name", "city_code", "last_change_id"
    ) == [("Moved", "HCM", 9)]
    assert collect_new_sales(loaded) == [("OR7", "ST3")]


def test_streaming_loader_rejects_unsupported_tables(warehouse, small):
    with pytest.raises(ValueError, match="agg_inventory_city_product"):
        StreamingLoader(warehouse, small).sales(
            small.stream("order_lines"), AGG_INVENTORY_CITY_PRODUCT
        )
    with pytest.raises(ValueError, match="offices"):
        StreamingLoader(warehouse, small).follow("offices")
