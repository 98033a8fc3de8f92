from __future__ import annotations

import datetime
from collections import Counter

import pytest

from tests.chains import DEFAULT_DATE, SMALL_TABLES
from tests.support import (
    append_extract_file,
    arrow_to_tuples,
    collect_row_counts,
    collect_rows,
    run_duckdb_query,
    stopping_while_writing,
    write_extracts,
)
from tillhouse.errors import CubeMismatchError, InvalidSourcesError, MissingTableError
from tillhouse.model.dimensional import (
    AGG_INVENTORY_STORE_PRODUCT,
    AGG_SALES_CITY_MONTH,
    CUBES,
    FACTS,
    SALES_CUBES,
    STAR_TABLES,
    WAREHOUSE_TABLES,
)
from tillhouse.plain_sql import load_plain_sql
from tillhouse.plans import jobs, loads
from tillhouse.plans.build import build_warehouse
from tillhouse.plans.cubes import (
    rebuild_cubes,
    refresh_cubes,
    update_cubes,
    verify_cubes,
)
from tillhouse.plans.integration import IntegrationLayer
from tillhouse.plans.metadata import METADATA_COLUMNS, METADATA_TABLES
from tillhouse.plans.summaries import compute_table_totals
from tillhouse.reports.trends import sales_trend
from tillhouse.sources.extracts import Extracts
from tillhouse.star.listings import build_sales_listing
from tillhouse.streaming.feeds import update_warehouse
from tillhouse.streaming.jobs import stream_load_fact_inventory, stream_load_fact_sales


def snapshot_tables(warehouse, specs=WAREHOUSE_TABLES):
    return {
        spec.name: collect_row_counts(warehouse.table(spec).read()) for spec in specs
    }


def test_initial_build_produces_expected_totals(small_warehouse):
    assert sorted(
        collect_rows(compute_table_totals(small_warehouse, WAREHOUSE_TABLES))
    ) == [
        ("agg_inventory_city_product", 2, 20, None),
        ("agg_inventory_store_product", 3, 20, None),
        ("agg_sales_city_day", 5, 8, 580),
        ("agg_sales_city_month", 4, 8, 580),
        ("agg_sales_product_month", 5, 13, 630),
        ("dim_city", 4, None, None),
        ("dim_customer", 4, None, None),
        ("dim_date", 5, None, None),
        ("dim_product", 2, None, None),
        ("dim_store", 3, None, None),
        ("fact_inventory", 3, 20, None),
        ("fact_sales", 7, 13, 630),
    ]


def test_data_dictionary_flags_key_columns(small_warehouse):
    assert collect_row_counts(
        small_warehouse.table(METADATA_TABLES).read(), "table_type"
    ) == {("dim",): 5, ("fact",): 2}
    columns_df = small_warehouse.table(METADATA_COLUMNS).read()
    assert columns_df.filter("is_primary_key").count() == 7
    selected_columns = (
        "column_name",
        "is_primary_key",
        "is_natural_key",
        "is_foreign_key",
    )
    assert collect_rows(
        columns_df.filter("table_name = 'dim_store'").orderBy("position"),
        *selected_columns,
    ) == [
        ("store_key", True, False, False),
        ("store_code", False, True, False),
        ("phone", False, False, False),
        ("city_key", False, False, True),
    ]


def test_build_is_idempotent(loaded, small):
    before = snapshot_tables(loaded)
    build_warehouse(loaded, small)
    assert snapshot_tables(loaded) == before


def test_incremental_load_upserts_dimensions_without_overwriting_facts(
    loaded, small_later
):
    sales_before = collect_row_counts(loaded.fact_sales.read())

    loads.load_warehouse(loaded, small_later)

    assert collect_row_counts(loaded.fact_sales.read()) == sales_before
    assert ("OR6", None) in collect_rows(
        build_sales_listing(loaded), "order_code", "store_code"
    )
    assert (2, "CU2", "ca_hai") in collect_rows(
        loaded.dim_customer.read(), "customer_key", "customer_code", "customer_type"
    )
    stores = collect_rows(loaded.dim_store.read(), "store_key", "store_code")
    assert sorted(stores) == [(1, "ST1"), (2, "ST2"), (3, "ST3"), (4, "ST0")]


def test_dimension_rows_are_retained_after_source_deletes(spark, loaded, empty_dir):
    before = snapshot_tables(loaded, STAR_TABLES)
    loads.load_warehouse(loaded, Extracts(spark, empty_dir))
    assert snapshot_tables(loaded, STAR_TABLES) == before


def test_cube_refresh_keeps_stale_cells_and_rebuild_removes_them(loaded, small_later):
    loads.load_warehouse(loaded, small_later)
    facts_before = snapshot_tables(loaded, FACTS)

    refresh_cubes(loaded)
    refreshed_cubes = snapshot_tables(loaded, CUBES)
    assert (1, 1, 17) in refreshed_cubes[AGG_INVENTORY_STORE_PRODUCT.name]
    assert collect_rows(sales_trend(loaded.star()).ordered(), "total_sales") == [(880,)]
    refresh_cubes(loaded)
    assert snapshot_tables(loaded, CUBES) == refreshed_cubes

    rebuild_cubes(loaded)
    assert collect_rows(
        compute_table_totals(loaded, [AGG_SALES_CITY_MONTH]), "total_sales"
    ) == [(580,)]
    assert snapshot_tables(loaded, FACTS) == facts_before


def test_cube_update_rewrites_only_month_partitions_with_new_facts(
    spark, loaded, tmp_path
):
    def list_cube_files():
        return {
            file
            for cube in SALES_CUBES
            for file in loaded.table(cube).read().inputFiles()
        }

    files_before = list_cube_files()
    late_lines = [("OR2", "PR2", 1, 1, DEFAULT_DATE)]
    loads.load_sales(
        loaded,
        Extracts(
            spark,
            write_extracts(
                tmp_path / "late", {**SMALL_TABLES, "order_lines": late_lines}
            ),
        ),
    )
    with pytest.raises(CubeMismatchError, match="agg_sales_city_day"):
        verify_cubes(loaded)

    with stopping_while_writing("agg_sales_city_month"):
        update_cubes(loaded)
    update_cubes(loaded)

    verify_cubes(loaded)
    assert collect_rows(compute_table_totals(loaded, SALES_CUBES), "total_sales") == [
        (581,),
        (581,),
        (631,),
    ]
    assert files_before & list_cube_files() == {
        file for file in files_before if "month=1/" not in file
    }


def test_cube_update_rebuilds_after_store_changes_city(loaded, small_later):
    build_warehouse(loaded, small_later)
    verify_cubes(loaded)


def test_incremental_load_accepts_late_rows_without_duplicating_redated_orders(
    spark, loaded, tmp_path
):
    headers = [("OR1", "2024-06-01", "CU1"), *SMALL_TABLES["order_headers"][1:]]
    extract_dir = write_extracts(
        tmp_path / "new", {**SMALL_TABLES, "order_headers": headers}
    )
    append_extract_file(
        extract_dir,
        "order_lines",
        [("OR2", "PR2", 1, 1, DEFAULT_DATE), ("OR5", "PR2", 1, 2, DEFAULT_DATE)],
    )
    append_extract_file(
        extract_dir,
        "stock_counts",
        [("ST1", "PR1", 100, "2021-03-31"), ("ST1", "PR1", 3, "2024-04-01")],
    )
    integration_layer = IntegrationLayer(spark, loaded.folder)
    integration_dir_before = integration_layer.current_folder()

    update_warehouse(loaded, Extracts(spark, extract_dir))

    totals_df = compute_table_totals(
        loaded, [*FACTS, AGG_SALES_CITY_MONTH, AGG_INVENTORY_STORE_PRODUCT]
    )
    assert collect_rows(totals_df, "units", "total_sales") == [
        (15, 633),
        (123, None),
        (10, 583),
        (123, None),
    ]
    assert integration_layer.current_folder() == integration_dir_before


def test_single_customer_update_rewrites_one_bucket(spark, loaded, tmp_path):
    files_before = set(loaded.dim_customer.read().inputFiles())
    updated_tables = {**SMALL_TABLES, "customers": [("CU1", "Anh", "HN", "2024-01-06")]}
    loads.load_customers(
        loaded, Extracts(spark, write_extracts(tmp_path / "new", updated_tables))
    )
    files_after = set(loaded.dim_customer.read().inputFiles())
    assert (
        len(files_before - files_after)
        == len(files_after - files_before)
        == 1
        < len(files_after)
    )


def test_conflicting_order_line_versions_are_deduplicated(spark, loaded, tmp_path):
    conflicting_lines = [
        ("OR2", "PR2", 1, 1, DEFAULT_DATE),
        ("OR2", "PR2", 2, 3, DEFAULT_DATE),
    ]
    sources = Extracts(
        spark,
        write_extracts(
            tmp_path / "new", {**SMALL_TABLES, "order_lines": conflicting_lines}
        ),
    )
    loads.load_sales(loaded, sources, integrated=True)
    inserted_df = loaded.fact_sales.read().filter(
        "order_code = 'OR2' AND product_key = 2"
    )
    assert collect_rows(inserted_df, "quantity", "unit_price", "amount") in (
        [(1, 1, 1)],
        [(2, 3, 6)],
    )


def test_build_recovers_from_interruption_in_every_stage(
    warehouse, small, small_warehouse
):
    for table in (
        "order_headers",
        "dim_customer",
        "fact_sales",
        "agg_sales_city_month",
    ):
        with stopping_while_writing(table):
            build_warehouse(warehouse, small)
    build_warehouse(warehouse, small)
    assert snapshot_tables(warehouse) == snapshot_tables(small_warehouse)


def test_build_runs_only_selected_stages(warehouse):
    build_warehouse(warehouse, stages=["create_warehouse"], require_integration=False)
    assert [
        spec for spec in WAREHOUSE_TABLES if warehouse.table(spec).exists()
    ] == list(STAR_TABLES)


def test_build_rejects_unknown_stages_invalid_sources_and_missing_integration_layer(
    spark, warehouse, awkward_dir
):
    with pytest.raises(ValueError, match="unknown stages"):
        build_warehouse(warehouse, stages=["polish"])
    with pytest.raises(InvalidSourcesError, match="order_lines has .* link violations"):
        build_warehouse(warehouse, Extracts(spark, awkward_dir), strict=True)
    for stage in ("create_warehouse", "load_warehouse"):
        with pytest.raises(MissingTableError, match="integration layer"):
            build_warehouse(warehouse, stages=[stage])
    assert warehouse.built_tables() == []


def test_fill_calendar_is_idempotent(loaded):
    for _ in range(2):
        loads.fill_calendar(
            loaded, datetime.date(2024, 1, 1), datetime.date(2024, 1, 31)
        )
    date_keys = sorted(
        key for (key,) in collect_rows(loaded.dim_date.read(), "date_key")
    )
    assert date_keys == [*range(20240101, 20240132), 20240301, 20240401]


@pytest.mark.parametrize(
    ("job", "same_rows_as"),
    [
        (jobs.load_fact_sales, stream_load_fact_sales),
        (jobs.load_fact_inventory, stream_load_fact_inventory),
    ],
)
def test_fact_load_assigns_unique_ids_and_is_idempotent(
    cluster_like, awkward_dir, tmp_path, job, same_rows_as
):
    initial_rows = collect_rows(job(cluster_like, awkward_dir, str(tmp_path)))

    assert Counter(row[:-1] for row in initial_rows) == Counter(
        arrow_to_tuples(run_duckdb_query(awkward_dir, load_plain_sql(same_rows_as)))
    )
    assert len({row[-1] for row in initial_rows if row[-1] > 0}) == len(initial_rows)
    assert collect_row_counts(job(cluster_like, awkward_dir, str(tmp_path))) == Counter(
        initial_rows
    )
