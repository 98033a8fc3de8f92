"""Cube maintenance: keep the stored aggregates in sync with the fact tables."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from tillhouse.errors import CubeMismatchError
from tillhouse.model.dimensional import CUBES, DIM_STORE
from tillhouse.model.spec import TableSpec
from tillhouse.operators.frames import sum_by
from tillhouse.runtime import materialize, map_concurrently
from tillhouse.sources.table import StoredTable
from tillhouse.star.cubes import CUBE_SOURCES, aggregate_cube, get_base_fact
from tillhouse.star.tables import MAX_ID_KEY
from tillhouse.star.warehouse import Warehouse

CubeFrames = dict[TableSpec, DataFrame]


def rebuild_cubes(
    warehouse: Warehouse, cubes: Collection[TableSpec] = CUBES
) -> CubeFrames:
    """Recompute the cubes from all stored facts and overwrite them, removing any stale cells."""

    def overwrite_cube(table: StoredTable, cube_df: DataFrame) -> None:
        table.replace(cube_df, get_fact_watermark(warehouse, get_base_fact(table.spec)))

    return _write_cubes(warehouse, cubes, overwrite_cube)


def refresh_cubes(warehouse: Warehouse) -> CubeFrames:
    """Upsert all five cubes from all stored facts and return the computed cells.

    Cells are never deleted. After a store relocates, its previous city can keep stale cells with no
    underlying facts, which causes double counting; `rebuild_cubes` and `update_cubes` remove them.
    """
    return _write_cubes(warehouse, CUBES, StoredTable.upsert)


def update_cubes(warehouse: Warehouse, cubes: Collection[TableSpec] = CUBES) -> None:
    """Incrementally merge new facts, including late-arriving ones, so that the cubes match a full rebuild.

    Only new facts are aggregated, and sales cubes rewrite only the affected months. The watermark is committed
    with the data, so a failure between the fact load and this update neither drops nor double-counts facts.
    A cube is fully rebuilt if it is new, or if a store or an existing fact has changed since its last write.
    """
    new_facts = {
        cube: get_facts_since_watermark(warehouse, cube, get_base_fact(cube))
        for cube in cubes
    }
    dim_store_df = warehouse.dim_store.read()

    def merge_new_facts(cube: TableSpec) -> None:
        table = warehouse.table(cube)
        watermark = get_fact_watermark(warehouse, get_base_fact(cube))
        if table.folder.marker().notes != watermark:
            table.add_up(aggregate_cube(cube, new_facts[cube], dim_store_df), watermark)

    map_concurrently(
        warehouse.spark,
        merge_new_facts,
        [cube for cube in cubes if new_facts[cube] is not None],
    )
    rebuild_cubes(warehouse, [cube for cube in cubes if new_facts[cube] is None])


def verify_cubes(warehouse: Warehouse, cubes: Collection[TableSpec] = CUBES) -> None:
    """Raise `CubeMismatchError` if any stored cube differs from a full rebuild."""
    star = warehouse.star()

    def has_mismatch(cube: TableSpec) -> bool:
        expected_df = aggregate_cube(
            cube, star.table(get_base_fact(cube)), star.table(DIM_STORE)
        ).selectExpr("*", "1 AS side")
        combined_df = expected_df.unionByName(
            star.table(cube).selectExpr("*", "-1 AS side")
        )
        return (
            not sum_by(combined_df, cube.columns, ["side"])
            .filter("side != 0")
            .isEmpty()
        )

    if mismatched := [
        cube.name
        for cube, differs in zip(
            cubes, map_concurrently(warehouse.spark, has_mismatch, cubes)
        )
        if differs
    ]:
        raise CubeMismatchError(f"the cubes {mismatched} differ from a rebuild")


def get_fact_watermark(warehouse: Warehouse, fact: TableSpec) -> dict[str, int]:
    """Return the current watermark for aggregates of `fact`: its max ID and the fact and store table revisions."""
    marker = warehouse.table(fact).folder.marker()
    return {
        MAX_ID_KEY: marker.notes.get(MAX_ID_KEY, 0),
        "fact_revision": marker.revision,
        "store_revision": warehouse.dim_store.folder.marker().revision,
    }


def get_facts_since_watermark(
    warehouse: Warehouse, aggregate: TableSpec, fact: TableSpec
) -> DataFrame | None:
    """Return the facts appended since the watermark of `aggregate`, or None if it has none or a revision changed."""
    saved_watermark = warehouse.table(aggregate).folder.marker().notes
    current_watermark = get_fact_watermark(warehouse, fact)
    if (
        saved_watermark | {MAX_ID_KEY: current_watermark[MAX_ID_KEY]}
        != current_watermark
    ):
        return None
    return (
        warehouse.star()
        .table(fact)
        .filter(f"{fact.surrogate} > {saved_watermark[MAX_ID_KEY]}")
    )


def _write_cubes(
    warehouse: Warehouse,
    cubes: Collection[TableSpec],
    write_fn: Callable[[StoredTable, DataFrame], None],
) -> CubeFrames:
    """Write the cubes, scanning the facts once per finest-grain cube and rolling the others up from those."""
    star = warehouse.star()
    warehouse.create(cubes)

    def write_with_rollups(base_cube: TableSpec) -> CubeFrames:
        dim_store_df = star.table(DIM_STORE)
        cube_dfs = {
            base_cube: aggregate_cube(
                base_cube, star.table(get_base_fact(base_cube)), dim_store_df
            )
        }
        if rollups := [cube for cube in cubes if CUBE_SOURCES[cube] is base_cube]:
            cube_dfs[base_cube] = materialize(cube_dfs[base_cube])
            cube_dfs.update(
                {
                    cube: aggregate_cube(cube, cube_dfs[base_cube], dim_store_df)
                    for cube in rollups
                }
            )
        map_concurrently(
            warehouse.spark,
            lambda cube: write_fn(warehouse.table(cube), cube_dfs[cube]),
            cube_dfs,
        )
        return cube_dfs

    results = map_concurrently(
        warehouse.spark,
        write_with_rollups,
        [cube for cube in cubes if CUBE_SOURCES[cube] not in cubes],
    )
    return {cube: df for cube_dfs in results for cube, df in cube_dfs.items()}
