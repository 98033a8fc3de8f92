"""Control totals and constraint checks, computed from stored tables to summarize a plan's results."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.model.spec import TableSpec
from tillhouse.operators.constraints import count_violations
from tillhouse.operators.frames import union_all
from tillhouse.plans.cubes import CubeFrames
from tillhouse.star.warehouse import Warehouse

UNIT_COLUMNS = ("quantity", "on_hand", "total_quantity", "total_inventory")
MONEY_COLUMNS = ("amount", "total_sales")


def compute_table_totals(warehouse: Warehouse, specs: Iterable[TableSpec]) -> DataFrame:
    """Return each table's row count, units and sales. A sum is null if the table is empty or lacks the measure."""
    return union_all(
        warehouse.table(spec).read().agg(*_control_total_columns(spec))
        for spec in specs
    )


def compute_cube_totals(warehouse: Warehouse, expected_cubes: CubeFrames) -> DataFrame:
    """Like `compute_table_totals`, plus a count of stale rows whose keys are not in `expected_cubes`."""

    def summarize_cube(cube: TableSpec) -> DataFrame:
        key = list(cube.key)
        cube_df = (
            warehouse.table(cube)
            .read()
            .join(
                expected_cubes[cube].select(*key, F.lit(1).alias("fresh")), key, "left"
            )
        )
        table_name, row_count, *sums = _control_total_columns(cube)
        return cube_df.agg(
            table_name,
            row_count,
            F.count_if(F.isnull("fresh")).alias("stale_rows"),
            *sums,
        )

    return union_all(map(summarize_cube, expected_cubes))


def audit_tables(warehouse: Warehouse, specs: Collection[TableSpec]) -> DataFrame:
    """Count each table's unique key, foreign key and domain violations. `specs` must include all parent tables."""
    return count_violations(
        warehouse.spark,
        {spec.name: warehouse.table(spec).read() for spec in specs},
        specs,
    )


def _control_total_columns(spec: TableSpec) -> list[Column]:
    def sum_first_present(candidates: tuple[str, ...]) -> Column:
        return next(
            (F.sum(column) for column in candidates if column in spec.columns),
            F.lit(None),
        )

    return [
        F.lit(spec.name).alias("table_name"),
        F.count("*").alias("row_count"),
        sum_first_present(UNIT_COLUMNS).cast("bigint").alias("units"),
        sum_first_present(MONEY_COLUMNS).cast(TOTAL_TYPE).alias("total_sales"),
    ]
