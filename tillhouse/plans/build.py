"""The end-to-end pipeline from sources to cubes, split into individually selectable stages."""

from __future__ import annotations

import datetime
from collections.abc import Collection

from tillhouse.errors import InvalidSourcesError
from tillhouse.model.dimensional import CUBES, STAR_TABLES
from tillhouse.operators.constraints import VIOLATION_COUNTS
from tillhouse.plans.cubes import refresh_cubes, update_cubes
from tillhouse.plans.integration import IntegrationLayer
from tillhouse.plans.loads import load_warehouse
from tillhouse.plans.metadata import write_metadata
from tillhouse.sources.extracts import Sources
from tillhouse.star.warehouse import Warehouse

STAGES = (
    "integrate",
    "create_warehouse",
    "load_warehouse",
    "create_cubes",
    "load_cubes",
    "metadata",
)


def build_warehouse(
    warehouse: Warehouse,
    sources: Sources | None = None,
    stages: Collection[str] = STAGES,
    *,
    strict: bool = False,
    upsert_cubes: bool = False,
    require_integration: bool = True,
    load_time: datetime.datetime | None = None,
) -> None:
    """Run the selected stages, always in `STAGES` order. Only 'integrate' reads `sources`.

    With `strict`, a source constraint violation raises `InvalidSourcesError` instead of quarantining rows.
    Cubes are updated incrementally and match a full rebuild. With `upsert_cubes`, all cells are upserted
    instead, and stale cells are never deleted. Loading the warehouse without an integration layer raises
    `MissingTableError`, as does creating it unless `require_integration` is False.
    """
    if unknown_stages := sorted(set(stages) - set(STAGES)):
        raise ValueError(f"unknown stages {unknown_stages}; choose from {STAGES}")
    if "integrate" in stages and sources is None:
        raise ValueError("the stage 'integrate' needs sources")
    layer = IntegrationLayer(warehouse.spark, warehouse.folder)

    if "integrate" in stages and strict:
        _integrate_strict(layer, sources, load_time)
    elif "integrate" in stages:
        layer.rebuild(sources, load_time)
    if "create_warehouse" in stages:
        create_warehouse(warehouse, require_integration=require_integration)
    if "load_warehouse" in stages:
        load_warehouse(warehouse, layer.tables(), integrated=True)
    if "create_cubes" in stages:
        warehouse.create(CUBES)
    if "load_cubes" in stages and upsert_cubes:
        refresh_cubes(warehouse)
    elif "load_cubes" in stages:
        update_cubes(warehouse)
    if "metadata" in stages:
        write_metadata(warehouse)


def create_warehouse(warehouse: Warehouse, *, require_integration: bool = True) -> None:
    """Create the dimensions and facts that are missing. By default there must be an integration layer to load from."""
    if require_integration:
        IntegrationLayer(warehouse.spark, warehouse.folder).current_folder()
    warehouse.create(STAR_TABLES)


def _integrate_strict(
    layer: IntegrationLayer, sources: Sources, load_time: datetime.datetime | None
) -> None:
    violations = [
        f"{row.table_name} has {row[count_col]} {count_col.replace('_', ' ')}"
        for row in layer.rebuild_if_valid(sources, load_time).collect()
        for count_col in VIOLATION_COUNTS
        if row[count_col]
    ]
    if violations:
        raise InvalidSourcesError("nothing was published: " + "; ".join(violations))
