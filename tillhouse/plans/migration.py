"""Schema migrations that rename the columns of existing tables."""

from __future__ import annotations

from collections.abc import Mapping

from tillhouse.errors import MigrationRefusedError
from tillhouse.sources.table import StoredTable
from tillhouse.star.warehouse import Warehouse

# Maps legacy customer dimension column names to their current names.
LEGACY_CUSTOMER_COLUMNS = {"ma_kh": "customer_code", "ten_kh": "customer_name"}


def rename_columns(table: StoredTable, renames: Mapping[str, str]) -> bool:
    """Rename the columns in a single write. Return True if renamed, or False if already migrated.

    Raises `MigrationRefusedError` without modifying the table unless it exists and has exactly the old
    names or exactly the new ones.
    """
    if not table.exists():
        raise MigrationRefusedError(f"there is no table at {table.folder.path}")
    df = table.read_as_written()
    present_columns = set(df.columns) & {*renames, *renames.values()}
    if present_columns == set(renames.values()):
        return False
    if present_columns != set(renames):
        raise MigrationRefusedError(
            f"{table.spec.name} has {sorted(present_columns)}, but must have either {sorted(renames)} "
            f"or {sorted(renames.values())}"
        )
    table.replace_as_given(df.withColumnsRenamed(dict(renames)))
    return True


def migrate_customer_dimension(warehouse: Warehouse) -> bool:
    """Migrate the customer dimension from its legacy column names to the current ones."""
    return rename_columns(warehouse.dim_customer, LEGACY_CUSTOMER_COLUMNS)
