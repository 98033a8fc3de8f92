from __future__ import annotations

import pytest

from tests.support import collect_row_counts, stopping_while_writing
from tillhouse.errors import MigrationRefusedError, OutdatedTableError
from tillhouse.plans.loads import load_customers
from tillhouse.plans.migration import (
    LEGACY_CUSTOMER_COLUMNS,
    migrate_customer_dimension,
)

TO_LEGACY_COLUMNS = {new: old for old, new in LEGACY_CUSTOMER_COLUMNS.items()}


def test_legacy_column_migration_is_atomic_and_idempotent(loaded):
    customers_df = loaded.dim_customer.read()
    legacy_df = customers_df.withColumnsRenamed(TO_LEGACY_COLUMNS)
    loaded.dim_customer.replace_as_given(legacy_df)

    with stopping_while_writing("dim_customer"):
        migrate_customer_dimension(loaded)
    assert loaded.dim_customer.read_as_written().columns == legacy_df.columns

    assert [migrate_customer_dimension(loaded) for _ in range(2)] == [True, False]
    assert collect_row_counts(loaded.dim_customer.read()) == collect_row_counts(
        customers_df
    )


@pytest.mark.parametrize(
    "names",
    [("ma_kh", "customer_name"), ("ma_kh", "ten_kh", "customer_code"), ("other",)],
)
def test_migration_rejects_unexpected_schema_without_modifying_table(
    spark, warehouse, names
):
    warehouse.dim_customer.replace_as_given(
        spark.range(1).selectExpr(*[f"'x' AS {name}" for name in names])
    )
    with pytest.raises(MigrationRefusedError):
        migrate_customer_dimension(warehouse)
    assert warehouse.dim_customer.read_as_written().columns == list(names)


def test_migration_rejects_missing_table(warehouse):
    with pytest.raises(MigrationRefusedError):
        migrate_customer_dimension(warehouse)
    assert not warehouse.dim_customer.exists()


def test_load_rejects_unmigrated_dimension(loaded, small):
    loaded.dim_customer.replace_as_given(
        loaded.dim_customer.read().withColumnsRenamed(TO_LEGACY_COLUMNS)
    )
    with pytest.raises(OutdatedTableError, match="customer_code"):
        load_customers(loaded, small)
