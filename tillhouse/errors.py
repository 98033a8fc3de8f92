"""Exceptions that callers are expected to handle. Invalid arguments raise plain `ValueError`."""


class WarehouseError(Exception):
    """Base class for errors that abort a job without changing any data."""


class MissingTableError(WarehouseError):
    """A table or layer that the job reads has not been built."""


class OutdatedTableError(WarehouseError):
    """A stored table is missing columns from its declared schema and must be migrated first."""


class InvalidSourcesError(WarehouseError):
    """A strict run found source rows that violate a key, foreign key or value constraint."""


class MigrationRefusedError(WarehouseError):
    """A stored table matches neither the legacy nor the current schema."""


class CubeMismatchError(WarehouseError):
    """A stored cube does not reconcile with the stored facts."""


class PivotTooWideError(WarehouseError):
    """A pivot would have more columns than the session allows."""
