"""Point-in-time views of the sources, with change logs applied or filtered to a cutoff date."""

from __future__ import annotations

import datetime
from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.merge import upsert
from tillhouse.operators.ordering import first_per_group
from tillhouse.sources.extracts import Sources

# Source table -> (change log table, business key column), for tables that have a change log.
CHANGE_LOGS = {
    "stores": ("store_changes", "store_code"),
    "customers": ("customer_changes", "customer_code"),
}


def get_latest_changes(changes: DataFrame, key_column: str) -> DataFrame:
    """Return the latest change per key, with its ID as `last_change_id`. Tolerates duplicate and out-of-order rows."""
    return first_per_group(changes, [key_column], ["-change_id"]).withColumnRenamed(
        "change_id", "last_change_id"
    )


def apply_changes(df: DataFrame, changes: DataFrame, key_column: str) -> DataFrame:
    """Upsert the latest change for each key into `df`."""
    base_df = df.withColumn("last_change_id", F.lit(None).cast("bigint"))
    updates_df = get_latest_changes(changes, key_column).withColumnRenamed(
        "changed_at", "created_at"
    )
    return upsert(base_df, updates_df.select(*base_df.columns), [key_column])


def apply_change_logs(sources: Sources, *tables: str) -> Sources:
    """Return the sources with change logs applied to the given tables."""
    updated_tables = {}
    for table in tables:
        log_table, key_column = CHANGE_LOGS[table]
        updated_tables[table] = apply_changes(
            sources[table], sources[log_table], key_column
        )
    return ChainMap(updated_tables, sources)


def filter_created_before(
    sources: Sources, cutoff: datetime.date, *tables: str
) -> Sources:
    """Return the sources with the given tables filtered to rows created before the start of the `cutoff` day."""
    is_before_cutoff = F.col("created_at") < timestamp_ntz_literal(cutoff)
    return ChainMap(
        {table: sources[table].filter(is_before_cutoff) for table in tables}, sources
    )
