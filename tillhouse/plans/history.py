"""SCD Type 2 customer history, with one row per version. The customer dimension only keeps current values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, TimestampNTZType

from tillhouse.model.operational import CUSTOMERS
from tillhouse.model.spec import Field, TableSpec
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.operators.ordering import number_rows

TRACKED_COLUMNS = ("customer_name", "city_code", "first_order_date")

CUSTOMER_HISTORY = TableSpec(
    "customer_history",
    "A version of a customer, with the span in which it held",
    (
        *CUSTOMERS.pick("customer_code"),
        Field("version_no", IntegerType(), "The customer's versions in order, from 1"),
        *CUSTOMERS.pick(*TRACKED_COLUMNS),
        Field(
            "change_id",
            LongType(),
            "The change that opened it; none for the extracted row",
            nullable=True,
        ),
        Field(
            "valid_from", TimestampNTZType(), "When that change was made", nullable=True
        ),
        Field(
            "valid_to",
            TimestampNTZType(),
            "When the next version was opened",
            nullable=True,
        ),
        Field("is_current", BooleanType(), "Whether it is the customer's last version"),
    ),
    key=("customer_code", "version_no"),
)


def build_customer_versions(
    customers_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Build SCD Type 2 versions from each customer's extracted row and change log, ordered by `change_id`.

    No-op changes do not create a version, but reverting to earlier values does. Consecutive records are
    self-joined on a global row number, so no single task has to process all of a customer's changes.
    """
    deduplicated_df = changes_df.dropDuplicates(["change_id"]).withColumnRenamed(
        "changed_at", "valid_from"
    )
    combined_df = customers_df.unionByName(deduplicated_df, allowMissingColumns=True)
    numbered_df = number_rows(combined_df, ["customer_code", "change_id"], "step").rows
    join_keys = ["step", "customer_code", *TRACKED_COLUMNS]
    previous_df = numbered_df.withColumn("step", F.col("step") + 1).select(*join_keys)
    versions_df = number_rows(
        numbered_df.join(previous_df, join_keys, "left_anti"), ["step"], "place"
    ).rows

    bounds_df = versions_df.groupBy("customer_code").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    valid_to_df = versions_df.select(
        "customer_code",
        (F.col("place") - 1).alias("place"),
        F.col("valid_from").alias("valid_to"),
    )
    history_df = versions_df.join(valid_to_df, ["customer_code", "place"], "left").join(
        prepare_for_skew_join(bounds_df), "customer_code"
    )
    version_cols = {
        "version_no": F.expr("int(place - first + 1)"),
        "is_current": F.expr("place = last"),
    }
    return history_df.withColumns(version_cols).select(*CUSTOMER_HISTORY.columns)
