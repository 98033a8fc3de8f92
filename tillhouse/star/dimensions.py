"""Build dimension rows from source tables, before surrogate keys are assigned."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_parts, is_weekend
from tillhouse.model.dimensional import (
    DIM_DATE,
    ORDINARY,
    POSTAL,
    POSTAL_AND_TRAVEL,
    TRAVEL,
    UNKNOWN_ADDRESS,
)


def build_placeholder_offices(offices: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a placeholder for each customer city without an office, using the city code as the city name."""
    return (
        customers.select("city_code")
        .distinct()
        .join(offices, "city_code", "left_anti")
        .select(
            "city_code",
            F.col("city_code").alias("city"),
            F.lit(None).cast("string").alias("state"),
            F.lit(UNKNOWN_ADDRESS).alias("office_address"),
        )
    )


def build_city_dimension(offices: DataFrame, customers: DataFrame) -> DataFrame:
    """Return every city with an office or a customer, so joining on city never drops a customer."""
    placeholders = build_placeholder_offices(offices, customers)
    return offices.select(*placeholders.columns).unionByName(placeholders)


def build_store_dimension(stores: DataFrame, offices: DataFrame) -> DataFrame:
    """Return the stores whose city has an office."""
    return stores.join(offices, "city_code", "left_semi")


def build_customer_dimension(
    customers: DataFrame, travel_customers: DataFrame, postal_customers: DataFrame
) -> DataFrame:
    """Return the customers with `customer_type` derived from the two subtype tables."""
    memberships = travel_customers.select(
        "customer_code", F.lit(True).alias("travels")
    ).unionByName(
        postal_customers.select("customer_code", F.lit(False).alias("travels"))
    )
    # Aggregating to one row per customer also lets Spark eliminate the join when `customer_type` is unused.
    subtypes = memberships.groupBy("customer_code").agg(
        F.bool_or("travels").alias("is_travel"),
        F.bool_or(~F.col("travels")).alias("is_postal"),
    )
    customer_type = (
        F.when(F.col("is_postal") & F.col("is_travel"), POSTAL_AND_TRAVEL)
        .when(F.col("is_postal"), POSTAL)
        .when(F.col("is_travel"), TRAVEL)
        .otherwise(ORDINARY)
    )
    if "last_change_id" not in customers.columns:
        customers = customers.withColumn("last_change_id", F.lit(None).cast("bigint"))
    return customers.join(subtypes, "customer_code", "left").select(
        *customers.columns, customer_type.alias("customer_type")
    )


def build_date_dimension(dates: DataFrame) -> DataFrame:
    """Build one dimension row per distinct date in the single-column DataFrame `dates`."""
    attributes = {
        **date_parts("full_date"),
        "quarter": F.quarter("full_date"),
        "day_of_week": F.dayofweek("full_date"),
        "is_weekend": is_weekend("full_date"),
    }
    return (
        dates.toDF("full_date")
        .distinct()
        .withColumns(attributes)
        .select(*DIM_DATE.columns)
    )


def generate_date_range(
    spark: SparkSession, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Generate one `full_date` row per day from `start_date` to `end_date`, inclusive."""
    offsets = spark.range(max(0, (end_date - start_date).days + 1))
    return offsets.select(
        F.date_add(
            F.to_date(F.lit(start_date.isoformat())), F.col("id").cast("int")
        ).alias("full_date")
    )
