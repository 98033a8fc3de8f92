"""Audits of the raw sources, run without any prior deduplication, trimming or cleansing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label, month_number
from tillhouse.functions.money import TOTAL_TYPE, compute_line_amount, total_or_zero
from tillhouse.model.operational import ORDER_INTAKE, ORDER_LINES, SOURCE_TABLES
from tillhouse.operators.constraints import find_orphan_values, find_duplicate_keys
from tillhouse.operators.frames import union_all
from tillhouse.operators.ordering import first_per_group
from tillhouse.quality.intake import get_accepted_rows, validate_intake
from tillhouse.sources.extracts import Sources
from tillhouse.star.dimensions import build_store_dimension
from tillhouse.star.live import VirtualStarSchema

KEY_COLUMNS = ("key_1", "key_2", "key_3")
CORRECTABLE_COLUMNS = ("customer_code", "order_date", "quantity", "unit_price")


def find_unapplied_corrections(sources: Sources) -> DataFrame:
    """Return sales that differ from their latest valid resubmission, which the append-only fact table ignores."""
    key = list(ORDER_LINES.key)
    values = F.struct(*CORRECTABLE_COLUMNS, compute_line_amount().alias("amount"))
    valid_df = get_accepted_rows(
        validate_intake(
            sources["order_intake"], sources["customers"], sources["products"]
        )
    )
    latest_df = first_per_group(valid_df, key, ["-intake_id"]).select(
        *key, "intake_id", values.alias("submitted")
    )
    joined_df = (
        VirtualStarSchema(sources)
        .sales.select(*key, values.alias("stored"))
        .join(latest_df, key)
    )

    stored = F.col("stored")
    submitted = F.col("submitted")
    changed_fields = [
        F.when(stored[field] != submitted[field], field)
        for field in CORRECTABLE_COLUMNS
    ]
    return joined_df.filter(stored != submitted).select(
        *key,
        "intake_id",
        F.concat_ws(",", *changed_fields).alias("changed_fields"),
        stored["order_date"].alias("stored_date"),
        submitted["order_date"].alias("submitted_date"),
        stored["amount"].alias("stored_amount"),
        submitted["amount"].alias("submitted_amount"),
        (submitted["amount"] - stored["amount"])
        .cast(TOTAL_TYPE)
        .alias("amount_change"),
    )


def find_duplicate_source_keys(sources: Sources) -> DataFrame:
    """Return fact table keys that are duplicated in the sources. More than one distinct version is a conflict."""
    line_key = ["order_code", "product_code", F.lit("")]
    count_key = ["store_code", "product_code", F.to_date("created_at").cast("string")]

    def find_table_duplicates(
        table: str, key: list[Column | str], value_columns: list[str]
    ) -> DataFrame:
        df = (
            sources[table]
            .select(*key, *value_columns)
            .toDF(*KEY_COLUMNS, *value_columns)
        )
        return find_duplicate_keys(df, KEY_COLUMNS, value_columns).select(
            F.lit(table).alias("table_name"), "*"
        )

    return union_all(
        [
            find_table_duplicates("order_lines", line_key, ["quantity", "unit_price"]),
            find_table_duplicates("order_intake", line_key, ["quantity", "unit_price"]),
            find_table_duplicates("stock_counts", count_key, ["on_hand"]),
        ]
    )


def find_foreign_key_violations(sources: Sources) -> DataFrame:
    """Return orphan foreign key values and their row counts, within and across the two source databases."""
    foreign_keys = [
        (spec.name, *foreign_key)
        for spec in (*SOURCE_TABLES, ORDER_INTAKE)
        for foreign_key in spec.links.items()
    ]
    foreign_keys.append(("customers", "city_code", "offices"))
    return union_all(
        find_orphan_values(sources[table], column, sources[parent]).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("missing_value"),
            "row_count",
        )
        for table, column, parent in foreign_keys
    )


def reconcile_sales(sources: Sources) -> DataFrame:
    """Break down monthly source sales into duplicates, rejects, and cube sales with or without a store."""
    store_cities = (
        build_store_dimension(sources["stores"], sources["offices"])
        .select("city_code")
        .distinct()
    )
    customers = sources["customers"].join(
        store_cities.withColumn("has_store", F.lit(True)), "city_code", "left"
    )
    orders = sources["order_headers"].join(
        customers.select(
            "customer_code", F.col("has_store").isNotNull().alias("has_store")
        ),
        "customer_code",
        "left",
    )
    lines = (
        sources["order_lines"]
        .groupBy("order_code", "product_code", "quantity", "unit_price")
        .agg(F.count("*").alias("copies"))
        .join(
            sources["products"].select(
                "product_code", F.lit(True).alias("has_product")
            ),
            "product_code",
            "left",
        )
        .join(orders, "order_code", "left")
    )
    # Null for a rejected line; otherwise whether the line is included in the city cubes.
    in_city_cubes = F.when(F.col("has_product"), F.col("has_store"))
    totals = lines.groupBy(
        F.trunc("order_date", "month").alias("month"), in_city_cubes.alias("has_store")
    ).agg(
        F.sum(compute_line_amount()).alias("once"),
        F.sum(
            F.when(F.col("copies") > 1, compute_line_amount() * (F.col("copies") - 1))
        ).alias("again"),
    )

    def sum_sales_where(condition: Column) -> Column:
        return total_or_zero(F.sum(F.when(condition, F.col("once"))))

    period = F.coalesce(
        month_label(F.year("month"), F.month("month")), F.lit("unknown")
    )
    duplicate_sales = total_or_zero(F.sum("again"))
    return totals.groupBy(period.alias("period_month")).agg(
        (F.sum("once") + duplicate_sales).alias("source_sales"),
        duplicate_sales.alias("repeated_sales"),
        sum_sales_where(F.col("has_store").isNull()).alias("rejected_sales"),
        sum_sales_where(F.col("has_store").isNotNull()).alias("product_cube_sales"),
        sum_sales_where(~F.col("has_store")).alias("storeless_sales"),
        sum_sales_where(F.col("has_store")).alias("city_cube_sales"),
    )


def profile_late_lines(sources: Sources) -> DataFrame:
    """Aggregate lines by calendar months from order date to creation, showing how far back loads change data."""
    lines = sources["order_lines"].dropDuplicates(["order_code", "product_code"])
    created_month, order_month = (
        month_number(F.year(column), F.month(column))
        for column in ("created_at", "order_date")
    )
    return (
        lines.join(sources["order_headers"], "order_code")
        .groupBy(
            F.year("order_date").alias("year"),
            (created_month - order_month).alias("months_late"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.sum(compute_line_amount()).alias("total_sales"),
        )
    )


def find_invalid_first_order_dates(sources: Sources) -> DataFrame:
    """Return customers with an order dated before their recorded `first_order_date`.

    A recorded date earlier than all their orders is valid, as the extract may not cover the full order history.
    """
    earliest_orders = (
        sources["order_headers"]
        .groupBy("customer_code")
        .agg(F.min("order_date").alias("earliest_order_date"))
    )
    days_off = F.datediff("first_order_date", "earliest_order_date").alias("days_off")
    joined_df = sources["customers"].join(earliest_orders, "customer_code")
    return joined_df.select(
        "customer_code", "first_order_date", "earliest_order_date", days_off
    ).filter("days_off > 0")
