"""Sales analytics by location, customer group, price and product rank."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    is_weekend,
    month_label,
    month_number,
    quarter_label,
    year_label,
)
from tillhouse.functions.money import compute_line_amount, percent, total_or_zero
from tillhouse.model.dimensional import (
    AGG_SALES_CITY_MONTH,
    AGG_SALES_PRODUCT_MONTH,
    DIM_CUSTOMER,
    DIM_PRODUCT,
)
from tillhouse.operators.frames import sum_by
from tillhouse.operators.ordering import number_rows
from tillhouse.star.cubes import SALES_MEASURES
from tillhouse.star.view import StarSchema

# A product gets the first class whose threshold exceeds the cumulative sales share of all higher-ranked products.
ABC_SHARES_PCT = {"A": 80, "B": 95}


def subtotals(star: StarSchema) -> DataFrame:
    """Aggregate sales for each combination of location (all, state, city) and time (all, year, quarter, month) level."""
    monthly_df = star.describe(star.table(AGG_SALES_CITY_MONTH), "state", "city_code")
    monthly_df = monthly_df.withColumn("quarter", F.ceil(F.col("month") / 3))
    location_cols = ["state", "city_code"]
    time_cols = ["year", "quarter", "month"]
    depths = product(range(len(location_cols) + 1), range(len(time_cols) + 1))
    grouped = monthly_df.groupingSets(
        [location_cols[:i] + time_cols[:j] for i, j in depths],
        *location_cols,
        *time_cols,
    )

    place_level = (
        F.when(F.grouping("city_code") == 0, "city")
        .when(F.grouping("state") == 0, "state")
        .otherwise("all")
    )
    time_level = F.coalesce(
        *[F.when(F.grouping(level) == 0, level) for level in reversed(time_cols)],
        F.lit("all"),
    )
    period = (
        F.when(
            F.col("time_level") == "month", month_label(F.col("year"), F.col("month"))
        )
        .when(F.col("time_level") == "quarter", quarter_label("year", "quarter"))
        .when(F.col("time_level") == "year", year_label("year"))
        .otherwise("all")
    )
    totals_df = grouped.agg(
        place_level.alias("place_level"),
        time_level.alias("time_level"),
        *[F.sum(name).alias(name) for name in SALES_MEASURES],
    )
    return totals_df.select(
        "place_level",
        *location_cols,
        "time_level",
        period.alias("period"),
        *SALES_MEASURES,
    )


def by_customer_type(star: StarSchema) -> DataFrame:
    """Compute orders, buyers, sales and share of annual sales per customer type, split by weekday and weekend.

    Aggregating by order and then by buyer gives exact counts of both, and avoids the row duplication that
    two distinct counts would require.
    """
    sum_exprs = [F.sum(name).alias(name) for name in SALES_MEASURES]
    orders_df = sum_by(
        star.sales, ["order_code", "customer_key", "order_date"], SALES_MEASURES
    )
    date_cols = (
        F.year("order_date").alias("year"),
        is_weekend("order_date").alias("is_weekend"),
    )
    buyers_df = orders_df.groupBy("customer_key", *date_cols).agg(
        F.count("*").alias("order_count"), *sum_exprs
    )
    type_totals_df = (
        star.describe(buyers_df, "customer_type")
        .groupBy("year", "customer_type", "is_weekend")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.count("*").alias("buyer_count"),
            *sum_exprs,
        )
    )
    year_sales = F.sum("total_sales").over(Window.partitionBy("year"))
    with_year_sales_df = type_totals_df.withColumn("year_sales", year_sales)
    return with_year_sales_df.withColumn(
        "share_pct", percent(F.col("total_sales"), F.col("year_sales"))
    ).drop("year_sales")


def price_realization(star: StarSchema) -> DataFrame:
    """Compute the discount from the current list price for each product and year."""
    sales_df = star.describe(star.sales, "product_code", "list_price")
    yearly_df = sales_df.groupBy("product_code", "year").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("unit_price") < F.col("list_price")).alias("discounted_lines"),
        F.sum("amount").alias("total_sales"),
        F.sum(compute_line_amount(price="list_price")).alias("list_value"),
    )
    return yearly_df.withColumn(
        "discount_pct",
        percent(F.col("list_value") - F.col("total_sales"), F.col("list_value")),
    )


def cohort_retention(star: StarSchema) -> DataFrame:
    """Compute monthly active customers, sales and retention for cohorts defined by first-order month."""
    cohort = F.trunc("first_order_date", "month").alias("cohort")
    cohort_sizes_df = (
        star.table(DIM_CUSTOMER).groupBy(cohort).agg(F.count("*").alias("cohort_size"))
    )
    customer_months_df = sum_by(
        star.sales, ["customer_key", "year", "month"], ["total_sales"]
    )
    activity_df = (
        star.describe(customer_months_df, "first_order_date")
        .groupBy(
            cohort, month_number(F.col("year"), F.col("month")).alias("active_month")
        )
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("total_sales").alias("total_sales"),
        )
    )
    cohort_year_month = F.year("cohort"), F.month("cohort")
    return activity_df.join(cohort_sizes_df, "cohort").select(
        month_label(*cohort_year_month).alias("cohort_month"),
        (F.col("active_month") - month_number(*cohort_year_month)).alias(
            "months_since"
        ),
        "cohort_size",
        "active_customers",
        "total_sales",
        percent(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
    )


def abc_classes(star: StarSchema) -> DataFrame:
    """Rank all products by sales and assign ABC classes covering 80, 15 and 5 percent of total sales."""
    product_sales_df = sum_by(
        star.table(AGG_SALES_PRODUCT_MONTH), ["product_key"], ["total_sales"]
    )
    products_df = star.table(DIM_PRODUCT).join(product_sales_df, "product_key", "left")
    products_df = products_df.select(
        "product_code", total_or_zero("total_sales").alias("total_sales")
    )
    sort_keys = ["-total_sales", "product_code"]
    ranked_df = number_rows(
        products_df,
        sort_keys,
        "sales_rank",
        running_totals={"running_sales": "total_sales"},
    ).rows
    grand_total = ranked_df.agg(F.sum("total_sales")).scalar()
    preceding_sales = F.col("running_sales") - F.col("total_sales")
    class_exprs = [
        F.when(preceding_sales * 100 < grand_total * threshold_pct, name)
        for name, threshold_pct in ABC_SHARES_PCT.items()
    ]
    return ranked_df.withColumn("abc_class", F.coalesce(*class_exprs, F.lit("C")))
