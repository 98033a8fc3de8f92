"""Order value percentiles computed from the frequency of each distinct value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import sum_by
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.operators.ordering import number_rows
from tillhouse.star.view import StarSchema

CITY_YEAR_KEYS = ["city_key", "year"]
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def order_value_percentiles(star: StarSchema) -> DataFrame:
    """Compute the median and upper percentiles of order value per city and year. Each is an actual order value.

    Results are exact because Spark's quantile sketch casts to double and can return a value that matches no order.
    Only distinct values are sorted, using range partitioning, so a city with most of the orders does not cause skew.
    """
    orders_df = sum_by(
        star.describe(star.sales, "city_key"),
        [*CITY_YEAR_KEYS, "order_code"],
        ["amount"],
    )
    value_counts_df = orders_df.groupBy(*CITY_YEAR_KEYS, "amount").agg(
        F.count("*").alias("orders")
    )
    ranked_df = number_rows(
        value_counts_df, [*CITY_YEAR_KEYS, "amount"], "place", {"through": "orders"}
    ).rows
    ranked_df = ranked_df.withColumn("before", F.col("through") - F.col("orders"))

    group_stats_df = ranked_df.groupBy(*CITY_YEAR_KEYS).agg(
        F.min("before").alias("start"), F.sum("orders").alias("order_count")
    )
    fraction_below = (F.col("before") - F.col("start")) / F.col("order_count")
    agg_exprs = [
        F.max(F.when(fraction_below < quantile, F.col("amount"))).alias(name)
        for name, quantile in QUANTILES.items()
    ]
    percentiles_df = (
        ranked_df.join(prepare_for_skew_join(group_stats_df), CITY_YEAR_KEYS)
        .groupBy(*CITY_YEAR_KEYS, "order_count")
        .agg(*agg_exprs)
    )
    return star.select(percentiles_df, "city_code", "year", "order_count", *QUANTILES)
