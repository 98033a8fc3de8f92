"""Machine learning jobs. Each trains and applies a model on a folder of extracts in one call."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning.forecast import forecast_demand
from tillhouse.learning.offers import recommend
from tillhouse.learning.repeat_buyers import repeat_probabilities
from tillhouse.learning.segments import segment_customers
from tillhouse.star.live import VirtualStarSchema

LAST_HALF_YEAR_START = datetime.date(2024, 7, 1)
LAST_QUARTER_START = datetime.date(2024, 10, 1)
YEAR_END = datetime.date(2024, 12, 31)


def forecast_city_sales(
    spark: SparkSession,
    data_dir: str,
    first_day: datetime.date = LAST_QUARTER_START,
    last_day: datetime.date = YEAR_END,
) -> DataFrame:
    """Return predicted and actual daily units per city for a holdout period."""
    return forecast_demand(
        VirtualStarSchema.from_folder(spark, data_dir), first_day, last_day
    )


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(VirtualStarSchema.from_folder(spark, data_dir))


def predict_repeat_buyers(
    spark: SparkSession,
    data_dir: str,
    first_day: datetime.date = LAST_HALF_YEAR_START,
    last_day: datetime.date = YEAR_END,
) -> DataFrame:
    """Return each customer's repeat purchase probability and actual outcome for a holdout period."""
    return repeat_probabilities(
        VirtualStarSchema.from_folder(spark, data_dir), first_day, last_day
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = LAST_HALF_YEAR_START
) -> DataFrame:
    """Recommend five products per customer, based on purchases before `cutoff`."""
    return recommend(VirtualStarSchema.from_folder(spark, data_dir), cutoff)
