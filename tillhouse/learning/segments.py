"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.learning.features import assemble_features
from tillhouse.operators.frames import sum_by
from tillhouse.runtime import materialize
from tillhouse.star.view import StarSchema

RFM_COLUMNS = ("recency_days", "order_count", "total_sales")
SEED = 7


def customer_traits(star: StarSchema) -> DataFrame:
    """Return each customer's RFM features, with recency measured from the latest order date in the data."""
    orders = sum_by(
        star.sales, ["order_code", "customer_key", "order_date"], ["total_sales"]
    )
    buyers = orders.groupBy("customer_key").agg(
        F.max("order_date").alias("last_order"),
        F.count("*").alias("order_count"),
        F.sum("total_sales").alias("total_sales"),
    )
    buyers = materialize(star.describe(buyers, "customer_code"))
    max_order_date = F.lit(buyers.agg(F.max("last_order")).first()[0]).cast("date")
    return buyers.withColumn(
        "recency_days", F.datediff(max_order_date, "last_order")
    ).select("customer_code", *RFM_COLUMNS)


def segment_customers(star: StarSchema, n_segments: int = 5) -> DataFrame:
    """Return each customer's RFM features with a `segment` assigned by k-means.

    Features are log-transformed and standardized so that a few very large accounts do not
    dominate the clustering.
    """
    buyers = customer_traits(star)
    log_features = [
        F.log1p(F.greatest(F.col(column).cast("double"), F.lit(0.0)))
        for column in RFM_COLUMNS
    ]
    stats = buyers.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, stats)
        if stddev
    ]
    if not scaled_features:
        return buyers.withColumn("segment", F.lit(0))
    features_df = assemble_features(buyers, scaled_features)
    model = KMeans(
        k=n_segments, seed=SEED, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
