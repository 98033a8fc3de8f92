"""Repeat purchase prediction.

The model is trained on the period just before the cutoff, whose labels are known by then, using features
as of the start of that period. It then scores customers using features as of the cutoff.
"""

from __future__ import annotations

import datetime

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.learning.features import (
    ROUNDING_DECIMALS,
    linear_score,
    assemble_features,
)
from tillhouse.runtime import materialize
from tillhouse.star.view import StarSchema

HALF_LIVES_DAYS = (90, 365)
RIDGE_PENALTY = 1e-3


def repeat_probabilities(
    star: StarSchema, first_day: datetime.date, last_day: datetime.date
) -> DataFrame:
    """Return each existing customer's purchase probability and actual outcome from `first_day` to `last_day`."""
    one_day = datetime.timedelta(days=1)
    training_start = first_day - (last_day - first_day + one_day)
    orders = star.sales.select("order_code", "customer_key", "order_date").distinct()
    buyers = orders.groupBy("customer_key").agg(
        _customer_features_and_label(training_start, first_day - one_day).alias("then"),
        _customer_features_and_label(first_day, last_day).alias("now"),
    )
    buyers = materialize(
        star.describe(buyers.filter(F.col("now.past_orders") > 0), "customer_code")
    )
    probability = _fit_repeat_buyer_model(
        buyers.select("then.*").filter(F.col("past_orders") > 0)
    )
    return buyers.select("customer_code", "now.*").select(
        "customer_code",
        "past_orders",
        "bought_again",
        F.round(probability, ROUNDING_DECIMALS).alias("probability"),
    )


def _customer_features_and_label(
    first_day: datetime.date, last_day: datetime.date
) -> Column:
    """Aggregate a customer's orders before `first_day` into features, labelled by whether they ordered in the period."""
    order_age_days = F.when(
        F.col("order_date") < first_day, F.datediff(F.lit(first_day), "order_date")
    )
    return F.struct(
        F.count(order_age_days).alias("past_orders"),
        F.min(order_age_days).alias("days_since_last"),
        F.max(order_age_days).alias("days_since_first"),
        *[
            F.sum(F.pow(0.5, order_age_days / half_life)).alias(
                f"fading_orders_{half_life}"
            )
            for half_life in HALF_LIVES_DAYS
        ],
        F.bool_or(F.col("order_date").between(first_day, last_day)).alias(
            "bought_again"
        ),
    )


def _fit_repeat_buyer_model(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as an expression over the feature columns.

    Smaller training sets get stronger regularization. Unless both classes are present, return the smoothed base rate.
    """
    n_examples, n_positive = training_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if n_positive in (0, n_examples):
        return F.lit((n_positive + 1) / (n_examples + 2))
    # Expected orders since the last one, at the customer's historical order rate. A high value indicates churn.
    overdue_orders = (
        F.col("days_since_last")
        * F.col("past_orders")
        / (F.col("days_since_first") + 30)
    )
    raw_features = [
        F.col(column) for column in training_df.columns if column != "bought_again"
    ]
    log_features = [F.log1p(feature) for feature in (*raw_features, overdue_orders)]
    labelled = assemble_features(training_df, log_features).withColumn(
        "label", F.col("bought_again").cast("double")
    )
    model = GeneralizedLinearRegression(
        family="binomial", regParam=RIDGE_PENALTY + 1 / n_examples, tol=1e-2
    ).fit(labelled)
    return 1 / (1 + F.exp(-linear_score(model, log_features)))
