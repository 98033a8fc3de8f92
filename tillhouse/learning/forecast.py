"""Top-down forecast of daily demand per city.

A single city's daily sales are too noisy to estimate seasonality, so a Poisson regression on trend,
weekend and yearly seasonality is first fitted to the chain-wide total. That curve is then allocated to
cities by their recent share of sales. The full history is used, with older days and bulk orders downweighted.
"""

from __future__ import annotations

import datetime
import math

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import is_weekend
from tillhouse.learning.features import (
    ROUNDING_DECIMALS,
    linear_score,
    assemble_features,
)
from tillhouse.model.dimensional import AGG_SALES_CITY_DAY
from tillhouse.operators.frames import sum_by
from tillhouse.runtime import materialize
from tillhouse.star.dimensions import generate_date_range
from tillhouse.star.view import StarSchema

DAYS_PER_YEAR = 365.25
SHARE_HALF_LIFE_DAYS = 90
YEARLY_HARMONICS = 2
CURVE_HALF_LIFE_DAYS = 4 * 365
# Strength of the ridge prior that shrinks the curve towards a flat line, in equivalent days of sales.
PRIOR_DAYS = 2
# The trend is roughly linear for this many years and is damped beyond that.
TREND_DAMPING_YEARS = 8


def forecast_demand(
    star: StarSchema, first_day: datetime.date, last_day: datetime.date
) -> DataFrame:
    """Return predicted and actual daily units from `first_day` to `last_day` for each city with earlier sales."""
    sales_cube = star.describe(star.table(AGG_SALES_CITY_DAY), "city_code")
    full_date = F.make_date("year", "month", "day").alias("full_date")
    daily_sales = materialize(
        sales_cube.select(
            "city_code", full_date, F.col("total_quantity").alias("units")
        )
    )
    history = materialize(
        daily_sales.filter(F.col("full_date") < first_day).withColumn(
            "units", _downweight_outlier_units()
        )
    )

    curve, weighted_curve_sum = _fit_seasonal_trend(history, first_day)
    share = (
        F.sum(F.col("units") * _recency_weight(first_day, SHARE_HALF_LIFE_DAYS))
        / weighted_curve_sum
    )
    city_shares = history.groupBy("city_code").agg(share.alias("share"))
    forecast = city_shares.withColumn(
        "full_date", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    )
    # Casting to float keeps about seven significant digits, which removes summation noise from very large predictions too.
    prediction = (F.col("share") * curve).cast("float").cast("double")
    return forecast.join(daily_sales, ["city_code", "full_date"], "left").select(
        "city_code",
        F.col("full_date").alias("forecast_date"),
        F.coalesce("units", F.lit(0)).alias("actual_quantity"),
        F.round(prediction, ROUNDING_DECIMALS).alias("predicted_quantity"),
    )


def _downweight_outlier_units() -> Column:
    """Shrink daily units the further they exceed the city's 90th percentile, because bulk orders rarely recur."""
    p90_units = F.percentile_approx("units", 0.9).over(Window.partitionBy("city_code"))
    return F.col("units") * F.pow(1 + F.pow(F.col("units") / p90_units / 2, 4), -0.22)


def _recency_weight(first_day: datetime.date, half_life_days: int) -> Column:
    return F.pow(0.5, F.datediff(F.lit(first_day), "full_date") / half_life_days)


def _calendar_features(first_day: datetime.date) -> list[Column]:
    years = F.datediff("full_date", F.lit(first_day)) / DAYS_PER_YEAR
    fourier_terms = [
        trig_fn(years * (math.tau * k))
        for k in range(1, YEARLY_HARMONICS + 1)
        for trig_fn in (F.sin, F.cos)
    ]
    return [
        F.asinh(years / TREND_DAMPING_YEARS) * TREND_DAMPING_YEARS,
        is_weekend("full_date").cast("double"),
        *fourier_terms,
    ]


def _fit_seasonal_trend(
    history: DataFrame, first_day: datetime.date
) -> tuple[Column, float]:
    """Fit the chain-wide demand curve. Return it as an expression of `full_date`, with its recency-weighted historical sum."""
    first_sale_date, sales_day_count = history.agg(
        F.min("full_date"), F.count_distinct("full_date")
    ).first()
    if not sales_day_count:
        return F.lit(0.0), 1.0
    date_spine = generate_date_range(
        history.sparkSession, first_sale_date, first_day - datetime.timedelta(days=1)
    )
    daily_totals = date_spine.join(
        sum_by(history, ["full_date"], ["units"]), "full_date", "left"
    ).fillna(0)

    feature_exprs = _calendar_features(first_day)
    train_df = materialize(
        assemble_features(daily_totals, feature_exprs).withColumn(
            "weight", _recency_weight(first_day, CURVE_HALF_LIFE_DAYS)
        )
    )
    # Normalize labels to a mean of 1: only the curve's shape matters, and the solver otherwise diverges on extreme days.
    mean_units = train_df.agg(
        F.sum(F.col("units") * F.col("weight")) / F.sum("weight")
    ).first()[0]
    reg_param = PRIOR_DAYS / sales_day_count
    regression = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=reg_param, tol=1e-3
    )
    curve = F.exp(
        linear_score(
            regression.fit(train_df.withColumn("label", F.col("units") / mean_units)),
            feature_exprs,
        )
    )
    return (
        curve,
        train_df.agg(
            F.sum(curve * _recency_weight(first_day, SHARE_HALF_LIFE_DAYS))
        ).first()[0],
    )
