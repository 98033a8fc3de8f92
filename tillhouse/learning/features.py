"""Conversions between column expressions and Spark ML feature vectors and models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Digits beyond this are floating-point noise that depends on the summation order across tasks.
ROUNDING_DECIMALS = 6


def assemble_features(df: DataFrame, feature_exprs: Sequence[Column]) -> DataFrame:
    """Add a `features` vector column assembled from the given expressions."""
    temp_cols = {f"_term_{index}": expr for index, expr in enumerate(feature_exprs)}
    assembler = VectorAssembler(inputCols=list(temp_cols), outputCol="features")
    return assembler.transform(df.withColumns(temp_cols)).drop(*temp_cols)


def linear_score(
    model: GeneralizedLinearRegressionModel, feature_exprs: Sequence[Column]
) -> Column:
    """Return a fitted model's linear predictor (before the inverse link function) as a column expression."""
    weights = model.coefficients.toArray().round(ROUNDING_DECIMALS).tolist()
    weighted_terms = (
        expr * weight for expr, weight in zip(feature_exprs, weights, strict=True)
    )
    return sum(weighted_terms, F.lit(round(model.intercept, ROUNDING_DECIMALS)))
