"""Logistic regression with the model as a dict of coefficients, easy to store, inspect and apply as a column."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Round away the floating-point noise of distributed sums, which can differ between runs.
COEFFICIENT_DECIMALS = 4
PROBABILITY_DECIMALS = 5


def fit(training_df: DataFrame, feature_cols: Sequence[str]) -> dict[str, float]:
    """Fit the ``intercept`` and coefficients for ``label``, falling back to the base rate if only one class occurs."""
    n_rows, n_positive = training_df.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if 0 < n_positive < n_rows:
        vectors = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(training_df)
        model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(vectors)
        values = [model.intercept, *model.coefficients]
    else:
        values = [
            math.log((n_positive + 1) / (n_rows - n_positive + 1)),
            *(0.0 for _ in feature_cols),
        ]
    return {
        name: round(float(value), COEFFICIENT_DECIMALS)
        for name, value in zip(("intercept", *feature_cols), values)
    }


def probability(model: dict[str, float]) -> Column:
    terms = (
        weight * F.col(name) for name, weight in model.items() if name != "intercept"
    )
    return F.round(
        1 / (1 + F.exp(-sum(terms, F.lit(model["intercept"])))), PROBABILITY_DECIMALS
    ).alias("probability")
