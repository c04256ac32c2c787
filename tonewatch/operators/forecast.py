"""Forecasting which vendors will get negative news within a year, based on their past coverage.

The model is trained on features as of one year earlier, with labels from the year that followed. It then
scores features as of the forecast date, so no data loaded on or after that date can leak into it.
"""

import math
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.articles import SECONDS_PER_DAY
from tonewatch.operators import logistic
from tonewatch.operators.aliases import vendor_codes
from tonewatch.operators.matching import vendor_mentions
from tonewatch.rules import Rules

HORIZON_WEEKS = 52
# Lookback windows for aggregating coverage, in weeks before the as-of time.
SPANS = {"quarter": 13, "year": 52, "history": math.inf}
FEATURES = tuple(
    f"{metric}_{span}"
    for span in SPANS
    for metric in ("mentions", "active_weeks", "negative_weeks")
)


def coverage_features(
    articles: DataFrame, vendors: DataFrame, as_of: datetime, rules: Rules
) -> DataFrame:
    """Compute each vendor's ``FEATURES`` at ``as_of`` and one year earlier (``is_training``).

    On training rows, ``label`` indicates whether negative news followed.
    """
    load_time = F.col("partition_time")
    history = articles.filter(load_time < F.lit(as_of))
    weeks_ago = F.floor(
        (int(as_of.timestamp()) - 1 - F.unix_seconds(load_time)) / (7 * SECONDS_PER_DAY)
    )
    weekly = (
        vendor_mentions(
            history,
            vendors,
            weeks_ago.alias("week"),
            (F.col("tone") < rules.threshold).alias("is_negative"),
        )
        .groupBy("vendor_id", "week")
        .agg(
            F.count("*").alias("mentions"),
            F.bool_or("is_negative").alias("is_negative"),
        )
    )

    training_flags = F.explode(F.lit([True, False]))
    age_weeks = F.col("week") - F.col("is_training").cast("int") * HORIZON_WEEKS
    is_negative = F.col("is_negative")
    feature_aggs = {}
    for span, weeks in SPANS.items():
        in_window = age_weeks.between(0, weeks - 1)
        feature_aggs[f"mentions_{span}"] = F.sum(F.when(in_window, F.col("mentions")))
        feature_aggs[f"active_weeks_{span}"] = F.count_if(in_window)
        feature_aggs[f"negative_weeks_{span}"] = F.count_if(in_window & is_negative)
    features = (
        weekly.withColumn("is_training", training_flags)
        .groupBy("vendor_id", "is_training")
        .agg(
            F.bool_or((age_weeks < 0) & is_negative).cast("double").alias("label"),
            *(F.log1p(feature_aggs[name]).alias(name) for name in FEATURES),
        )
    )
    all_vendors = vendor_codes(vendors).withColumn("is_training", training_flags)
    return all_vendors.join(features, ["vendor_id", "is_training"], "left").fillna(0.0)


def fit(training: DataFrame) -> dict[str, float]:
    """Fit a logistic regression and return its ``intercept`` and coefficients.

    Falls back to the base rate if the training data has only one class.
    """
    return logistic.fit(training, FEATURES)


def predict(features: DataFrame, model: dict[str, float]) -> DataFrame:
    """Predict each vendor's ``probability`` of negative news within the forecast horizon."""
    return features.select("vendor_id", logistic.probability(model))


def quality(forecasts: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC (ties count as half) and Brier score, evaluated against ``had_news``."""
    labelled = forecasts.withColumn("label", F.col("had_news").cast("double"))
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(labelled)
    return labelled.agg(
        F.count("*").alias("n_vendors"),
        F.count_if("had_news").alias("n_had_news"),
        F.when(F.min("label") < F.max("label"), auc).alias("roc_area"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier_score"),
    )
