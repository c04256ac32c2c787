"""Jobs that track vendors' negative coverage over time and forecast it one year ahead."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.operators import forecast, trends
from tonewatch.operators.articles import filter_has_url, loaded_between
from tonewatch.operators.matching import vendor_mentions
from tonewatch.plans.shared import JobData, Stored
from tonewatch.rules import Rules
from tonewatch.sources.scratch import releasing_scratch, staged
from tonewatch.sources.tables import TableStore


def vendor_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Aggregate each vendor's negative coverage by month, with a trailing twelve-month score."""
    return trends.monthly_trend(JobData(spark, data_dir, rules, stored).hits)


def vendor_news_spikes(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Detect weeks in which a vendor's negative coverage spikes above its recent baseline."""
    return trends.weekly_spikes(JobData(spark, data_dir, rules, stored).hits)


def vendor_news_episodes(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Sessionize each vendor's negative articles into episodes separated by gaps of more than a week."""
    return trends.sessionize_hits(JobData(spark, data_dir, rules, stored).hits)


def vendor_risk_movement(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Rank vendors over the last twelve months and the previous twelve to identify new or increased risk."""
    return trends.risk_movement(JobData(spark, data_dir, rules, stored).hits, rules)


@releasing_scratch()
def forecast_adverse_news(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = Rules(),
    years_ago: int = 1,
    stored: Stored = Stored(),
) -> DataFrame:
    """Forecast which vendors get negative news in the year starting ``years_ago``, and join the actual outcomes.

    The default backtests on the year just ended; 0 forecasts the coming year. The model and its evaluation
    metrics are saved alongside the forecasts.
    """
    data = JobData(spark, data_dir, rules, stored)
    store = TableStore(spark, out_dir)
    start = rules.years_back(years_ago)
    end = rules.years_back(years_ago - 1)
    mentions = vendor_mentions(
        data.negative_news.filter(loaded_between(start.date(), end.date())),
        data.vendors,
    )
    outcomes = mentions.groupBy("vendor_id").agg(F.lit(True).alias("had_news"))

    coverage = forecast.coverage_features(
        filter_has_url(data.toned_articles), data.vendors, start, rules
    )
    with staged(coverage) as features:
        model = forecast.fit(features.filter("is_training"))
        coefficients = [F.lit(value).alias(name) for name, value in model.items()]
        store.save(
            "forecast_model", spark.range(1, numPartitions=1).select(*coefficients)
        )
        predictions = forecast.predict(features.filter(~F.col("is_training")), model)
        forecasts = store.save(
            "forecasts",
            predictions.join(outcomes, "vendor_id", "left").fillna(False, "had_news"),
        )
    store.report("forecast_quality", forecast.quality(forecasts))
    return forecasts
