"""Jobs that measure the effectiveness of the screening."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.operators import coverage
from tonewatch.plans.shared import JobData
from tonewatch.rules import Rules


def negative_news_funnel(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Show, per outlet, how many records each screening rule filters out and how many match a vendor."""
    data = JobData(spark, data_dir, rules)
    return coverage.compute_filter_funnel(data.news_articles, data.vendors, rules)


def metadata_coverage(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Measure, per outlet, how many negative articles can be enriched with a title and why the others cannot."""
    data = JobData(spark, data_dir, rules)
    return coverage.title_coverage(data.negative_news, data.article_meta, rules)


def name_variant_yield(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Measure what each of the five name variants contributes to the matched articles."""
    data = JobData(spark, data_dir, rules)
    return coverage.variant_yield(data.negative_news, data.watchlist)


def curation_uplift(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Measure how many more negative articles are matched with manual corrections and extra aliases."""
    data = JobData(spark, data_dir, rules)
    return coverage.uplift(
        data.negative_news, data.vendors, data.name_corrections, data.extra_aliases
    )


def tone_threshold_sensitivity(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Count hits and vendors under alternative tone thresholds and lookback periods, to size the workload."""
    data = JobData(spark, data_dir, rules)
    thresholds = sorted({0.0, -1.0, -2.0, -3.0, -5.0, rules.threshold})
    return coverage.compute_sensitivity(
        data.news_articles,
        data.vendors,
        rules,
        thresholds,
        sorted({1, 2, 3, rules.years}),
    )
