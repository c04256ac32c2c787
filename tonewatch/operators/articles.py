"""Filter article records and extract the entities they mention."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.articles import extract_entities, classify_sentiment, tone_of
from tonewatch.rules import Rules, start_of_day_utc


def parse_tone(articles: DataFrame) -> DataFrame:
    """Add ``tone``, which is null when the scores cannot be parsed."""
    return articles.withColumn("tone", tone_of())


def label_sentiment(articles: DataFrame, rules: Rules) -> DataFrame:
    """Add ``sentiment`` based on the existing ``tone`` column."""
    return articles.withColumn(
        "sentiment", classify_sentiment(F.col("tone"), rules.threshold)
    )


def loaded_between(start: date | None, end: date | None) -> Column:
    """Build a predicate for load times in the UTC date range ``[start, end)``; None leaves that side unbounded."""
    load_time = F.col("partition_time")
    on_or_after_start = (
        load_time >= F.lit(start_of_day_utc(start)) if start else F.lit(True)
    )
    before_end = load_time < F.lit(start_of_day_utc(end)) if end else F.lit(True)
    return on_or_after_start & before_end


def filter_loaded(
    records: DataFrame, start: date | None, end: date | None = None
) -> DataFrame:
    """Keep records loaded in ``[start, end)``, pruning partitions if the feed is partitioned by ``load_day``.

    Spark cannot infer that the partition column is derived from the load time, so both columns are filtered.
    """
    filtered = records.filter(loaded_between(start, end))
    if "load_day" in records.columns:
        filtered = filtered.filter(F.col("load_day") >= start) if start else filtered
        filtered = filtered.filter(F.col("load_day") < end) if end else filtered
    return filtered


def filter_lookback(
    df: DataFrame, rules: Rules, time_col: str | None = None
) -> DataFrame:
    """Keep rows whose ``time_col`` (default: load time) is at or after the cutoff. The predicate is pushed down."""
    return (
        df.filter(F.col(time_col) >= F.lit(rules.cutoff))
        if time_col
        else filter_loaded(df, rules.cutoff.date())
    )


def filter_negative_tone(articles: DataFrame, rules: Rules) -> DataFrame:
    return articles.filter(F.col("tone") < rules.threshold)


def filter_has_entities(articles: DataFrame) -> DataFrame:
    """Drop records whose entity lists are both null; an empty list counts as present."""
    return articles.filter(
        F.col("persons").isNotNull() | F.col("organizations").isNotNull()
    )


def filter_has_url(articles: DataFrame) -> DataFrame:
    return articles.filter(F.col("document_identifier").isNotNull())


def negative_records(articles: DataFrame, rules: Rules) -> DataFrame:
    """Return recent records that have a negative tone, a URL and an entity list, with ``tone`` added."""
    recent = filter_has_entities(filter_has_url(filter_lookback(articles, rules)))
    return filter_negative_tone(parse_tone(recent), rules)


def explode_entities(articles: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode each record into one row per distinct ``entity`` it mentions, retaining ``keep_cols``."""
    projected = articles.select(
        *keep_cols,
        F.col("persons").alias("named_1"),
        F.col("organizations").alias("named_2")
    )
    return projected.withColumn(
        "entity", F.explode(extract_entities("named_1", "named_2"))
    ).drop("named_1", "named_2")


def entity_coverage(articles: DataFrame) -> DataFrame:
    """Return each entity's distinct URL count (``n_articles``) and minimum tone (``min_tone``)."""
    return (
        explode_entities(articles, "document_identifier", "tone")
        .groupBy("entity")
        .agg(
            F.count_distinct("document_identifier").alias("n_articles"),
            F.min("tone").alias("min_tone"),
        )
    )
