"""Jobs that ingest, index and profile the article feed and its metadata."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.articles import to_utc_date
from tonewatch.operators import entities
from tonewatch.operators.feed import LandedFeed, NegativeWindow, store_negative_news
from tonewatch.operators.metadata import merge_arrivals, merge_delivery, stored_metadata
from tonewatch.operators.sketches import tone_quantiles
from tonewatch.plans.shared import JobData, Stored
from tonewatch.rules import Rules
from tonewatch.sources.scratch import releasing_scratch
from tonewatch.sources.tables import TableStore


def build_negative_news(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Filter the feed to recent negative records and write them clustered by their entities."""
    data = JobData(spark, data_dir, rules, replace(stored, negative_table=None))
    return store_negative_news(data.negative_news, TableStore(spark, out_dir))


def ingest_article_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the feed into a table partitioned by load day, quarantine malformed records, and return daily counts.

    The latest partition is reloaded at the end because its records may still have been arriving during the load.
    """
    feed = JobData(spark, data_dir).news_articles
    landed_feed = LandedFeed(TableStore(spark, out_dir))
    landed_feed.load(feed)
    if latest_day := feed.agg(to_utc_date(F.max("partition_time"))).first()[0]:
        landed_feed.load_day(feed, latest_day)
    return landed_feed.daily_counts()


def ingest_feed_day(
    spark: SparkSession, data_dir: str, out_dir: str, day: date
) -> DataFrame:
    """Add or overwrite one load-day partition of the landed feed, and return daily counts from ``day`` onwards."""
    landed_feed = LandedFeed(TableStore(spark, out_dir))
    landed_feed.load_day(JobData(spark, data_dir).news_articles, day)
    return landed_feed.daily_counts(start=day)


def roll_negative_news_window(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = Rules(),
    since: date = date(2025, 1, 15),
    stored: Stored = Stored(),
) -> DataFrame:
    """Advance the negative-news window to the as-of date, expiring old records and adding new ones.

    The table tracks its current as-of date. If the table does not exist, it is first built as of
    ``since``. Returns this run's change counts per load month.
    """
    feed = JobData(spark, data_dir, stored=stored).news_articles
    store = TableStore(spark, out_dir)
    window = NegativeWindow(store)
    window.build(feed, replace(rules, as_of=min(since, rules.as_of)))
    return store.report("window_movement", window.advance_counting(feed, rules))


def merge_article_meta(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a metadata batch into the table of current titles. The merge is idempotent and order-independent."""
    table = stored_metadata(TableStore(spark, out_dir))
    merge_delivery(table, JobData(spark, data_dir).article_meta)
    return table.read()


@releasing_scratch()
def changed_article_meta(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the metadata received since the last run and return the URLs whose current record changed.

    Previously merged files are skipped, and a run with no new data writes nothing to the table.
    """
    store = TableStore(spark, out_dir)
    table = stored_metadata(store)
    version = table.version()
    merge_arrivals(store, JobData(spark, data_dir).article_meta)
    return store.report(
        "changed_article_meta", table.look_up(table.changed_keys(since=version))
    )


def build_entity_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index all records by the persons and organizations they mention, and return a summary per entity."""
    entries = entities.build_index_entries(JobData(spark, data_dir).toned_articles)
    return entities.index_summary(
        TableStore(spark, out_dir).save("entity_index", entities.cluster_index(entries))
    )


def look_up_entity(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Query the stored entity index for records that mention the given person or organization."""
    return entities.look_up(
        spark.read.parquet(TableStore(spark, out_dir).path("entity_index")), name
    )


def approx_tone_quantiles(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Compute approximate tone quantiles per outlet for comparison with the negative threshold."""
    return tone_quantiles(JobData(spark, data_dir).toned_articles, rules)


def approx_frequent_entities(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Find the most frequent entities in the negative news and flag those on the watchlist."""
    data = JobData(spark, data_dir, rules)
    return entities.frequent_entities(data.negative_news, data.vendors)
