"""Streaming jobs that read Parquet files as they arrive in the ``inbox`` directory.

Without an ``interval``, a job processes the files received since its last run and returns the output table. With a
trigger interval such as '5 minutes', it runs continuously. Checkpoints are stored in ``out_dir``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tonewatch.plans.shared import JobData, Stored
from tonewatch.rules import Rules
from tonewatch.sources import schemas
from tonewatch.sources.folders import read_folder
from tonewatch.sources.scratch import releasing_scratch
from tonewatch.sources.tables import TableStore
from tonewatch.streaming import articles, vendors
from tonewatch.streaming.base import Stream, read_parquet_stream


def _run_stream(stream: Stream, interval: str | None) -> DataFrame:
    if interval:
        stream.follow(interval).awaitTermination()
    else:
        stream.catch_up()
    return stream.read()


def follow_negative_news(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    rules: Rules = Rules(),
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the negative-news table from the article stream."""
    feed = read_parquet_stream(spark, inbox, schemas.NEWS_ARTICLES)
    return _run_stream(
        articles.negative_news(feed, TableStore(spark, out_dir), rules), interval
    )


def follow_enriched_news(
    spark: SparkSession,
    inbox: str,
    meta_inbox: str,
    out_dir: str,
    rules: Rules = Rules(),
    interval: str | None = None,
) -> DataFrame:
    """Join the article and metadata streams, allowing unbounded lag between them."""
    feed = read_parquet_stream(spark, inbox, schemas.NEWS_ARTICLES)
    meta = read_parquet_stream(spark, meta_inbox, schemas.ARTICLE_META)
    return _run_stream(
        articles.enriched_news(feed, meta, TableStore(spark, out_dir), rules), interval
    )


@releasing_scratch()
def follow_vendor_alerts(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    out_dir: str,
    rules: Rules = Rules(),
    interval: str | None = None,
    stored: Stored = Stored(),
) -> DataFrame:
    """Emit exactly one alert when a negative article mentions a vendor on the watchlist."""
    data = JobData(spark, data_dir, rules, stored)
    feed = read_parquet_stream(spark, inbox, schemas.NEWS_ARTICLES)
    read_inbox = partial(read_folder, spark, inbox, schemas.NEWS_ARTICLES)
    return _run_stream(
        articles.vendor_alerts(
            feed, data.vendors, TableStore(spark, out_dir), rules, read_inbox
        ),
        interval,
    )


@releasing_scratch()
def follow_daily_tone(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    out_dir: str,
    rules: Rules = Rules(),
    interval: str | None = None,
    stored: Stored = Stored(),
) -> DataFrame:
    """Maintain daily mention counts and tone per vendor, updating past days for late-arriving articles."""
    data = JobData(spark, data_dir, rules, stored)
    feed = read_parquet_stream(spark, inbox, schemas.NEWS_ARTICLES)
    return _run_stream(
        articles.daily_tone(feed, data.vendors, TableStore(spark, out_dir), rules),
        interval,
    )


@releasing_scratch()
def follow_vendor_risk(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    out_dir: str,
    rules: Rules = Rules(),
    interval: str | None = None,
    stored: Stored = Stored(),
) -> DataFrame:
    """Update vendor risk scores as articles arrive."""
    data = JobData(spark, data_dir, rules, stored)
    feed = read_parquet_stream(spark, inbox, schemas.NEWS_ARTICLES)
    read_inbox = partial(read_folder, spark, inbox, schemas.NEWS_ARTICLES)
    return _run_stream(
        articles.vendor_risk(
            feed, data.vendors, TableStore(spark, out_dir), rules, read_inbox
        ),
        interval,
    )


def follow_vendor_files(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    out_dir: str,
    rules: Rules = Rules(),
    interval: str | None = None,
    stored: Stored = Stored(),
) -> DataFrame:
    """Prepare each vendor file as it arrives and screen it against the stored negative news."""
    data = JobData(spark, data_dir, rules, stored)
    files = read_parquet_stream(spark, inbox, schemas.VENDOR_FILES)
    stream = vendors.screen_new_vendors(
        files,
        data.read_negative_news,
        data.translations,
        data.spellings(),
        TableStore(spark, out_dir),
        rules,
    )
    return _run_stream(stream, interval)
