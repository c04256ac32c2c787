"""Enrich articles with a title and language from the metadata feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.articles import to_utc_date
from tonewatch.functions.text import null_to_empty
from tonewatch.operators.articles import filter_lookback
from tonewatch.operators.skew import fan_out_join, salted_lookup, skew_join
from tonewatch.rules import Rules
from tonewatch.sources import schemas
from tonewatch.sources.arrivals import list_source_files, filter_by_source_files
from tonewatch.sources.keyed import KeyedTable
from tonewatch.sources.scratch import materialize, releasing_scratch
from tonewatch.sources.tables import TableStore

SIGHTING_COLUMNS = ("seen_at", "title", "lang")


def sighting() -> Column:
    """Pack a metadata record into a struct. The maximum per URL is the latest record, regardless of arrival order."""
    return F.struct(
        "seen_at",
        null_to_empty("title").alias("title"),
        null_to_empty("lang").alias("lang"),
    )


def _latest_sighting_aggs() -> list[Column]:
    return [F.max(sighting())[column].alias(column) for column in SIGHTING_COLUMNS]


def get_latest_metadata(meta: DataFrame) -> DataFrame:
    """Return the latest metadata record for each URL."""
    return (
        meta.filter(F.col("url").isNotNull())
        .groupBy("url")
        .agg(*_latest_sighting_aggs())
    )


def recent_titles(meta: DataFrame, rules: Rules) -> DataFrame:
    """Return the latest ``title`` and ``lang`` for each ``document_identifier`` seen since the cutoff."""
    latest_meta = get_latest_metadata(filter_lookback(meta, rules, "seen_at"))
    return latest_meta.select(
        F.col("url").alias("document_identifier"), "title", "lang"
    )


def dated_titles(latest_meta: DataFrame, rules: Rules) -> DataFrame:
    """Like ``recent_titles``, but takes one row per URL and adds the UTC date of ``seen_at`` as ``title_seen_on``.

    Parquet keeps min/max statistics for data skipping on date columns, but not on timestamps as Spark writes them.
    """
    url = F.col("url").alias("document_identifier")
    seen_date = to_utc_date("seen_at").alias("title_seen_on")
    return filter_lookback(latest_meta, rules, "seen_at").select(
        url, "title", "lang", seen_date
    )


def enrich_articles(articles: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``title`` and ``lang`` by URL, defaulting both to '' when missing."""
    return salted_lookup(articles, titles, "document_identifier").fillna(
        "", ["title", "lang"]
    )


def enrich_per_sighting(
    stored_news: DataFrame, meta: DataFrame, rules: Rules
) -> DataFrame:
    """Join each stored row to every recent metadata record for its URL.

    Rows with no metadata are kept once with an empty title; rows with only stale or undated metadata are dropped.
    """
    meta = meta.withColumnRenamed("url", "document_identifier")
    recent_meta = filter_lookback(meta, rules, "seen_at").drop("seen_at")
    stale_meta = meta.filter(
        F.col("seen_at").isNull() | (F.col("seen_at") < F.lit(rules.cutoff))
    )
    stale_urls = (
        stale_meta.select("document_identifier")
        .distinct()
        .withColumn("stale", F.lit(True))
    )
    combined_meta = recent_meta.unionByName(stale_urls, allowMissingColumns=True)
    matched_meta = skew_join(
        combined_meta,
        stored_news.select("document_identifier").distinct(),
        "document_identifier",
        "left_semi",
    )
    enriched = fan_out_join(
        stored_news, materialize(matched_meta), "document_identifier", "left"
    ).fillna("", ["title", "lang"])
    return enriched.filter(F.col("stale").isNull()).drop("stale")


def stored_metadata(store: TableStore) -> KeyedTable:
    """Return the table of the latest metadata per URL. An older record never overwrites a newer one."""
    return store.keyed_table(
        "article_meta", schemas.ARTICLE_META, ["url"], combine=_latest_sighting_aggs()
    )


def merge_delivery(table: KeyedTable, batch: DataFrame) -> None:
    """Upsert a batch of metadata into the ``stored_metadata`` table without reading the table."""
    table.upsert(get_latest_metadata(batch))


@releasing_scratch()
def merge_arrivals(store: TableStore, meta: DataFrame) -> None:
    """Incrementally upsert a growing metadata feed, which must be read directly from files, into the stored metadata.

    Previously merged files are skipped. Only records that supersede the stored one are written, so the table's
    change feed contains exactly the URLs whose latest metadata has changed.
    """
    table = stored_metadata(store)
    merged_files = store.table("article_meta_files", "file bigint")
    new_files = materialize(
        list_source_files(meta).join(merged_files.read(), "file", "left_anti")
    )
    if new_records := filter_by_source_files(meta, new_files):
        incoming = materialize(get_latest_metadata(new_records))
        existing = table.look_up(incoming).select("url", sighting().alias("known"))
        table.upsert(
            incoming.join(existing, "url", "left").filter(
                F.isnull("known") | (sighting() > F.col("known"))
            )
        )
        merged_files.append(new_files)
