"""Jobs that screen the watchlist against negative news and maintain the news table."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.operators.aliases import escape_aliases, row_aliases
from tonewatch.operators.feed import LandedFeed
from tonewatch.operators.mention_index import MentionIndex
from tonewatch.operators.metadata import enrich_per_sighting
from tonewatch.operators.numbering import assign_batches, require_unique_ids
from tonewatch.operators.patterns import match_patterns
from tonewatch.operators.reconciling import reconcile
from tonewatch.operators.screening import (
    BATCH_SIZE,
    Screening,
    ScreeningPass,
    news_counts,
    diff_news_counts,
    next_batch,
    summarize_progress,
)
from tonewatch.operators.skew import skew_join
from tonewatch.plans.feed import build_negative_news
from tonewatch.plans.shared import JobData, Stored
from tonewatch.plans.watchlist import mark_changed, compute_watchlist_changes
from tonewatch.rules import Rules
from tonewatch.sources import schemas
from tonewatch.sources.scratch import materialize, releasing_scratch, staged
from tonewatch.sources.tables import TableStore


@releasing_scratch()
def screen_vendors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Rebuild the news table with each vendor's recent negative articles, including title and language.

    Null or duplicate IDs are rejected. Every vendor row is logged, whether or not it matched.
    """
    data = JobData(spark, data_dir, rules, stored)
    screening = Screening(TableStore(spark, out_dir))
    screening.refresh(data.vendors, data.negative_news, data.titles)
    return screening.read_news().drop("watch_id")


def refresh_from_landed_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Rebuild the negative news table from the daily landed feed, then rebuild the news table from it.

    Reads ``feed_table`` if set, otherwise the landed feed in the output directory. Days before the cutoff are pruned.
    Each table stays readable until its replacement is complete, so the job is safe to rerun after a failure.
    """
    store = TableStore(spark, out_dir)
    feed_table = stored.feed_table or LandedFeed(store).articles.table.path
    build_negative_news(spark, data_dir, out_dir, rules, Stored(feed_table=feed_table))
    return screen_vendors(
        spark,
        data_dir,
        out_dir,
        rules,
        replace(stored, negative_table=store.path("negative_news")),
    )


@releasing_scratch()
def screen_vendors_literal(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Rebuild the news table using SQL LIKE semantics, for comparison with LIKE-based reports.

    Aliases are treated as patterns and stored escaped. A record never matches if either entity list is null.
    Each match yields one row per recent sighting of its URL, and is dropped if the URL has only old sightings.
    """
    data = JobData(spark, data_dir, rules, stored)
    store = TableStore(spark, out_dir)
    require_unique_ids(data.watchlist, "watch_id")
    screening = Screening(store)
    screening.reset()
    screening_pass = ScreeningPass(0, store.save("vendor_batch", data.vendors))

    articles = data.negative_news.filter(
        F.col("persons").isNotNull() & F.col("organizations").isNotNull()
    )
    matches = match_patterns(articles, escape_aliases(screening_pass.vendors))
    screening.news.append(
        screening_pass.mark(
            matches.withColumn("vendor_names", F.sort_array("escaped_names"))
        )
    )
    screening.news.replace(
        enrich_per_sighting(
            screening.news.read().drop("title", "lang"), data.article_meta, rules
        )
    )
    screening.log_wave(screening_pass)
    return screening.read_news().drop("watch_id")


@releasing_scratch()
def screen_pending_vendors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Resume an interrupted screening: append news for the vendors missing from the log, then log them.

    The stored log is seeded from the input log. A second run verifies that no vendors are still pending.
    """
    data = JobData(spark, data_dir, rules, stored)
    screening = Screening(TableStore(spark, out_dir))
    screening.adopt_log(data.screened_log)
    screening.resume(data.vendors, data.negative_news, data.titles)
    if screening.resume(data.vendors, data.negative_news, data.titles):
        raise RuntimeError("vendors were reopened while they were being screened")
    return screening.read_news()


@releasing_scratch()
def screen_batches_with_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = Rules(),
    waves: int = 2,
    stored: Stored = Stored(),
) -> DataFrame:
    """Screen the watchlist in logged batches, simulating a crash and recovering from the stored tables.

    The crash occurs after the first pass is written but before it is logged. ``waves`` is the number of passes over
    the negative news. Returns a summary of the stored data per vendor row, to check for lost or duplicate rows.
    """
    data = JobData(spark, data_dir, rules, stored)
    store = TableStore(spark, out_dir)
    require_unique_ids(data.watchlist, "watch_id")
    vendors = assign_batches(data.vendors, ["watch_id"], BATCH_SIZE)
    batches_per_pass = max(1, math.ceil(vendors.count() / BATCH_SIZE / waves))
    records = data.negative_news.select(
        *schemas.get_column_names(schemas.NEGATIVE_NEWS)
    )
    with staged(records) as negative_news, staged(data.titles) as titles:
        interrupted = Screening(store)
        interrupted.reset()
        if first_pass := interrupted.next_wave(vendors, batches_per_pass):
            interrupted.store_wave(first_pass, negative_news, titles)

        restarted = Screening(store)
        restarted.resume(vendors, negative_news, titles, batches_per_pass)
    return store.report(
        "holdings", restarted.holdings(vendors.select("watch_id", "batch_no"))
    )


@releasing_scratch()
def rescreen_corrected_vendors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
    indexed: bool = False,
) -> DataFrame:
    """Replace the stored news for vendors whose names were corrected, leaving all other news unchanged.

    Pending vendors are screened first. With ``indexed``, corrected names are looked up in the output directory's
    indexes to avoid a full scan of the feeds. Returns the added and removed news counts per vendor row.
    """
    data = JobData(spark, data_dir, rules, stored)
    store = TableStore(spark, out_dir)
    screening = Screening(store)
    screening.resume(data.vendors, data.negative_news, data.titles)

    changes = compute_watchlist_changes(data.watchlist, data, store)
    counts_before = materialize(news_counts(screening.read_news(), changes))
    corrected_vendors = data.with_aliases(changes)
    feeds = (
        data.indexed_in(store).about(corrected_vendors)
        if indexed
        else (data.negative_news, data.titles)
    )
    screening.reopen(changes)
    screening.resume(corrected_vendors, *feeds)

    count_diff = diff_news_counts(
        counts_before, news_counts(screening.read_news(), changes)
    )
    vendor_rows = mark_changed(data.watchlist.select("watch_id"), changes)
    return store.report(
        "rescreening", vendor_rows.join(count_diff, "watch_id", "left").fillna(0)
    )


@releasing_scratch()
def reconcile_stored_news(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
    dry_run: bool = False,
) -> DataFrame:
    """Reconcile the stored news with a full screening, rewriting only the vendor rows and URLs that differ.

    Detects drift that no log captures: edited names, late or withdrawn articles, new titles and rule changes. Returns
    the missing and stale news counts per affected vendor row. With ``dry_run``, drift is reported but not repaired.
    """
    data = JobData(spark, data_dir, rules, stored)
    store = TableStore(spark, out_dir)
    drift = reconcile(
        Screening(store),
        data.vendors,
        data.negative_news,
        data.titles,
        repair=not dry_run,
    )
    sum_exprs = (
        F.sum(col_name).alias(col_name) for col_name in ("n_missing", "n_stale")
    )
    return store.report(
        "news_drift",
        drift.groupBy("watch_id").agg(F.count("*").alias("n_urls"), *sum_exprs),
    )


def remove_unlisted_vendors(
    spark: SparkSession, data_dir: str, out_dir: str, stored: Stored = Stored()
) -> DataFrame:
    """Delete stored news and log entries for vendor rows no longer on the watchlist, without rewriting other data.

    Returns the number of news rows deleted per vendor row.
    """
    watchlist = JobData(spark, data_dir, stored=stored).watchlist
    screening = Screening(TableStore(spark, out_dir))
    counts_before = (
        screening.news.read()
        .groupBy("watch_id", "vendor_id")
        .agg(F.count("*").alias("n_removed"))
    )
    screening.keep_only(watchlist)
    return counts_before.join(watchlist, "watch_id", "left_anti")


def screening_progress(
    spark: SparkSession, data_dir: str, stored: Stored = Stored()
) -> DataFrame:
    """Count pending vendors and reconcile the screening log with the watchlist."""
    data = JobData(spark, data_dir, stored=stored)
    return summarize_progress(data.watchlist, data.screened_log)


def next_vendor_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = BATCH_SIZE,
    stored: Stored = Stored(),
) -> DataFrame:
    """Write the next batch of pending vendors, with their aliases, to the batch table."""
    data = JobData(spark, data_dir, stored=stored)
    batch = next_batch(data.watchlist, data.screened_log, size)
    return TableStore(spark, out_dir).save("vendor_batch", data.with_aliases(batch))


@releasing_scratch()
def look_up_vendor_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = Rules(),
    size: int = BATCH_SIZE,
    stored: Stored = Stored(),
) -> DataFrame:
    """Look up negative articles for the next batch of pending vendors in an index, avoiding a full scan.

    The index is built on the first run and then updated incrementally from new files. Returns one row per vendor
    row and URL, with the minimum tone. The screening log is not updated.
    """
    data = JobData(spark, data_dir, rules, stored)
    store = TableStore(spark, out_dir)
    batch = next_vendor_batch(spark, data_dir, store.folder, size, stored)
    hits = MentionIndex(store, rules).look_up(
        row_aliases(batch, "vendor_id"), data.negative_news
    )
    return store.report("batch_hits", hits)


@releasing_scratch()
def screen_next_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = Rules(),
    size: int = BATCH_SIZE,
    stored: Stored = Stored(),
) -> DataFrame:
    """Screen the next batch of pending vendors, append their news and log them, using indexes to avoid a full scan.

    The first run builds the indexes and seeds the stored log from the input log. Returns the batch's news.
    """
    data = JobData(spark, data_dir, rules, stored)
    store = TableStore(spark, out_dir)
    require_unique_ids(data.watchlist, "watch_id")
    screening = Screening(store)
    screening.adopt_log(data.screened_log)
    batch = store.save(
        "vendor_batch",
        data.with_aliases(next_batch(data.watchlist, screening.log.read(), size)),
    )
    screening.resume(batch, *data.indexed_in(store).about(batch))
    return store.report(
        "batch_news", skew_join(screening.read_news(), batch, "watch_id", "left_semi")
    )
