"""Jobs that propagate changes, such as reviews or new days, through the stored tables to the report and risk table."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.operators.aliases import add_aliases, build_aliases
from tonewatch.operators.dashboard import export_report
from tonewatch.operators.dismissals import Dismissals
from tonewatch.operators.feed import NegativeWindow
from tonewatch.operators.metadata import merge_arrivals, merge_delivery, stored_metadata
from tonewatch.operators.news_changes import ReportedNews
from tonewatch.operators.numbering import require_unique_ids
from tonewatch.operators.report_deliveries import ReportDeliveries
from tonewatch.operators.risk import extract_news_hits, vendor_risk
from tonewatch.operators.risk_ledger import RiskLedger, score_changes
from tonewatch.operators.rolling_news import RollingNews
from tonewatch.operators.screening import Screening
from tonewatch.operators.skew import skew_join
from tonewatch.plans.feed import build_negative_news
from tonewatch.plans.shared import JobData, Stored
from tonewatch.plans.watchlist import compute_watchlist_changes, get_watchlist_table
from tonewatch.rules import Rules, start_of_day_utc
from tonewatch.sources.catalog import load_vendor_csv, get_namespace, read_watchlist
from tonewatch.sources.scratch import materialize, releasing_scratch
from tonewatch.sources.tables import TableStore
from tonewatch.sources.versioned import Table


@releasing_scratch()
def review_cycle_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    csv_path: str,
    out_dir: str | None = None,
    rules: Rules = Rules(),
) -> DataFrame:
    """Load and screen a vendor CSV, then apply corrections and extra aliases and rescreen the changed vendors.

    The feed is read once, into the negative-news table. After each stage ('loaded' and 'reviewed'), the report and
    the risk table are rewritten from the stored news. Returns a summary of both per vendor and stage.
    """
    data = JobData(spark, data_dir, rules)
    store = TableStore(spark, out_dir)
    namespace = get_namespace(store.folder)
    load_vendor_csv(
        spark, csv_path, namespace, "loaded_vendors", "overwrite", store.path(namespace)
    )
    loaded = read_watchlist(spark, f"{namespace}.loaded_vendors")
    negative_news = build_negative_news(spark, data_dir, store.folder, rules)
    titles = materialize(data.titles)
    screening = Screening(store)
    screening.refresh(build_aliases(loaded), negative_news, titles)
    loaded_summary = _publish_stage("loaded", screening.read_news(), loaded, store)

    watchlist = get_watchlist_table(store)
    watchlist.replace(loaded)
    watchlist.upsert(compute_watchlist_changes(loaded, data, store))
    vendors = store.save(
        "vendor_aliases",
        add_aliases(build_aliases(watchlist.read()), data.extra_aliases),
    )
    screening.reopen(
        materialize(
            vendors.join(
                build_aliases(loaded), ["watch_id", "vendor_names"], "left_anti"
            )
        )
    )
    screening.resume(vendors, negative_news, titles)
    return loaded_summary.union(
        _publish_stage("reviewed", screening.read_news(), vendors, store)
    )


@releasing_scratch()
def advance_stored_screening(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = Rules(),
    since: date = date(2025, 1, 15),
    stored: Stored = Stored(),
    with_reviews: bool = False,
    changes_only: bool = False,
) -> DataFrame:
    """Incrementally update the stored news, report and risk table to the as-of date, screening only new records.

    Missing tables are first initialized as of ``since``. A vendor row that was added or changed since the last run
    starts without news and is screened against all stored years; a removed vendor row has its news deleted.
    The report and the risk table exclude hits dismissed by the stored verdicts, and ``with_reviews`` first merges
    ``mention_reviews`` into those verdicts. Returns the news change counts and risk score for each vendor row.

    With ``changes_only``, neither is fully rewritten: report changes are exported as a batch to
    ``rolling_news_changes``, and only the affected vendors are rescored, in ``rolling_news_risk``.
    """
    data = JobData(spark, data_dir, rules, stored)
    store = TableStore(spark, out_dir)
    require_unique_ids(data.watchlist, "watch_id")
    window = NegativeWindow(store)
    metadata = stored_metadata(store)
    news = RollingNews(store)
    if is_first_run := news.reached.get() is None:
        initial = replace(rules, as_of=min(since, rules.as_of))
        window.build(data.news_articles, initial)
        merge_delivery(
            metadata,
            data.article_meta.filter(
                F.col("seen_at") < F.lit(start_of_day_utc(initial.as_of))
            ),
        )
        news.build(data.vendors, window, metadata, initial)

    window.advance(data.news_articles, rules)
    if is_first_run or news.reached.due_since(rules.as_of):
        merge_arrivals(store, data.article_meta)
    change_counts = news.advance(data.vendors, window, metadata, rules)
    dismissals = Dismissals(store)
    if with_reviews:
        dismissals.record(data.mention_reviews)
    if changes_only:
        ReportDeliveries(store, news.table).deliver()
        ledger = RiskLedger(store, news.table)
        ledger.refresh(data.vendors)
        scores = ledger.scores.read()
    else:
        reported_news = dismissals.undismissed(news.read())
        export_report(reported_news, store)
        scores = _save_vendor_risk(reported_news, data.vendors, store)

    df = (
        data.watchlist.select("watch_id", "vendor_id")
        .join(change_counts, "watch_id", "left")
        .fillna(0)
    )
    return store.report(
        "news_movement",
        skew_join(df, scores.select("vendor_id", "risk_score"), "vendor_id", "left"),
    )


@releasing_scratch()
def backfill_feed_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    first_day: date,
    last_day: date,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Backfill late-arriving or corrected load dates into the tables of the daily incremental job.

    The incremental job never reprocesses past dates. Pass the same rules to both jobs. The tables keep their current
    watermark, and an interrupted backfill can be rerun. The report and scores are updated by the next incremental run.
    Returns each vendor row's news count for the date range, before and after the backfill.
    """
    if last_day < first_day:
        raise ValueError(f"{last_day} is before {first_day}")
    store = TableStore(spark, out_dir)
    window = NegativeWindow(store)
    news = RollingNews(store)
    if (watermark := news.reached.get()) is None or watermark != window.reached.get():
        raise ValueError(f"{store.folder} has no finished advance to fill in")
    rules = replace(rules, as_of=watermark)
    date_range = (first_day, last_day + timedelta(days=1))
    window.reload(
        JobData(spark, data_dir, rules, stored).news_articles, rules, *date_range
    )
    return store.report(
        "backfill",
        news.rescreen_days(window, stored_metadata(store), rules, *date_range),
    )


@releasing_scratch()
def apply_mention_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Dismiss false-positive name matches, restore those whose dismissal was reversed, and score the remaining news.

    Run this whenever ``mention_reviews`` has new reviews. Verdicts are stored without rewriting the news and are
    applied on read, so they also apply after later screenings. Returns a review summary per vendor.
    """
    data = JobData(spark, data_dir, rules, stored)
    return settle_mentions(
        data.mention_reviews, data.vendors, TableStore(spark, out_dir)
    )


@releasing_scratch()
def refresh_risk_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    stored: Stored = Stored(),
    rolling: bool = False,
) -> DataFrame:
    """Rescore only the vendors whose stored news or verdicts changed, and list those whose results differ.

    Scores are stored in ``news_risk`` or, with ``rolling``, in ``rolling_news_risk`` for the daily incremental job's
    news. Returns the article count and score before and after; null where the vendor was not listed.
    """
    store = TableStore(spark, out_dir)
    ledger = RiskLedger(store, _get_news_table(store, rolling))
    previous_scores = ledger.scores.read()
    ledger.refresh(JobData(spark, data_dir, stored=stored).watchlist)
    return score_changes(previous_scores, ledger.scores.read())


@releasing_scratch()
def explain_risk_changes(
    spark: SparkSession, out_dir: str, since: int | None = None, rolling: bool = False
) -> DataFrame:
    """Attribute risk score changes to articles that were added, removed, dismissed or restored, or changed tone.

    Covers the last ``refresh_risk_scores`` run that detected a change, or all runs after score version ``since``. For
    a vendor that was listed throughout, the ``score_change`` values of its articles sum to its total score change.
    """
    store = TableStore(spark, out_dir)
    ledger = RiskLedger(store, _get_news_table(store, rolling))
    if not ledger.scores.exists():
        raise FileNotFoundError(
            f"there are no scores at {ledger.scores.path}; refresh them first"
        )
    versions = (
        ledger.previous_refresh() if since is None else since
    ), ledger.scores.version()
    changed_hits = ReportedNews(store, ledger.news).moved_hits(
        *map(ledger.computed_from, versions)
    )
    return store.report("risk_changes", changed_hits)


@releasing_scratch()
def export_news_changes(
    spark: SparkSession, out_dir: str, rolling: bool = False
) -> DataFrame:
    """Export the report rows added or removed since the last incremental export to the next numbered CSV directory.

    The directories are under ``news_changes`` or, with ``rolling``, under ``rolling_news_changes``. Summing
    ``n_change`` across them gives each row's number of occurrences in the report. Returns the newly exported rows.
    """
    store = TableStore(spark, out_dir)
    return ReportDeliveries(store, _get_news_table(store, rolling)).deliver()


def settle_mentions(
    reviews: DataFrame, vendors: DataFrame, store: TableStore
) -> DataFrame:
    """Apply a batch of mention reviews to the stored news and risk table."""
    screening = Screening(store)
    dismissals = Dismissals(store)
    if not screening.news.exists():
        raise FileNotFoundError(
            f"there is no news at {screening.news.path}; screen the vendors first"
        )
    dismissals.record(reviews)
    _save_vendor_risk(screening.read_news(), vendors, store)
    return dismissals.summary(screening.news.read())


def _get_news_table(store: TableStore, rolling: bool) -> Table:
    news = RollingNews(store).table if rolling else Screening(store).news
    if not news.exists():
        raise FileNotFoundError(
            f"there is no news at {news.path}; screen the vendors first"
        )
    return news


def _save_vendor_risk(
    news: DataFrame, vendors: DataFrame, store: TableStore
) -> DataFrame:
    return store.save("vendor_risk", vendor_risk(extract_news_hits(news), vendors))


def _publish_stage(
    stage: str, news: DataFrame, vendors: DataFrame, store: TableStore
) -> DataFrame:
    """Rewrite the report and the risk table, and save a per-vendor summary for the stage."""
    by_vendor = export_report(news, store).groupBy("vendor_id")
    counts = by_vendor.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("title") != "").alias("n_titled"),
        F.max("vendor_names").alias("vendor_names"),
    )
    joined = (
        _save_vendor_risk(news, vendors, store)
        .join(counts, "vendor_id", "left")
        .fillna(0, ["n_rows", "n_titled"])
    )
    summary = joined.select(
        F.lit(stage).alias("stage"),
        *counts.columns,
        "n_articles",
        "last_seen",
        "risk_score",
    )
    return store.report(f"{stage}_stage", summary)
