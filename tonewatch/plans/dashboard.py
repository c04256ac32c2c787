"""Jobs that build the dashboard datasets, including the end-to-end pipeline from a raw vendor list."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.operators import dashboard, risk
from tonewatch.operators.aliases import add_aliases, build_aliases
from tonewatch.operators.metadata import enrich_articles
from tonewatch.operators.screening import Screening
from tonewatch.plans.names import prepare_reviewed_vendors
from tonewatch.plans.shared import JobData, Stored
from tonewatch.rules import Rules
from tonewatch.sources import schemas
from tonewatch.sources.scratch import releasing_scratch
from tonewatch.sources.tables import TableStore


@releasing_scratch()
def export_news_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Export the news as a flat nine-column CSV, overwriting any previous export, and read it back."""
    data = JobData(spark, data_dir, rules, stored)
    return dashboard.export_report(data.news, TableStore(spark, out_dir))


@releasing_scratch()
def dashboard_cube(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Write a cube of news aggregates by source system, year and language."""
    data = JobData(spark, data_dir, rules, stored)
    cube = dashboard.news_cube(data.news)
    return TableStore(spark, out_dir).save("dashboard_summary", cube)


def vendor_language_coverage(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Aggregate each vendor's negative news by language to show what an English-only search would miss."""
    data = JobData(spark, data_dir, rules, stored)
    return dashboard.language_breakdown(enrich_articles(data.hits, data.titles))


@releasing_scratch()
def vendor_list_to_risk_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = Rules(),
) -> DataFrame:
    """Run the full pipeline: prepare the raw vendor list, filter the feed, screen, enrich, export and score.

    Each step overwrites its output table and the next step reads it, so an interrupted job is safe to rerun.
    """
    data = JobData(spark, data_dir, rules)
    store = TableStore(spark, out_dir)
    prepared = prepare_reviewed_vendors(spark, data_dir, store.folder)
    aliases = add_aliases(
        build_aliases(prepared.withColumnRenamed("vendor_no", "watch_id")),
        data.extra_aliases,
    )
    vendors = store.save("vendor_aliases", aliases)

    negative_news = store.table("negative_news", schemas.NEGATIVE_NEWS)
    negative_news.replace(data.negative_news)
    screening = Screening(store)
    screening.refresh(vendors, negative_news.read(), data.titles)
    news = screening.read_news()
    dashboard.export_report(news, store)
    return store.save(
        "vendor_risk",
        risk.vendor_risk_with_evidence(risk.extract_news_hits(news), vendors),
    )
