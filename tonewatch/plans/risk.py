"""Jobs that score vendor risk and collect evidence for due diligence."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.operators import risk
from tonewatch.operators.articles import filter_has_url, filter_lookback
from tonewatch.operators.entities import associated_persons
from tonewatch.operators.matching import vendor_hits
from tonewatch.operators.metadata import enrich_articles
from tonewatch.operators.sketches import merge_yearly_sketches, build_yearly_sketches
from tonewatch.plans.shared import JobData, Stored
from tonewatch.rules import Rules
from tonewatch.sources.scratch import releasing_scratch
from tonewatch.sources.tables import TableStore


@releasing_scratch()
def vendor_risk_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Score every vendor by the frequency and tone of its negative mentions, and write the risk table."""
    data = JobData(spark, data_dir, rules, stored)
    return TableStore(spark, out_dir).save(
        "vendor_risk", risk.vendor_risk(data.hits, data.vendors)
    )


def top_risk_vendors(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    limit: int = 20,
    stored: Stored = Stored(),
) -> DataFrame:
    """Return the vendors with the highest risk scores."""
    data = JobData(spark, data_dir, rules, stored)
    top_vendors = risk.with_display_names(
        risk.rank_vendors_by_risk(data.hits, limit), data.watchlist
    )
    return top_vendors.select(
        "risk_rank", "vendor_id", "vendor_name", "n_articles", "risk_score"
    )


def vendor_sentiment_mix(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Count recent positive, neutral and negative articles per vendor."""
    data = JobData(spark, data_dir, rules, stored)
    recent_articles = filter_has_url(filter_lookback(data.toned_articles, rules))
    return risk.sentiment_counts(
        vendor_hits(recent_articles, data.vendors), data.vendors, rules
    )


def vendor_worst_articles(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    limit: int = 5,
    stored: Stored = Stored(),
) -> DataFrame:
    """List each vendor's most negative articles, with their titles."""
    data = JobData(spark, data_dir, rules, stored)
    ranked_articles = enrich_articles(
        risk.most_negative_articles(data.hits, limit), data.titles
    )
    return ranked_articles.select(
        "vendor_id",
        "article_rank",
        "document_identifier",
        "tone",
        "published_at",
        "title",
        "lang",
    )


def vendor_story_counts(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Count and score each vendor's negative stories, deduplicating reprints across outlets."""
    data = JobData(spark, data_dir, rules, stored)
    return risk.story_counts(enrich_articles(data.hits, data.titles))


def outlet_adjusted_tone(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Compare each vendor's negative coverage with the baseline tone of the outlets that published it."""
    data = JobData(spark, data_dir, rules, stored)
    return risk.compare_tone_to_outlets(
        filter_lookback(data.toned_articles, rules), data.vendors, rules
    )


def vendor_associated_persons(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    limit: int = 5,
    stored: Stored = Stored(),
) -> DataFrame:
    """Return the people mentioned most often in each vendor's negative news."""
    data = JobData(spark, data_dir, rules, stored)
    persons = associated_persons(data.negative_news, data.vendors, limit)
    return persons.select("vendor_id", "person_rank", "person", "n_articles")


@releasing_scratch()
def approx_vendor_reach(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stored: Stored = Stored(),
) -> DataFrame:
    """Estimate distinct article and outlet counts per vendor from stored yearly sketches."""
    data = JobData(spark, data_dir, stored=stored)
    sketches = build_yearly_sketches(filter_has_url(data.news_articles), data.vendors)
    return merge_yearly_sketches(
        TableStore(spark, out_dir).save("vendor_reach_sketches", sketches)
    )
