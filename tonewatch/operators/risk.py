"""Score vendors by the frequency and negativity of their news mentions.

Most functions take hits, as produced by ``vendor_hits``: one row per ``vendor_id`` and URL with its ``tone`` and
``published_at``. Each article therefore counts once per vendor, regardless of how often it was crawled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.articles import published_at, classify_sentiment
from tonewatch.operators.aliases import vendor_aliases, vendor_codes
from tonewatch.operators.articles import filter_has_url, filter_negative_tone
from tonewatch.operators.matching import count_matching_records
from tonewatch.operators.skew import skew_join, top_per_group
from tonewatch.rules import Rules

# Compare scores at this precision so that floating-point summation order cannot break ties.
SCORE_DECIMALS = 6


def risk_score(tone: Column | str = "tone") -> Column:
    """Return the negated sum of tones, which increases with both the number and the negativity of articles."""
    return -F.sum(tone)


def extract_news_hits(news: DataFrame) -> DataFrame:
    """Deduplicate a stored news table to one hit per vendor and URL, including its ``title``."""
    return (
        news.filter(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id", "document_identifier")
        .agg(
            F.min("tone").alias("tone"),
            F.max(published_at()).alias("published_at"),
            F.max("title").alias("title"),
        )
    )


def vendor_risk(hits: DataFrame, vendors: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute risk metrics and any ``extra_aggs`` for every vendor ID. Vendors without hits score 0."""
    scores = hits.groupBy("vendor_id").agg(
        F.count("*").alias("n_articles"),
        F.avg("tone").alias("avg_tone"),
        F.min("tone").alias("min_tone"),
        F.max("published_at").alias("last_seen"),
        risk_score().alias("risk_score"),
        *extra_aggs,
    )
    return (
        vendor_codes(vendors)
        .join(scores, "vendor_id", "left")
        .fillna(0, ["n_articles", "risk_score"])
    )


def vendor_risk_with_evidence(titled_hits: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return ``vendor_risk`` with the URL and title of each vendor's most negative article."""
    worst = F.min(F.struct("tone", "document_identifier", "title"))
    evidence = worst["document_identifier"].alias("worst_url"), worst["title"].alias(
        "worst_title"
    )
    return vendor_risk(titled_hits, vendors, *evidence)


def rank_vendors_by_risk(hits: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` vendors by risk score, with their ``risk_rank``."""
    scores = hits.groupBy("vendor_id").agg(
        F.count("*").alias("n_articles"), risk_score().alias("risk_score")
    )
    sort_key = F.struct(
        (-F.round("risk_score", SCORE_DECIMALS)).alias("place"), *scores.columns
    ).alias("standing")
    top_vendors = scores.select(sort_key).orderBy("standing").limit(limit)
    ranked = top_vendors.agg(
        F.sort_array(F.collect_list("standing")).alias("leaders")
    ).select(F.posexplode("leaders"))
    return ranked.select((F.col("pos") + 1).alias("risk_rank"), "col.*").drop("place")


def with_display_names(top_vendors: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add ``vendor_name`` from each vendor's first watchlist row to the small ``rank_vendors_by_risk`` result."""
    joined = skew_join(watchlist, top_vendors, "vendor_id")
    return joined.groupBy(*top_vendors.columns).agg(
        F.min_by("vendor_name", "watch_id").alias("vendor_name")
    )


def most_negative_articles(hits: DataFrame, limit: int = 5) -> DataFrame:
    """Return each vendor's most negative hits with their ``article_rank``, breaking ties by most recent first."""
    order_by = ["tone", F.desc_nulls_last("published_at"), "document_identifier"]
    return top_per_group(hits, "vendor_id", order_by, limit, "article_rank")


def sentiment_counts(hits: DataFrame, vendors: DataFrame, rules: Rules) -> DataFrame:
    """Count the negative, neutral, positive and unrated hits for every vendor."""
    sentiment = classify_sentiment(F.col("tone"), rules.threshold)
    counts = {
        f"n_{label}": F.count_if(sentiment == label)
        for label in ("negative", "neutral", "positive")
    }
    counts["n_unrated"] = F.count_if(sentiment.isNull())
    vendor_counts = hits.groupBy("vendor_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.try_divide(counts["n_negative"], F.count("tone")).alias("negative_share"),
    )
    return (
        vendor_codes(vendors)
        .join(vendor_counts, "vendor_id", "left")
        .fillna(0, list(counts))
    )


def story_counts(titled_hits: DataFrame) -> DataFrame:
    """Count and score each vendor's stories, deduplicating reprints.

    Reprints are identified by headline: the title without the outlet suffix, normalized for case and whitespace.
    Each article without a headline counts as a separate story.
    """
    headline = F.trim(
        F.regexp_replace(F.lower(F.substring_index("title", "|", 1)), r"\s+", " ")
    )
    fallback_key = F.when(F.col("headline") == "", F.col("document_identifier"))
    stories = (
        titled_hits.withColumn("headline", headline)
        .groupBy("vendor_id", "headline", fallback_key)
        .agg(F.count("*").alias("copies"), F.min("tone").alias("tone"))
    )
    return stories.groupBy("vendor_id").agg(
        F.sum("copies").alias("n_articles"),
        F.count("*").alias("n_stories"),
        F.max("copies").alias("max_copies"),
        risk_score().alias("story_score"),
    )


def compare_tone_to_outlets(
    articles: DataFrame, vendors: DataFrame, rules: Rules
) -> DataFrame:
    """Compare each vendor's mean negative tone with the baseline tone of the outlets that published those records."""
    rated = articles.filter(
        F.col("source_name").isNotNull() & F.col("tone").isNotNull()
    )
    outlet_baselines = rated.groupBy("source_name").agg(
        F.avg("tone").alias("usual_tone")
    )
    negative = filter_negative_tone(filter_has_url(rated), rules)
    per_outlet = (
        count_matching_records(negative, vendor_aliases(vendors), "source_name", "tone")
        .groupBy("vendor_id", "source_name")
        .agg(
            F.sum("n_records").alias("records"),
            F.sum(F.col("tone") * F.col("n_records")).alias("tone_sum"),
        )
    )
    total_records = F.sum("records")
    return (
        skew_join(per_outlet, outlet_baselines, "source_name")
        .groupBy("vendor_id")
        .agg(
            total_records.alias("n_records"),
            F.count("*").alias("n_outlets"),
            (F.sum("tone_sum") / total_records).alias("avg_tone"),
            (F.sum(F.col("usual_tone") * F.col("records")) / total_records).alias(
                "usual_tone"
            ),
            (F.max("records") / total_records).alias("top_outlet_share"),
        )
    )
