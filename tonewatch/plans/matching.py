"""Jobs that match vendors to news using broader or stricter criteria than standard screening."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.aliases import build_search_keys
from tonewatch.functions.articles import extract_entities
from tonewatch.operators import near_matches
from tonewatch.operators.articles import (
    entity_coverage,
    filter_has_url,
    label_sentiment,
)
from tonewatch.operators.matching import match_mentions
from tonewatch.operators.metadata import enrich_articles
from tonewatch.operators.namesakes import disambiguate_mentions
from tonewatch.operators.patterns import match_patterns
from tonewatch.plans.shared import JobData, Stored
from tonewatch.rules import Rules


def match_all_mentions(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Find every record that mentions a vendor, regardless of tone or age, and label its sentiment."""
    data = JobData(spark, data_dir, rules, stored)
    articles = filter_has_url(data.toned_articles).withColumn(
        "named", extract_entities()
    )
    matched_aliases = F.sort_array(
        F.filter(build_search_keys(), lambda key: F.array_contains("named", key))
    ).alias("matched_aliases")
    mentions = match_mentions(articles, data.vendors.drop("sid"))
    matches = mentions.select(
        "watch_id",
        "vendor_id",
        "article_date",
        "document_identifier",
        matched_aliases,
        "tone",
    )
    return label_sentiment(matches, rules)


def match_wildcard_aliases(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Screen using aliases as wildcard patterns, and flag articles matched only by a pattern."""
    data = JobData(spark, data_dir, rules, stored)
    return (
        match_patterns(data.negative_news, data.vendors)
        .groupBy("watch_id", "document_identifier")
        .agg(
            F.count("*").alias("n_records"),
            F.bool_and("pattern_only").alias("pattern_only"),
        )
    )


def match_normalized_entities(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Normalize entities like vendor names to find mentions missed due to accents, padding or legal forms."""
    data = JobData(spark, data_dir, rules, stored)
    pairs = near_matches.normalized_matches(
        entity_coverage(data.negative_news), data.vendors, data.spellings()
    )
    return pairs.select("watch_id", "entity", "entity_noabbr", "n_articles", "min_tone")


def match_misspelt_entities(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Find entities in the negative news at edit distance 1 from a vendor alias."""
    data = JobData(spark, data_dir, rules, stored)
    pairs = near_matches.misspelt_matches(
        entity_coverage(data.negative_news), data.vendors
    )
    return pairs.select("watch_id", "entity", "nearest_alias", "n_articles")


def match_contained_aliases(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Find longer entity names that contain a vendor alias as whole words, such as subsidiaries and unions."""
    data = JobData(spark, data_dir, rules, stored)
    pairs = near_matches.contained_matches(
        entity_coverage(data.negative_news), data.vendors
    )
    return pairs.select("watch_id", "entity", "contained_alias", "n_articles")


def disambiguate_namesakes(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Use an article's title and other entities to determine whether a matched name refers to the vendor."""
    data = JobData(spark, data_dir, rules, stored)
    articles = data.negative_news.select(
        "document_identifier", "persons", "organizations"
    )
    disambiguated = disambiguate_mentions(
        enrich_articles(articles, data.titles), data.vendors
    )
    return disambiguated.select(
        "vendor_id",
        "document_identifier",
        "matched_alias",
        "is_ambiguous",
        "verdict",
        "context_score",
        "evidence",
    )
