"""Estimate the probability that a hit refers to the vendor, using manually reviewed hits as training data.

A verdict is evidence about every similar hit: reprints of the same story, articles with the same co-occurring
entities, hits on the same alias, and all other hits for that vendor. A logistic regression combines these signals
with the article's own features. A hit's own verdict is excluded from its features to prevent label leakage, so the
model trains on exactly the information available for an unreviewed hit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.articles import extract_entities, entity_list_key
from tonewatch.operators import logistic
from tonewatch.operators.dismissals import HIT_KEY
from tonewatch.operators.matching import vendor_mentions
from tonewatch.operators.namesakes import disambiguate_mentions
from tonewatch.operators.risk import SCORE_DECIMALS, risk_score
from tonewatch.operators.skew import skew_join
from tonewatch.sources.scratch import materialize

SIMILARITY_TYPES = ("vendor", "name", "story", "company")
FEATURES = (
    "context_fit",
    "ambiguous_name",
    "several_names",
    "crowding",
    *(
        f"{similarity_type}_{side}"
        for similarity_type in SIMILARITY_TYPES
        for side in ("for", "against")
    ),
)


def hit_features(
    titled_articles: DataFrame, vendors: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return one row per vendor and URL with ``tone``, ``story``, ``FEATURES`` and ``is_vendor`` (null if unreviewed).

    A URL crawled with several entity lists is assigned the story of its most negative record.
    """
    records = materialize(titled_articles.withColumn("story", entity_list_key()))
    hits = vendor_mentions(
        records, vendors, "document_identifier", "tone", "story"
    ).groupBy(HIT_KEY)
    hits = hits.agg(
        F.min(F.struct("tone", "story")).alias("worst"),
        (F.min("entity") != F.max("entity")).cast("double").alias("several_names"),
    )
    with_verdicts = hits.join(disambiguate_mentions(records, vendors), HIT_KEY).join(
        verdicts, HIT_KEY, "left"
    )
    features = with_verdicts.select(
        *HIT_KEY,
        "worst.*",
        "is_vendor",
        "matched_alias",
        "several_names",
        F.log1p("context_score").alias("context_fit"),
        F.col("is_ambiguous").cast("double").alias("ambiguous_name"),
    )
    story_entities = records.select(
        "story", extract_entities().alias("entities")
    ).dropDuplicates(["story"])
    features = materialize(
        skew_join(features, story_entities, "story").withColumn(
            "crowding", F.log(F.size("entities"))
        )
    )
    return (
        features.drop("entities")
        .join(_compute_verdict_log_odds(features), HIT_KEY, "left")
        .fillna(0.0, list(FEATURES))
    )


def _compute_verdict_log_odds(hits: DataFrame) -> DataFrame:
    """Compute the strongest leave-one-out verdict log-odds for and against each hit, per similarity type."""
    similarity_values = {
        "vendor": F.array("vendor_id"),
        "name": F.array("matched_alias"),
        "story": F.array(F.hex("story")),
        "company": F.array_except("entities", F.array("matched_alias")),
    }
    similarity_map = F.map_from_arrays(
        F.lit(list(similarity_values)), F.array(*similarity_values.values())
    )
    exploded = hits.select(
        *HIT_KEY, "is_vendor", F.explode(similarity_map).alias("likeness", "trait")
    )
    exploded = exploded.withColumn("trait", F.explode("trait"))
    join_keys = ["vendor_id", "likeness", "trait"]
    confirmed, dismissed = (
        F.col("is_vendor").eqNullSafe(verdict).cast("int") for verdict in (True, False)
    )
    verdict_counts = exploded.dropna(subset="is_vendor").groupBy(join_keys)
    verdict_counts = verdict_counts.agg(
        F.sum(confirmed).alias("n_confirmed"), F.sum(dismissed).alias("n_dismissed")
    )

    log_odds = F.log(
        (F.col("n_confirmed") - confirmed + 1) / (F.col("n_dismissed") - dismissed + 1)
    )
    max_log_odds = (
        F.greatest(
            F.max(F.when(F.col("likeness") == name, sign * log_odds)), F.lit(0.0)
        ).alias(f"{name}_{side}")
        for name in SIMILARITY_TYPES
        for side, sign in (("for", 1), ("against", -1))
    )
    return (
        skew_join(exploded, verdict_counts, join_keys)
        .groupBy(HIT_KEY)
        .agg(*max_log_odds)
    )


def predict_hit_probabilities(features: DataFrame) -> DataFrame:
    """Train on all reviewed hits and predict each hit's ``probability`` of being the vendor (0.5 if none are reviewed).

    ``features`` is read once per training iteration.
    """
    labeled = features.dropna(subset="is_vendor").withColumn(
        "label", F.col("is_vendor").cast("double")
    )
    return features.select(
        *HIT_KEY,
        "story",
        "tone",
        "is_vendor",
        logistic.probability(logistic.fit(labeled, FEATURES)),
    )


def _aggregate_story_scores(predictions: DataFrame) -> DataFrame:
    """Aggregate scores per vendor and story. A story's unreviewed hits are reprints, so they are fully correlated."""
    is_unreviewed = F.isnull("is_vendor")
    probability = F.col("probability")
    tone = F.col("tone")
    return predictions.groupBy("vendor_id", "story").agg(
        F.count("*").alias("n_articles"),
        F.count_if(is_unreviewed).alias("n_open"),
        risk_score().alias("risk_score"),
        risk_score(
            tone * F.coalesce(F.col("is_vendor").cast("double"), probability)
        ).alias("expected_score"),
        F.sum(
            F.when(
                is_unreviewed, F.abs(tone) * F.sqrt(probability * (1 - probability))
            ).otherwise(0.0)
        ).alias("doubt"),
        F.min(
            F.when(
                is_unreviewed, F.struct("tone", "document_identifier", "probability")
            )
        ).alias("worst_open"),
    )


def expected_risk(predictions: DataFrame) -> DataFrame:
    """Return the ``expected_score`` excluding namesakes and its standard deviation (``doubt``) per vendor with hits.

    Reviewed hits are weighted 1 or 0, and unreviewed hits by their probability. Stories are assumed independent.
    """
    sums = (
        F.sum(metric).alias(metric)
        for metric in ("n_articles", "n_open", "risk_score", "expected_score")
    )
    return (
        _aggregate_story_scores(predictions)
        .groupBy("vendor_id")
        .agg(*sums, F.sqrt(F.sum(F.col("doubt") ** 2)).alias("doubt"))
    )


def select_most_uncertain(predictions: DataFrame, limit: int) -> DataFrame:
    """Return the most negative unreviewed hit for each of the top ``limit`` vendor-story pairs by ``doubt``."""
    stories = _aggregate_story_scores(predictions).filter(F.col("n_open") > 0)
    candidates = stories.select(
        "vendor_id",
        "worst_open.document_identifier",
        "worst_open.probability",
        "n_open",
        "doubt",
    )
    return candidates.orderBy(F.round("doubt", SCORE_DECIMALS).desc(), *HIT_KEY).limit(
        limit
    )
