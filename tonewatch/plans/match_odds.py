"""Jobs that estimate match probabilities for all hits from the reviewed subset."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.operators.dismissals import get_latest_verdicts
from tonewatch.operators.match_odds import (
    predict_hit_probabilities,
    expected_risk,
    hit_features,
    select_most_uncertain,
)
from tonewatch.operators.metadata import enrich_articles
from tonewatch.plans.shared import JobData, Stored
from tonewatch.rules import Rules
from tonewatch.sources.scratch import materialize


def estimate_match_probabilities(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Train on review verdicts and predict the probability that each hit refers to the vendor, not a namesake.

    ``is_vendor`` holds the review verdict, if any. A probability far from the verdict suggests a labelling error.
    """
    return _estimates(JobData(spark, data_dir, rules, stored)).drop("story")


def expected_vendor_risk(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Estimate each vendor's risk score if all its hits were reviewed, along with the uncertainty of that estimate."""
    return expected_risk(_estimates(JobData(spark, data_dir, rules, stored)))


def matches_to_judge_next(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    limit: int = 200,
    stored: Stored = Stored(),
) -> DataFrame:
    """Return the unreviewed hits that contribute the most uncertainty to a vendor's score, one per story."""
    return select_most_uncertain(
        _estimates(JobData(spark, data_dir, rules, stored)), limit
    )


def _estimates(data: JobData) -> DataFrame:
    articles = data.negative_news.select(
        "document_identifier", "persons", "organizations", "tone"
    )
    features = hit_features(
        enrich_articles(articles, data.titles),
        data.vendors,
        get_latest_verdicts(data.mention_reviews),
    )
    return predict_hit_probabilities(materialize(features))
