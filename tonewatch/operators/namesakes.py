"""Disambiguate vendors from their namesakes using co-occurring terms.

Articles about one firm repeatedly mention the same managers, brands and topics, while articles about its
namesakes do not. Each vendor therefore gets a profile: the other entities and title words that occur far more
often in its stories than in the news overall. A story is identified by its entity list, so reprints count once
and are not evidence for each other. Each story is excluded from the profile it is scored against (leave-one-out).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.articles import extract_entities, entity_list_key
from tonewatch.functions.text import to_padded_words
from tonewatch.operators.aliases import vendor_aliases
from tonewatch.operators.articles import explode_entities
from tonewatch.operators.matching import join_on_alias
from tonewatch.operators.skew import skew_join
from tonewatch.sources.scratch import materialize

# A single-word name up to this length is ambiguous: it could be a common word or an unrelated acronym.
SHORT_NAME_LENGTH = 8
# Minimum number of stories needed to draw a conclusion about a vendor or a name.
MIN_STORIES = 5
# Minimum log-likelihood ratio for a term to be associated with a vendor.
CONTEXT_FIT_THRESHOLD = 4.0
# If less than this share of a name's stories fit the profile, the name mostly refers to a namesake.
MIN_CONTEXT_FIT_SHARE = 0.2


def disambiguate_mentions(titled_articles: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return one row per vendor and matching URL, with a ``verdict`` and its supporting ``evidence`` term.

    'vendor': the context fits the profile. 'namesake': it does not, and either it fits another vendor with
    the same name, or the name is short or shared and its stories rarely fit. Otherwise the verdict is
    'likely_vendor' for an unambiguous name and 'unsure' for an ambiguous one.
    """
    records = materialize(
        titled_articles.select(
            entity_list_key().alias("story"),
            "document_identifier",
            "persons",
            "organizations",
            "title",
        )
    )
    aliases = vendor_aliases(vendors)
    candidates = materialize(_vendor_story_candidates(records, aliases))
    context_scores = _score_context_fit(candidates, _story_terms(records), aliases)
    scored = materialize(
        candidates.join(context_scores, ["vendor_id", "story"], "left").fillna(
            0.0, "context_score"
        )
    )

    detail_cols = (
        "context_score",
        "evidence",
        "matched_alias",
        "is_ambiguous",
        "verdict",
    )
    return (
        skew_join(
            records.select("story", "document_identifier"),
            _assign_verdicts(scored),
            "story",
        )
        .groupBy("vendor_id", "document_identifier")
        .agg(F.max(F.struct(*detail_cols)).alias("best"))
        .select("vendor_id", "document_identifier", "best.*")
    )


def _vendor_story_candidates(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row per vendor and story, with the least ambiguous alias that the story mentions."""
    is_short = ~F.col("alias").contains(" ") & (F.length("alias") <= SHORT_NAME_LENGTH)
    alias_ambiguity = aliases.groupBy("alias").agg(
        ((F.count("*") > 1) | is_short).alias("is_ambiguous")
    )
    return (
        join_on_alias(
            explode_entities(records, "story"),
            skew_join(aliases, alias_ambiguity, "alias"),
        )
        .groupBy("vendor_id", "story")
        .agg(
            F.min(
                F.struct("is_ambiguous", F.col("entity").alias("matched_alias"))
            ).alias("name")
        )
        .select("vendor_id", "story", "name.*")
    )


def _story_terms(records: DataFrame) -> DataFrame:
    """Return each story's recurring entities and title words, with their background ``rate`` in other stories."""
    title_words = F.array_remove(F.split(to_padded_words("title"), " "), "")
    terms = records.select(
        "story", F.explode(F.concat(extract_entities(), title_words)).alias("term")
    ).distinct()
    recurring_terms = terms.groupBy("term").count().filter(F.col("count") > 1)
    rate = (F.col("count") - 1) / records.agg(F.count_distinct("story")).scalar()
    return skew_join(terms, recurring_terms.select("term", rate.alias("rate")), "term")


def _score_context_fit(
    candidates: DataFrame, terms: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Score each vendor-story pair by its term (``evidence``) most overrepresented in the vendor's other stories."""
    is_unambiguous = ~F.col("is_ambiguous")
    story_counts = candidates.groupBy("vendor_id").agg(
        F.count("*").alias("n_all"), F.count_if(is_unambiguous).alias("n_sure")
    )
    # Build the profile only from stories with an unambiguous name, if there are enough of them.
    has_enough_unambiguous = F.col("n_sure") >= MIN_STORIES
    in_profile = (~has_enough_unambiguous | is_unambiguous).cast("int")
    n_others = (
        F.when(has_enough_unambiguous, F.col("n_sure")).otherwise(F.col("n_all"))
        - in_profile
    )
    profile_membership = skew_join(
        candidates, story_counts.filter(F.col("n_all") > 1), "vendor_id"
    ).select(
        "vendor_id", "story", in_profile.alias("teaches"), n_others.alias("n_others")
    )
    context = materialize(skew_join(terms, profile_membership, "story"))
    profile = context.groupBy("vendor_id", "term").agg(F.sum("teaches").alias("n_seen"))
    profile = profile.join(
        aliases.withColumnRenamed("alias", "term"), ["vendor_id", "term"], "left_anti"
    )

    observed = F.col("n_seen") - F.col("teaches")
    expected = F.col("n_others") * F.col("rate")
    log_likelihood_ratio = F.round(
        observed * F.log(observed / expected) - (observed - expected), 3
    )
    return (
        skew_join(context, profile, ["vendor_id", "term"])
        .filter(observed > expected)
        .groupBy("vendor_id", "story")
        .agg(
            F.max(
                F.struct(
                    log_likelihood_ratio.alias("context_score"),
                    F.col("term").alias("evidence"),
                )
            ).alias("best")
        )
        .select("vendor_id", "story", "best.*")
    )


def _assign_verdicts(scored: DataFrame) -> DataFrame:
    fits_profile = F.col("context_score") >= CONTEXT_FIT_THRESHOLD
    ambiguous = scored.filter("is_ambiguous")
    story_fit_flags = ambiguous.groupBy("story", "matched_alias").agg(
        F.bool_or(fits_profile).alias("fits_somebody")
    )
    has_low_fit_rate = (F.count("*") >= MIN_STORIES) & (
        F.count_if(fits_profile) < MIN_CONTEXT_FIT_SHARE * F.count("*")
    )
    alias_fit_flags = ambiguous.groupBy("vendor_id", "matched_alias").agg(
        has_low_fit_rate.alias("hardly_ever_fits")
    )
    verdict = (
        F.when(fits_profile, "vendor")
        .when(~F.col("is_ambiguous"), "likely_vendor")
        .when(F.col("fits_somebody") | F.col("hardly_ever_fits"), "namesake")
        .otherwise("unsure")
    )
    with_story_flags = skew_join(
        scored, story_fit_flags, ["story", "matched_alias"], "left"
    )
    return skew_join(
        with_story_flags, alias_fit_flags, ["vendor_id", "matched_alias"], "left"
    ).withColumn("verdict", verdict)
