"""Vendor list curation jobs that flag names for review and suggest corrections and additions."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.operators import curation
from tonewatch.operators.articles import filter_has_url
from tonewatch.operators.names import drop_blank_names, strip_legal_forms
from tonewatch.operators.similarity import find_similar_names
from tonewatch.operators.translation import translate_names
from tonewatch.plans.shared import JobData
from tonewatch.sources.scratch import materialize


def names_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag names for review before screening: legal form only, spelled out, untranslated or shared."""
    data = JobData(spark, data_dir)
    stripped = strip_legal_forms(drop_blank_names(data.clean_rows), data.spellings())
    variants = translate_names(stripped, data.translations)
    review_input = variants.select(
        "row_no", "vendor_id", "name_clean", "name_noabbr", "name_lang"
    )
    return curation.flag_names_for_review(materialize(review_input))


def legal_form_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent name suffixes left after stripping legal forms, as candidates for the legal-form list."""
    data = JobData(spark, data_dir)
    return curation.find_frequent_suffixes(
        strip_legal_forms(data.clean_rows, data.spellings())
    )


def similar_vendor_names(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.6
) -> DataFrame:
    """Find near-duplicate names to avoid screening the same company under multiple spellings."""
    data = JobData(spark, data_dir)
    return find_similar_names(
        strip_legal_forms(data.clean_rows, data.spellings()),
        "name_noabbr",
        min_similarity,
    )


def ambiguous_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag aliases prone to false positives because they are shared by vendors or very common in articles."""
    data = JobData(spark, data_dir)
    return curation.find_ambiguous_aliases(data.news_articles, data.vendors)


def suggest_acronym_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases from abbreviations that co-occur with a vendor in articles."""
    data = JobData(spark, data_dir)
    return curation.find_acronym_candidates(
        filter_has_url(data.news_articles), data.vendors
    )


def suggest_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for names with dotted letters or missing spaces, using spellings found in the news."""
    data = JobData(spark, data_dir)
    legal_forms = data.spellings()
    return curation.suggest_spellings(
        strip_legal_forms(data.clean_rows, legal_forms), data.news_articles, legal_forms
    )
