"""Suggestions for vendor list maintainers: names and aliases to review, fix or add."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.aliases import is_abbreviation, build_search_keys
from tonewatch.functions.articles import concat_entities
from tonewatch.functions.text import strip_non_alphanumeric
from tonewatch.operators.aliases import row_aliases
from tonewatch.operators.articles import explode_entities
from tonewatch.operators.matching import match_mentions
from tonewatch.operators.skew import skew_join

# An alias mentioned in more than this fraction of all records is likely a common word.
COMMON_ALIAS_THRESHOLD = 0.005


def flag_names_for_review(variants: DataFrame) -> DataFrame:
    """Return the rows whose name needs manual review, with a boolean column for each reason."""
    shared_names = (
        variants.filter(F.col("name_noabbr") != "")
        .groupBy("name_noabbr")
        .agg((F.min("vendor_id") != F.max("vendor_id")).alias("several_codes"))
        .filter("several_codes")
    )
    flags = {
        "only_legal_form": F.col("name_noabbr") == "",
        "spelled_out": F.col("name_noabbr").rlike(r"(?:\p{L}\.){4}"),
        "untranslated": F.col("name_lang") == "error",
        "shared_name": F.col("several_codes").isNotNull(),
    }
    flagged = skew_join(variants, shared_names, "name_noabbr", "left").withColumns(
        flags
    )
    return flagged.filter(F.greatest(*flags)).select("row_no", "name_clean", *flags)


def find_frequent_suffixes(names: DataFrame, min_names: int = 2) -> DataFrame:
    """Return the words that end at least ``min_names`` distinct multi-word ``name_noabbr`` values."""
    tokenized = (
        names.select("name_noabbr")
        .distinct()
        .withColumn("words", F.array_remove(F.split("name_noabbr", " "), ""))
    )
    words = tokenized.filter(F.size("words") >= 2).withColumn(
        "last_word", F.explode(F.array_distinct("words"))
    )
    is_last_word = F.col("last_word") == F.element_at("words", -1)
    return (
        words.select(
            "last_word", F.when(is_last_word, F.col("name_noabbr")).alias("ended")
        )
        .groupBy("last_word")
        .agg(
            F.count("ended").alias("n_last"),
            F.count("*").alias("n_names"),
            (F.count("ended") / F.count("*")).alias("last_share"),
            F.min("ended").alias("example_name"),
        )
        .filter(F.col("n_last") >= min_names)
    )


def find_ambiguous_aliases(
    articles: DataFrame,
    vendors: DataFrame,
    common_share: float = COMMON_ALIAS_THRESHOLD,
) -> DataFrame:
    """Return the aliases shared by multiple vendors or mentioned in more than ``common_share`` of all records."""
    vendor_counts = (
        row_aliases(vendors, "vendor_id")
        .groupBy("alias")
        .agg(F.count_distinct("vendor_id").alias("n_vendors"))
    )
    record_counts = (
        explode_entities(articles)
        .groupBy(F.col("entity").alias("alias"))
        .agg(F.count("*").alias("n_records"))
    )
    share = F.try_divide("n_records", articles.agg(F.count("*")).scalar())
    return (
        vendor_counts.join(record_counts, "alias", "left")
        .fillna(0, "n_records")
        .select(
            F.col("alias").alias("alias_name"),
            "n_vendors",
            "n_records",
            (F.col("n_vendors") >= 2).alias("is_shared"),
            (share > common_share).eqNullSafe(True).alias("is_common"),
        )
        .filter(F.col("is_shared") | F.col("is_common"))
    )


def find_acronym_candidates(
    articles: DataFrame, vendors: DataFrame, min_articles: int = 2
) -> DataFrame:
    """Return single-word entities that abbreviate a vendor row's alias.

    A candidate must co-occur with the vendor in at least ``min_articles`` distinct URLs.
    """

    def is_candidate(word: Column) -> Column:
        return F.exists(
            "aliases", lambda alias: is_abbreviation(word, alias)
        ) & ~F.array_contains("aliases", word)

    single_word_entities = F.regexp_extract_all(
        concat_entities(), F.lit("(?<![^;])[^; ]{3,}+(?! )"), 0
    )
    records = articles.select(
        "document_identifier",
        "persons",
        "organizations",
        single_word_entities.alias("words"),
    )
    vendor_keys = vendors.select("watch_id", build_search_keys().alias("vendor_names"))
    mentions = match_mentions(
        records.filter(F.size("words") > 0), vendor_keys
    ).withColumnRenamed("vendor_names", "aliases")
    return (
        mentions.withColumn("candidate", F.explode(F.filter("words", is_candidate)))
        .groupBy("watch_id", "candidate")
        .agg(F.count_distinct("document_identifier").alias("n_articles"))
        .filter(F.col("n_articles") >= min_articles)
    )


def suggest_spellings(
    names: DataFrame, articles: DataFrame, legal_forms: Sequence[str]
) -> DataFrame:
    """For each unmatched name, suggest the most frequent entity with the same alphanumeric characters.

    The name is compared with and without its legal form. A single join handles both lookups: by exact
    text and by normalized (alphanumeric-only) key.
    """
    entity_counts = (
        explode_entities(articles)
        .groupBy("entity")
        .agg(F.count("*").alias("n_records"))
    )
    entity_lookup = (
        _explode_lookup_keys(
            entity_counts,
            exact=F.array("entity"),
            squashed=F.array(strip_non_alphanumeric("entity")),
        )
        .groupBy("is_exact", "key")
        .agg(
            F.min(F.struct((-F.col("n_records")).alias("rarity"), "entity")).alias(
                "best"
            )
        )
    )
    normalized = names.select(
        "row_no",
        "name_clean",
        "name_noabbr",
        strip_non_alphanumeric("name_clean").alias("letters"),
    )
    name_keys = _explode_lookup_keys(
        normalized,
        exact=F.array("name_clean", "name_noabbr"),
        squashed=_stems("letters", legal_forms),
    )
    return (
        skew_join(name_keys, entity_lookup, ["is_exact", "key"])
        .groupBy("row_no", "name_clean")
        .agg(F.bool_or("is_exact").alias("is_known"), F.min("best").alias("best"))
        .filter(~F.col("is_known"))
        .withColumns(
            {"suggestion": F.col("best.entity"), "n_records": -F.col("best.rarity")}
        )
        .drop("is_known", "best")
    )


def _explode_lookup_keys(df: DataFrame, exact: Column, squashed: Column) -> DataFrame:
    keys_by_match_type = F.create_map(F.lit(True), exact, F.lit(False), squashed)
    exploded = df.select("*", F.explode(keys_by_match_type).alias("is_exact", "keys"))
    return exploded.withColumn("key", F.explode(F.array_remove("keys", ""))).drop(
        "keys"
    )


def _stems(name_col: str, legal_forms: Sequence[str]) -> Column:
    """Return an array of the alphanumeric-only name and its variants with each matching legal form suffix removed."""
    suffixes = {
        "".join(char for char in form if char.isalpha() or char.isdecimal())
        for form in legal_forms
    }
    lengths = F.lit(sorted({0, *map(len, suffixes)}))
    matching_lengths = F.filter(
        lengths, lambda length: F.right(name_col, length).isin("", *suffixes)
    )
    return F.transform(
        matching_lengths, lambda length: F.left(name_col, F.length(name_col) - length)
    )
