"""Fuzzy matching for entities that probably refer to a vendor but are missed by exact matching.

All three matchers run over distinct entities (see ``entity_coverage``) rather than articles, and
exclude pairs where the entity is already an alias of the vendor row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.operators.aliases import row_aliases
from tonewatch.operators.names import clean_names, strip_legal_forms
from tonewatch.operators.skew import skew_join, repartition_evenly
from tonewatch.sources.scratch import materialize

# Shorter aliases are within one edit of too many unrelated names.
MIN_MISSPELT_LENGTH = 6
LONG_TEXT_LENGTH = 200


def normalized_matches(
    entities: DataFrame, vendors: DataFrame, legal_forms: Sequence[str]
) -> DataFrame:
    """Return (vendor row, entity) pairs where the normalized entity, ``entity_noabbr``, equals an alias."""
    normalized = strip_legal_forms(
        clean_names(entities, "entity", "alias"), legal_forms, "alias", "alias"
    )
    pairs = skew_join(
        normalized.filter(F.col("alias") != F.col("entity")),
        _explode_vendor_aliases(vendors),
        "alias",
    )
    return _exclude_exact_matches(pairs).withColumnRenamed("alias", "entity_noabbr")


def misspelt_matches(entities: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return (vendor row, entity) pairs where the entity is at Levenshtein distance 1 from ``nearest_alias``.

    Two such strings are equal after deleting at most one character from each, so a hash of the remainder serves as
    a blocking key. That join shuffles only hashes; the full strings are joined back and compared afterwards.
    """
    entities = materialize(entities).withColumn("entity_id", F.xxhash64("entity"))
    aliases = _explode_vendor_aliases(vendors).filter(
        F.length("alias") >= MIN_MISSPELT_LENGTH
    )
    aliases = aliases.withColumn("alias_id", F.xxhash64("alias"))
    entity_keys = _explode_blocking_keys(
        entities.select("entity_id", "entity"), "entity"
    )
    alias_keys = _explode_blocking_keys(
        aliases.select("alias_id", "alias").distinct(), "alias"
    )
    # Spark estimates size from the pre-explode input, so without the hint it would broadcast dozens of times its limit.
    candidates = skew_join(entity_keys, alias_keys.hint("merge"), "key")
    pairs = skew_join(
        skew_join(candidates.drop("key").distinct(), entities, "entity_id"),
        aliases,
        "alias_id",
    )
    return (
        _exclude_exact_matches(pairs.filter(F.levenshtein("entity", "alias", 1) == 1))
        .groupBy("watch_id", "entity", "n_articles")
        .agg(F.min("alias").alias("nearest_alias"))
    )


def _explode_blocking_keys(df: DataFrame, column: str) -> DataFrame:
    """Replace a string column with one row per blocking ``key``. Strings one edit apart share at least one key.

    The keys are hashes of the string and of each single-character deletion. That is quadratic in the length, so
    very long strings use their halves instead, since a single edit leaves one half intact.
    """
    length = F.length(column)

    def hash_without_char(position: Column) -> Column:
        return F.xxhash64(F.overlay(column, F.lit(""), position, F.lit(1)))

    deletions = F.transform(F.sequence(F.lit(1), length + 1), hash_without_char)
    half_lengths = F.shiftright(length, 1), F.shiftright(length - 1, 1)
    halves = F.array(
        *(
            F.xxhash64(substring_fn(column, half_length))
            for substring_fn in (F.left, F.right)
            for half_length in half_lengths
        )
    )
    keys = (
        F.when(length < LONG_TEXT_LENGTH, deletions)
        .when(length > LONG_TEXT_LENGTH, halves)
        .otherwise(F.concat(deletions, halves))
    )
    return repartition_evenly(df).withColumn("key", F.explode(keys)).drop(column)


def contained_matches(entities: DataFrame, vendors: DataFrame) -> DataFrame:
    """Match vendor rows to entities that contain an alias as whole words, keeping the longest as ``contained_alias``.

    A span is extracted from an entity only if some alias has the same first word and word count.
    """
    aliases = _explode_vendor_aliases(vendors)
    alias_words = F.split("alias", " ")
    entity_words = F.split("entity", " ")
    alias_prefixes = aliases.select(
        alias_words[0].alias("word"), F.size(alias_words).alias("n_words")
    ).distinct()
    span_starts = skew_join(
        entities.select("*", F.posexplode(entity_words).alias("position", "word")),
        alias_prefixes,
        "word",
    )
    span = F.array_join(
        F.slice(entity_words, F.col("position") + 1, F.col("n_words")), " "
    )
    spans = span_starts.select("entity", "n_articles", span.alias("alias")).filter(
        F.col("alias") != F.col("entity")
    )
    return (
        _exclude_exact_matches(skew_join(spans, aliases, "alias"))
        .groupBy("watch_id", "entity", "n_articles")
        .agg(
            F.min(F.struct(-F.length("alias"), "alias"))["alias"].alias(
                "contained_alias"
            )
        )
    )


def _explode_vendor_aliases(vendors: DataFrame) -> DataFrame:
    return row_aliases(vendors, "vendor_names")


def _exclude_exact_matches(pairs: DataFrame) -> DataFrame:
    return pairs.filter(
        ~F.exists("vendor_names", lambda name: F.lower(name) == F.col("entity"))
    ).drop("vendor_names")
