"""Translate vendor names to English using a cache and the recorded replies of a translation service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.operators.numbering import assign_batches
from tonewatch.operators.skew import skew_join
from tonewatch.operators.translator_calls import (
    RetryPolicy,
    Translator,
    call_translator,
)
from tonewatch.sources import schemas
from tonewatch.sources.tables import TableStore
from tonewatch.sources.versioned import Table

# Maximum number of names per translation request.
REQUEST_LIMIT = 2_500


def language_code(detected_lang: Column) -> Column:
    """Map a detected language code to the one translators expect: Hebrew 'he' becomes 'iw'."""
    return F.when(detected_lang == "he", "iw").otherwise(detected_lang)


def known_translations(cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Return one valid translation per ``name_clean``, with its ``origin``: 'cache', 'english' or 'translator'.

    Cache entries take precedence, with ties broken by sort order. Otherwise the latest reply is used, and the
    name is omitted if that reply failed. Both tables are deduplicated in a single shuffle.
    """
    cache_rows = cache.select(
        "name_clean",
        F.lit(0).alias("precedence"),
        F.lit(0).cast("bigint").alias("age"),
        "name_translated",
        "name_lang",
        F.lit("cache").alias("origin"),
    )
    is_english = F.col("detected_lang") == "en"
    reply_rows = replies.filter(F.col("source_text") != "").select(
        F.col("source_text").alias("name_clean"),
        F.lit(1).alias("precedence"),
        F.bitwise_not("reply_id").alias("age"),
        F.when(is_english, F.col("source_text"))
        .otherwise(F.lower("reply_text"))
        .alias("name_translated"),
        F.coalesce(language_code(F.col("detected_lang")), F.lit("auto")).alias(
            "name_lang"
        ),
        F.when(is_english, "english")
        .when(F.col("reply_text") != "", "translator")
        .alias("origin"),
    )
    best = F.min(
        F.struct("precedence", "age", "name_translated", "name_lang", "origin")
    ).alias("best")
    deduped = (
        cache_rows.unionByName(reply_rows)
        .groupBy("name_clean")
        .agg(best)
        .filter(F.col("best.origin").isNotNull())
    )
    return deduped.select(
        "name_clean", "best.name_translated", "best.name_lang", "best.origin"
    )


def deduplicate_cache(cache: DataFrame) -> DataFrame:
    """Deduplicate a cache written by multiple workers, keeping the row that sorts first for each name."""
    min_entry = F.min(F.struct("name_translated", "name_lang")).alias("least")
    return cache.groupBy("name_clean").agg(min_entry).select("name_clean", "least.*")


def translate_names(names: DataFrame, translations: DataFrame) -> DataFrame:
    """Add ``name_translated``, ``name_lang`` and ``origin``.

    A name that is blank or has no translation falls back to ``name_clean`` and is marked 'error'.
    """
    joined = skew_join(
        names, translations.filter(F.col("name_clean") != ""), "name_clean", "left"
    )
    with_fallback = joined.withColumn(
        "name_translated", F.coalesce("name_translated", "name_clean")
    )
    return with_fallback.fillna("error", ["name_lang", "origin"])


def update_translations(cache: Table, replies: DataFrame) -> None:
    """Append valid replies for uncached names to the cache. Failures are not cached, so they can be retried."""
    cache.append(
        known_translations(cache.read(), replies).filter(F.col("origin") != "cache")
    )


def summarize_translator_reliability(replies: DataFrame) -> DataFrame:
    """Compute reliability metrics for the service, grouped by each name's latest detected language.

    Of the names, ``n_unanswered`` never got a valid reply, ``n_relapsed`` got one but their latest call
    failed, and ``n_changed`` received inconsistent translations.
    """
    translation = F.when(
        F.col("detected_lang") == "en", F.col("source_text")
    ).otherwise(F.lower("reply_text"))
    valid_reply_id = F.when(F.col("answer") != "", F.col("reply_id"))
    name_stats = (
        replies.withColumn("answer", F.nullif(translation, F.lit("")))
        .groupBy("source_text")
        .agg(
            F.coalesce(
                language_code(F.max_by("detected_lang", "reply_id")), F.lit("auto")
            ).alias("name_lang"),
            F.count("*").alias("calls"),
            F.count("answer").alias("answers"),
            (F.max(valid_reply_id) < F.max("reply_id")).alias("relapsed"),
            (F.min("answer") != F.max("answer")).alias("changed"),
        )
    )
    return name_stats.groupBy("name_lang").agg(
        F.count("*").alias("n_names"),
        F.sum("calls").alias("n_calls"),
        (1 - F.sum("answers") / F.sum("calls")).alias("failure_rate"),
        F.count_if(F.col("answers") == 0).alias("n_unanswered"),
        F.count_if("relapsed").alias("n_relapsed"),
        F.count_if("changed").alias("n_changed"),
    )


def build_request_batches(
    names: DataFrame, cache: DataFrame, size: int = REQUEST_LIMIT
) -> DataFrame:
    """Sort the distinct, non-blank, uncached values of ``name_clean`` and split them into batches."""
    name_counts = (
        names.filter(F.col("name_clean") != "")
        .groupBy("name_clean")
        .agg(F.count("*").alias("n_rows"))
    )
    cache_misses = name_counts.join(
        cache.select("name_clean").distinct(), "name_clean", "left_anti"
    )
    return assign_batches(cache_misses, ["name_clean"], size)


class TranslationCache:
    """Persistent cache with one row per name, its ``origin`` and the run number that added it (``cached_in``).

    A new table is seeded from an existing cache, whose rows get origin 'cache' and run 0.
    """

    def __init__(self, store: TableStore, seed_cache: DataFrame):
        self.store = store
        self.table = store.table(
            "translation_cache",
            f"{schemas.TRANSLATION_CACHE}, origin string, cached_in int",
        )
        if not self.table.exists():
            self.table.replace(
                deduplicate_cache(seed_cache).withColumns(
                    {"origin": F.lit("cache"), "cached_in": F.lit(0)}
                )
            )

    def request_missing(
        self,
        names: DataFrame,
        translator: Translator,
        size: int = REQUEST_LIMIT,
        retries: RetryPolicy = RetryPolicy(),
        hints: DataFrame | None = None,
    ) -> DataFrame:
        """Request translations for the uncached values of ``name_clean`` and cache the successes as a new run.

        Returns the names that failed, each with its ``error``; the next run retries them. They are also saved
        as the report ``failed_translations_<run>``. See ``call_translator`` for the other arguments.
        """
        cached = self.table.read()
        replies = call_translator(
            build_request_batches(names, cached, size),
            translator,
            retries=retries,
            hints=hints,
        )
        translated = known_translations(cached.limit(0), replies)
        with self.table.edit() as edit:
            run_no = edit.properties["runs"] = edit.properties.get("runs", 0) + 1
            edit.add(translated.withColumn("cached_in", F.lit(run_no)))
        requested = replies.select(
            F.col("source_text").alias("name_clean"), "error"
        ).fillna("the reply was empty", "error")
        return self.store.report(
            f"failed_translations_{run_no}",
            requested.join(translated, "name_clean", "left_anti"),
        )
