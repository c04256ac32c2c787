"""Jobs that translate vendor names into English and maintain the translation cache."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.legal_forms import without_forms
from tonewatch.functions.text import fingerprint
from tonewatch.operators import translation
from tonewatch.operators.language import NAME_DETECTOR
from tonewatch.operators.lexicon import learn_lexicon, translate_by_word
from tonewatch.operators.names import DERIVED_COLUMNS, drop_blank_names, name_variants
from tonewatch.operators.translator_calls import RetryPolicy, Translator
from tonewatch.plans.shared import JobData
from tonewatch.sources.scratch import materialize, releasing_scratch
from tonewatch.sources.tables import TableStore

log = logging.getLogger(__name__)


def _get_distinct_names(data: JobData) -> DataFrame:
    return drop_blank_names(data.clean_rows).select("name_clean").distinct()


def translate_vendor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each distinct clean name's English translation and language in the cache or the recorded replies."""
    data = JobData(spark, data_dir)
    return translation.translate_names(_get_distinct_names(data), data.translations)


def update_translation_cache(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add successful replies to the stored cache, which is seeded from the input cache deduplicated by name.

    Returns the stored cache; ``is_new`` flags names missing from the input cache.
    """
    data = JobData(spark, data_dir)
    cache = translation.TranslationCache(
        TableStore(spark, out_dir), data.translation_cache
    ).table
    translation.update_translations(cache, data.translator_replies)
    return (
        cache.read()
        .withColumn("is_new", F.col("origin") != "cache")
        .drop("origin", "cached_in")
    )


@releasing_scratch()
def request_missing_translations(
    spark: SparkSession,
    data_dir: str,
    translator: Translator,
    out_dir: str | None = None,
    size: int = translation.REQUEST_LIMIT,
    attempts: int = RetryPolicy.attempts,
    pause: float = RetryPolicy.pause,
) -> DataFrame:
    """Call a user-supplied translator for names missing from the stored cache, and cache the results.

    On the command line, pass the translator as ``module:function``. A failed request is retried and then bisected to
    isolate bad names. Failures are reported but not cached, so the next run requests only those names. Returns each
    distinct clean name with its translation and the run that cached it.
    """
    data = JobData(spark, data_dir)
    cache = translation.TranslationCache(
        TableStore(spark, out_dir), data.translation_cache
    )
    if n_failed := cache.request_missing(
        data.clean_rows, translator, size, RetryPolicy(attempts, pause)
    ).count():
        log.warning(
            "%d names could not be translated; they are listed in %s",
            n_failed,
            cache.store.path("reports"),
        )
    return translation.translate_names(_get_distinct_names(data), cache.table.read())


@releasing_scratch()
def translation_request_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = translation.REQUEST_LIMIT,
) -> DataFrame:
    """Export uncached names as CSV batches that fit the translation service's request size limit."""
    data = JobData(spark, data_dir)
    store = TableStore(spark, out_dir)
    batches = store.save(
        "requested_names",
        translation.build_request_batches(
            data.clean_rows, data.translation_cache, size
        ),
    )
    sorted_batches = batches.repartition("batch_no").sortWithinPartitions(
        "batch_no", "batch_position"
    )
    store.export("translation_requests", sorted_batches, partition_by="batch_no")
    return batches


def translator_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the translation service's failures, regressions and inconsistent results by language."""
    return translation.summarize_translator_reliability(
        JobData(spark, data_dir).translator_replies
    )


@releasing_scratch()
def translate_unseen_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Translate names with no cache entry or valid reply, using a lexicon learned from known translations.

    ``name_lang`` is the detected language, or 'auto' if none is detected. ``status`` is 'english' if no translation
    is needed, 'translated' if at least one word is in the lexicon, and 'untranslated' otherwise. Untranslated
    names are either proper nouns or failures, and should be sent to a translator.
    """
    data = JobData(spark, data_dir)
    store = TableStore(spark, out_dir)
    translations = materialize(data.translations)
    legal_forms = data.spellings()
    lexicon = store.save("name_lexicon", learn_lexicon(translations, legal_forms))
    labelled = translations.select(
        F.col("name_clean").alias("text"),
        F.nullif("name_lang", F.lit("auto")).alias("label"),
    )
    model = store.save("offline_language_model", NAME_DETECTOR.fit(labelled))

    unseen_names = materialize(
        _get_distinct_names(data).join(translations, "name_clean", "left_anti")
    )
    detector_input = unseen_names.withColumns(
        {"id": fingerprint("name_clean"), "text": F.col("name_clean")}
    )
    predictions = detector_input.join(
        NAME_DETECTOR.predict(model, detector_input), "id", "left"
    )
    names = materialize(
        predictions.select(
            "name_clean", F.coalesce("predicted", F.lit("auto")).alias("name_lang")
        )
    )

    is_english = F.col("name_lang") == "en"
    english_overrides = {
        "name_translated": F.col("name_clean"),
        "name_translated_noabbr": without_forms("name_clean", legal_forms),
        "n_translated": F.lit(0),
        "confidence": F.lit(None),
    }
    status = (
        F.when(is_english, "english")
        .when(F.col("n_translated") > 0, "translated")
        .otherwise("untranslated")
    )
    translated = translate_by_word(names, lexicon, legal_forms).join(
        names, "name_clean"
    )
    output_cols = {
        name: F.when(is_english, expr).otherwise(F.col(name))
        for name, expr in english_overrides.items()
    }
    return store.save(
        "offline_translations",
        translated.withColumns(output_cols).withColumn("status", status),
    )


def build_offline_name_variants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build name variants for all non-blank rows without the translation service, leaving none marked as an error.

    For names with no known translation, the language is detected (defaulting to 'auto'). English names are
    kept unchanged and all others are translated word by word.
    """
    data = JobData(spark, data_dir)
    translated = translate_unseen_names(spark, data_dir, out_dir)
    offline = translated.select(
        "name_clean", "name_translated", "name_lang", F.lit("offline").alias("origin")
    )
    translations = data.translations.unionByName(offline)
    variants = name_variants(
        drop_blank_names(data.clean_rows), translations, data.spellings()
    )
    return variants.select("row_no", "vendor_name", *DERIVED_COLUMNS, "origin")
