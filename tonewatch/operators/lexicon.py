"""Word-by-word name translation, using a lexicon learned from existing translations.

Company names consist mostly of proper nouns, which translation preserves. The words that do change, such as
'cementos' or 'stahl', recur across names and so can be learned. Legal forms are left unchanged.
"""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.legal_forms import without_forms
from tonewatch.functions.text import normalize_name
from tonewatch.operators.skew import skew_join, repartition_evenly


def learn_lexicon(translations: DataFrame, legal_forms: Sequence[str]) -> DataFrame:
    """Learn ``word`` to ``english`` mappings by majority vote over the known translations.

    In each translation, the removed words are aligned in order with the added words. ``moves_back``
    flags a word that moves to a later position in English, as in 'cementos norte' -> 'norte cement'.
    """
    english_name = F.regexp_replace(normalize_name("name_translated"), "^the ", "")
    pairs = repartition_evenly(translations).select(
        _words_without_legal_form(F.col("name_clean"), legal_forms).alias("source"),
        F.when(
            F.col("name_translated") != F.col("name_clean"),
            _words_without_legal_form(english_name, legal_forms),
        ).alias("target"),
    )
    target = F.coalesce("target", "source")
    diffs = pairs.withColumns(
        {
            "went": F.array_except("source", target),
            "came": F.array_except(target, "source"),
        }
    )
    words = diffs.select(
        "target", "went", "came", F.posexplode("source").alias("position", "word")
    )
    english_word = F.get(
        "came", F.array_position("went", F.col("word")).cast("int") - 1
    )
    is_later = F.array_position("target", F.col("english")) - 1 > F.col("position")
    votes = (
        words.withColumn("english", english_word)
        .groupBy("word", "english")
        .agg(
            F.count("*").alias("votes"),
            (2 * F.count_if(is_later) > F.count("*")).alias("moves_back"),
        )
    )
    top_candidate = F.max(F.struct("votes", "english", "moves_back"))
    return (
        votes.groupBy("word")
        .agg(
            top_candidate["english"].alias("english"),
            top_candidate["moves_back"].alias("moves_back"),
            (top_candidate["votes"] / F.sum("votes")).alias("confidence"),
        )
        .filter(F.col("english").isNotNull() & (F.col("confidence") > 0.5))
    )


def translate_by_word(
    names: DataFrame, lexicon: DataFrame, legal_forms: Sequence[str]
) -> DataFrame:
    """Translate distinct ``name_clean`` values into English, with and without the legal form.

    ``n_translated`` counts how many of the ``n_words`` words were found in the lexicon, and ``confidence``
    is the minimum over those words. Out-of-vocabulary words are left unchanged.
    """
    tokenized = repartition_evenly(names).select(
        "name_clean",
        _words_without_legal_form(F.col("name_clean"), legal_forms).alias("core"),
    )
    legal_form = F.filter(
        F.split("name_clean", " "),
        lambda word: ~F.array_contains("core", F.lower(word)),
    )
    words = tokenized.withColumn("legal_form", F.array_join(legal_form, " ")).select(
        "name_clean", "legal_form", F.posexplode_outer("core").alias("position", "word")
    )
    sortable_word = F.struct(
        F.coalesce("moves_back", F.lit(False)),
        "position",
        F.coalesce("english", "word").alias("text"),
    )
    translated_name = F.array_join(
        F.sort_array(F.collect_list(sortable_word))["text"], " "
    )
    return (
        skew_join(words, lexicon, "word", "left")
        .groupBy("name_clean", "legal_form")
        .agg(
            F.trim(F.concat_ws(" ", translated_name, "legal_form")).alias(
                "name_translated"
            ),
            translated_name.alias("name_translated_noabbr"),
            F.count("word").alias("n_words"),
            F.count("english").alias("n_translated"),
            F.min("confidence").alias("confidence"),
        )
        .drop("legal_form")
    )


def _words_without_legal_form(clean_name: Column, legal_forms: Sequence[str]) -> Column:
    """Tokenize a cleaned name without its legal form. Cleaning strips accents, so the forms are matched unaccented."""
    unaccented_forms = (
        "".join(
            c
            for c in unicodedata.normalize("NFKD", form)
            if not unicodedata.combining(c)
        )
        for form in legal_forms
    )
    return F.array_remove(
        F.split(without_forms(clean_name, list(unaccented_forms)), " "), ""
    )
