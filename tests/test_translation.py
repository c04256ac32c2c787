"""Tests for name translation using the cache, translator replies, a translation service and a learned lexicon."""

import csv
from collections import Counter

from tests.by_hand import ReferencePipeline, clean
from tests.support import (
    assert_same_rows,
    create_df,
    collect_dicts,
    collect_tuples,
    write_inputs,
)
from tonewatch.operators.lexicon import learn_lexicon, translate_by_word
from tonewatch.operators.translation import known_translations, build_request_batches
from tonewatch.operators.translator_calls import RetryPolicy, call_translator
from tonewatch.plans import translation
from tonewatch.sources import schemas


def count_clean_names(reference) -> Counter:
    return Counter(
        row["name_clean"] for row in reference.vendor_rows if row["name_clean"]
    )


def test_translate_vendor_names(spark, tables, by_hand):
    expected = map(by_hand.variants, count_clean_names(by_hand))
    assert_same_rows(translation.translate_vendor_names(spark, tables.folder), expected)


def test_cache_update_is_idempotent_and_adds_only_successful_translations(
    spark, tables, by_hand, tmp_path
):
    expected = [
        {
            "name_clean": name,
            "name_translated": text,
            "name_lang": language,
            "is_new": origin != "cache",
        }
        for name, (text, language, origin) in by_hand.translations.items()
    ]
    for _ in range(2):
        assert_same_rows(
            translation.update_translation_cache(spark, tables.folder, str(tmp_path)),
            expected,
        )


def test_each_request_batch_is_written_to_one_sorted_file(
    spark, tables, by_hand, tmp_path
):
    counts = count_clean_names(by_hand)
    uncached_names = sorted(
        counts.keys() - {row["name_clean"] for row in tables.rows("translation_cache")}
    )
    expected = [
        {
            "name_clean": name,
            "n_rows": counts[name],
            "batch_no": i // 150 + 1,
            "batch_position": i % 150 + 1,
        }
        for i, name in enumerate(uncached_names)
    ]
    assert_same_rows(
        translation.translation_request_batches(
            spark, tables.folder, str(tmp_path), size=150
        ),
        expected,
    )
    for batch_no, start in enumerate(range(0, len(uncached_names), 150), 1):
        [path] = (tmp_path / f"translation_requests/batch_no={batch_no}").glob("*.csv")
        with path.open(encoding="utf-8", newline="") as file:
            assert [
                row["name_clean"] for row in csv.DictReader(file)
            ] == uncached_names[start : start + 150]


def test_service_error_is_isolated_to_failing_name(spark):
    def fake_translator(names):
        if "c" in names:
            raise ConnectionError("made up for the test")
        return [("he", name.upper() * 2) for name in names]

    empty_cache_df = create_df(spark, schemas.TRANSLATION_CACHE, [])
    batches_df = build_request_batches(
        create_df(spark, "name_clean string", map(tuple, "abcdea")),
        empty_cache_df,
        size=2,
    )
    replies_df = call_translator(
        batches_df, fake_translator, after_reply_id=10, retries=RetryPolicy(pause=0)
    )
    assert [row[:2] for row in collect_tuples(replies_df)] == list(
        zip(range(11, 16), "abcde")
    )
    assert collect_tuples(known_translations(empty_cache_df, replies_df)) == [
        (name, name * 2, "iw", "translator") for name in "abde"
    ]


def test_lexicon_learns_word_translations_and_order(spark):
    training_rows = [
        ("cementos alfa sa", "alfa cement, inc.", "es"),
        ("cementos beta", "the beta cement", "es"),
        ("gamma stahl gmbh", "gamma steel ltd", "de"),
        ("alfa beta", "alfa beta", "en"),
    ]
    legal_forms = ["sa", "inc.", "gmbh", "ltd"]
    lexicon = learn_lexicon(
        create_df(spark, schemas.TRANSLATION_CACHE, training_rows), legal_forms
    )
    unseen_df = create_df(
        spark,
        "name_clean string",
        [("cementos rio alfa sa",), ("delta stahl",), ("omega",), ("sa",)],
    )
    assert collect_tuples(translate_by_word(unseen_df, lexicon, legal_forms)) == [
        ("cementos rio alfa sa", "rio alfa cement sa", "rio alfa cement", 3, 1, 1.0),
        ("delta stahl", "delta steel", "delta steel", 2, 1, 1.0),
        ("omega", "omega", "omega", 1, 0, None),
        ("sa", "sa", "", 0, 0, None),
    ]


def test_lexicon_outperforms_identity_baseline_on_held_out_names(spark, plain_tables):
    reference = ReferencePipeline(plain_tables)
    non_english_rows = sorted(
        (name, *entry[:2])
        for name, entry in reference.translations.items()
        if entry[1] != "en"
    )
    held_out_rows = non_english_rows[::4]
    training_rows = [row for i, row in enumerate(non_english_rows) if i % 4]
    lexicon = learn_lexicon(
        create_df(spark, schemas.TRANSLATION_CACHE, training_rows), reference.spellings
    )
    predictions = collect_dicts(
        translate_by_word(
            create_df(spark, "name_clean string", held_out_rows),
            lexicon,
            reference.spellings,
        )
    )

    expected = {
        name: reference.strip(clean(text)).removeprefix("the ")
        for name, text, _ in held_out_rows
    }
    accuracy = sum(
        row["name_translated_noabbr"] == expected[row["name_clean"]]
        for row in predictions
    ) / len(expected)
    baseline_accuracy = sum(
        reference.strip(name) == text for name, text in expected.items()
    ) / len(expected)
    assert accuracy > baseline_accuracy + 0.15


def test_word_level_translation_covers_exactly_the_untranslated_names(
    spark, tables, by_hand
):
    rows = collect_dicts(translation.translate_unseen_names(spark, tables.folder))
    assert sorted(row["name_clean"] for row in rows) == sorted(
        count_clean_names(by_hand).keys() - by_hand.translations
    )
    assert all(row["name_translated"] for row in rows if row["name_clean"].strip())


def test_offline_variants_recover_most_held_out_translations(
    spark, plain_tables, tmp_path
):
    reference = ReferencePipeline(plain_tables)
    translated_names = sorted(
        name for name in count_clean_names(reference) if name in reference.translations
    )
    held_out_names = set(translated_names[::4])
    inputs = {
        table: [
            tuple(row.values())
            for row in plain_tables.rows(table)
            if row.get(column) not in held_out_names
        ]
        for table, column in [
            ("vendor_rows", None),
            ("legal_forms", None),
            ("translation_cache", "name_clean"),
            ("translator_replies", "source_text"),
        ]
    }
    variants_df = translation.build_offline_name_variants(
        spark, write_inputs(tmp_path, **inputs)
    )
    known_rows = [
        row
        for row in reference.vendor_rows
        if row["name_clean"] in set(translated_names) - held_out_names
    ]
    assert_same_rows(variants_df.filter("origin <> 'offline'"), known_rows)

    row_pairs = [
        (row, reference.variants(row["name_clean"]))
        for row in collect_dicts(variants_df)
        if row["name_clean"] in held_out_names
    ]
    for column, min_accuracy in (("name_lang", 0.8), ("name_translated_noabbr", 0.6)):
        assert (
            sum(actual[column] == expected[column] for actual, expected in row_pairs)
            >= min_accuracy * len(row_pairs)
            > 0
        )


def test_unseen_names_include_translation_status(spark, tmp_path):
    cache = [
        (f"cementos {name}", f"{name} cement", "es")
        for name in ("aguila", "quijada", "zorrilla")
    ]
    cache += [
        (f"{name} holdings", f"{name} holdings", "en")
        for name in ("wright", "knight", "thwaite")
    ]
    names = ["Cementos Quilla", "Whight Holdings Ltd", "Zorrijada", "語"]
    rows = [(i, None, None, name) for i, name in enumerate(names)]
    result_df = translation.translate_unseen_names(
        spark, write_inputs(tmp_path, translation_cache=cache, vendor_rows=rows)
    )
    assert collect_tuples(
        result_df.select("name_clean", "name_translated_noabbr", "name_lang", "status")
    ) == [
        ("cementos quilla", "quilla cement", "es", "translated"),
        ("whight holdings ltd", "whight holdings", "en", "english"),
        ("zorrijada", "zorrijada", "es", "untranslated"),
        ("語", "語", "auto", "untranslated"),
    ]
