"""Tests comparing vendor list curation suggestions with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from tests.by_hand import get_aliases, clean, get_entities
from tests.support import (
    assert_same_rows,
    create_df,
    count_shuffled_rows,
    collect_tuples,
)
from tonewatch.operators import similarity
from tonewatch.operators.near_matches import LONG_TEXT_LENGTH, misspelt_matches
from tonewatch.plans import curation, matching


def squash(text: str) -> str:
    return "".join(char for char in text if char.isalpha() or char.isdecimal())


def test_names_for_review(spark, tables, by_hand):
    named_rows = [row for row in by_hand.vendor_rows if row["name_clean"]]
    vendor_ids_by_name = defaultdict(set)
    for row in named_rows:
        vendor_ids_by_name[row["name_noabbr"]] |= {row["vendor_id"]} - {None}

    def get_review_flags(row):
        name = row["name_noabbr"]
        ngrams = (name[start : start + 8] for start in range(len(name)))
        return {
            "only_legal_form": not name,
            "spelled_out": any(
                ngram[1::2] == "...." and ngram[::2].isalpha() for ngram in ngrams
            ),
            "untranslated": row["name_lang"] == "error",
            "shared_name": bool(name) and len(vendor_ids_by_name[name]) > 1,
        }

    expected = [
        row | get_review_flags(row)
        for row in named_rows
        if any(get_review_flags(row).values())
    ]
    assert_same_rows(curation.names_for_review(spark, tables.folder), expected)


def test_legal_form_candidates(spark, tables, by_hand):
    names_by_last_word = defaultdict(list)
    word_counts = Counter()
    for name in {row["name_noabbr"] for row in by_hand.vendor_rows}:
        if len(words := [word for word in name.split(" ") if word]) >= 2:
            names_by_last_word[words[-1]].append(name)
            word_counts.update(set(words))
    expected = [
        (
            word,
            len(names),
            word_counts[word],
            len(names) / word_counts[word],
            min(names),
        )
        for word, names in names_by_last_word.items()
        if len(names) >= 2
    ]
    assert collect_tuples(
        curation.legal_form_candidates(spark, tables.folder)
    ) == sorted(expected)


def find_similar_pairs(names) -> list[tuple]:
    trigrams = {
        name: {name[start : start + 3] for start in range(len(name) - 2)}
        for name in names
        if len(name) >= 3
    }
    scored = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    )
    return [pair for pair in scored if pair[2] >= 0.6]


def test_similar_vendor_names(spark, tables, by_hand):
    expected = find_similar_pairs(row["name_noabbr"] for row in by_hand.vendor_rows)
    assert (
        collect_tuples(curation.similar_vendor_names(spark, tables.folder)) == expected
    )


def test_similarity_join_finds_all_pairs(spark):
    rng = random.Random(6)
    names = ["".join(rng.choices("ab 𠀀", k=rng.randint(0, 9))) for _ in range(900)]
    long_names = [
        "".join(rng.choices("abcdefg", k=rng.randint(8, 60))) for _ in range(80)
    ]
    names += [
        name[rng.randrange(len(name) // 2) :] for name in long_names for _ in range(8)
    ]
    expected = find_similar_pairs(names)
    names_df = create_df(spark, "name string", [(name,) for name in names])
    assert (
        collect_tuples(similarity.find_similar_names(names_df, "name")) == expected
        and len(expected) > 1000
    )


def test_similarity_join_does_not_shuffle_pairs(spark):
    names = [f"northern freight {i:03}" for i in range(800)]
    pairs_df = similarity.find_similar_names(
        create_df(spark, "name string", [(name,) for name in names]), "name"
    )
    actual = sorted(map(tuple, pairs_df.collect()))
    assert actual == find_similar_pairs(names) and len(actual) > 300 * len(names)
    assert (
        len(names)
        < count_shuffled_rows(pairs_df._jdf.queryExecution().executedPlan())
        < 100 * len(names)
    )


def test_long_names_match_long_and_short_names_without_duplicates(spark):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrst", k=length))
        for length in (*range(100, 240, 10), 600, 3000)
    ]
    names = [text[rng.randrange(len(text) // 2) :] for text in texts for _ in range(10)]
    expected = find_similar_pairs(names)
    names_df = create_df(spark, "name string", [(name,) for name in [*names, None]])
    assert (
        collect_tuples(similarity.find_similar_names(names_df, "name")) == expected
        and len(expected) > 500
    )


def test_suggest_name_corrections(spark, tables, by_hand):
    entity_counts = Counter(
        entity
        for record in tables.rows("news_articles")
        for entity in get_entities(record)
    )
    suffixes = {"", *map(squash, by_hand.spellings)}
    vendor_keys = {squash(row["name_clean"]) for row in by_hand.vendor_rows}
    candidates_by_key = defaultdict(list)
    for entity in entity_counts:
        entity_key = squash(entity)
        for vendor_key in vendor_keys.intersection(
            entity_key + suffix for suffix in suffixes if entity_key
        ):
            candidates_by_key[vendor_key].append((-entity_counts[entity], entity))
    expected = [
        row | {"suggestion": min(candidates)[1], "n_records": -min(candidates)[0]}
        for row in by_hand.vendor_rows
        if row["name_clean"] not in entity_counts
        and row["name_noabbr"] not in entity_counts
        if (candidates := candidates_by_key[squash(row["name_clean"])])
    ]
    assert_same_rows(curation.suggest_name_corrections(spark, tables.folder), expected)


def test_match_normalized_entities(spark, tables, by_hand):
    entities_by_normalized_name = defaultdict(set)
    for entity in {
        entity for record in by_hand.negative_records for entity in record["entities"]
    }:
        entities_by_normalized_name[by_hand.strip(clean(entity))].add(entity)
    expected = []
    for row in tables.rows("watchlist"):
        for alias in get_aliases(row):
            for entity in entities_by_normalized_name[alias] - get_aliases(row):
                news = by_hand.news_for({entity})
                urls = {item["url"] for item in news}
                min_tone = min(item["tone"] for item in news)
                expected.append((row["watch_id"], entity, alias, len(urls), min_tone))
    assert collect_tuples(
        matching.match_normalized_entities(spark, tables.folder)
    ) == sorted(expected)


def test_single_edit_matches_at_any_position_and_name_length(spark):
    rng = random.Random(7)
    lengths = [6, *range(LONG_TEXT_LENGTH - 2, LONG_TEXT_LENGTH + 4)]
    names = ["".join(rng.choices("abcdefgh𠀀", k=length)) for length in lengths]
    expected = {
        (watch_id, name[:pos] + inserted + name[pos + n_removed :])
        for watch_id, name in enumerate(names)
        for inserted, n_removed in (("x", 0), ("x", 1), ("", 1))
        for pos in range(len(name) + 1 - n_removed)
    }
    texts = (
        [text for _, text in expected]
        + names
        + [f"x{name[1:]}x" for name in names]
        + [f"{names[-1]}xx"]
    )
    entities_df = create_df(
        spark, "entity string, n_articles bigint", [(text, 1) for text in texts]
    )
    vendors_df = create_df(
        spark,
        "watch_id int, vendor_names array<string>",
        enumerate([name] for name in names),
    )
    assert collect_tuples(
        misspelt_matches(entities_df, vendors_df).select("watch_id", "entity")
    ) == sorted(expected)
