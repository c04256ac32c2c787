"""Tests that equi-join matching agrees with brute-force search on random strings over a small alphabet."""

import random
import re

import pytest

from tests.support import create_df, settings, collect_tuples
from tonewatch.operators.matching import match_mentions
from tonewatch.operators.near_matches import contained_matches
from tonewatch.operators.patterns import match_patterns
from tonewatch.sources.scratch import ScratchFolder

RECORDS_SCHEMA = "record_no int, persons string, organizations string"
VENDORS_SCHEMA = "watch_id int, vendor_names array<string>"


def generate_random_strings(
    rng: random.Random, alphabet: str, min_len: int, max_len: int, count: int
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(min_len, max_len)))
        for _ in range(count)
    ]


def find_matches_brute_force(vendors: list[tuple], records: list[tuple]) -> list[tuple]:
    """Return (watch_id, record_no) pairs where an alias, as a LIKE pattern, matches the record's entity lists."""
    wildcards = {"%": ".*", "_": "."}
    pairs = []
    for watch_id, names in vendors:
        patterns = (
            "".join(wildcards.get(char, re.escape(char)) for char in f";{name};")
            for name in names
        )
        search = re.compile("|".join(patterns), re.DOTALL | re.IGNORECASE).search
        pairs += [
            (watch_id, record_no)
            for record_no, persons, orgs in records
            if search(f";{persons or ''};{orgs};")
        ]
    return sorted(pairs)


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    rng = random.Random(8)
    entity_lists = generate_random_strings(
        rng, "aaabbA;;.\n𠀀%", 0, 9, 200
    ) + generate_random_strings(rng, "ab", 25, 40, 20)
    unique_rows = [
        (record_no, rng.choice([None] * 20 + entity_lists), orgs)
        for record_no, orgs in enumerate(entity_lists)
    ]
    return unique_rows + unique_rows[:30]


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_plain_aliases(spark, records, broadcast_threshold):
    rng = random.Random(9)
    vendors = [
        (watch_id, generate_random_strings(rng, "abB.", 1, 3, 3))
        for watch_id in range(100)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        matches_df = match_mentions(
            create_df(spark, RECORDS_SCHEMA, records),
            create_df(spark, VENDORS_SCHEMA, vendors),
        )
        assert collect_tuples(
            matches_df.select("watch_id", "record_no")
        ) == find_matches_brute_force(vendors, records)


def test_wildcard_patterns(spark, records):
    rng = random.Random(10)
    names = [
        generate_random_strings(rng, "aaabbB;%%__.\\", 1, 7, 2) for _ in range(400)
    ]
    long_entries = [orgs for _, _, orgs in records if len(orgs) >= 25]
    names += [
        [pattern]
        for entry in long_entries
        for pattern in (f"%{entry[1:]}", f"{entry[:-1]}_", f"_{entry[1:-2]}%")
    ]
    vendors = list(enumerate(names))
    matches_df = match_patterns(
        create_df(spark, RECORDS_SCHEMA, records),
        create_df(spark, VENDORS_SCHEMA, vendors),
    )
    assert collect_tuples(
        matches_df.select("watch_id", "record_no")
    ) == find_matches_brute_force(vendors, records)


def test_shared_all_wildcard_pattern_materializes_only_matches(
    spark, records, monkeypatch
):
    row_counts, original_hold = [], ScratchFolder.hold

    def materialize_and_count(folder, df):
        materialized_df = original_hold(folder, df)
        row_counts.append(materialized_df.count())
        return materialized_df

    def count_intermediate_rows(n_vendors: int) -> int:
        row_counts.clear()
        vendors = [(watch_id, ["_____"]) for watch_id in range(n_vendors)]
        matches_df = match_patterns(
            create_df(spark, RECORDS_SCHEMA, records),
            create_df(spark, VENDORS_SCHEMA, vendors),
        )
        expected = find_matches_brute_force(vendors, records)
        assert collect_tuples(
            matches_df.select("watch_id", "record_no")
        ) == expected and row_counts[-1] <= len(expected)
        return sum(row_counts[:-1])

    monkeypatch.setattr(ScratchFolder, "hold", materialize_and_count)
    assert count_intermediate_rows(1000) == count_intermediate_rows(1)


def test_contained_aliases(spark):
    rng = random.Random(11)
    entities = set(generate_random_strings(rng, "ab ", 1, 9, 300))
    vendors = [
        (watch_id, generate_random_strings(rng, "ab ", 1, 5, 3))
        for watch_id in range(100)
    ]
    expected = [
        (watch_id, entity, min(contained_aliases, key=lambda name: (-len(name), name)))
        for watch_id, names in vendors
        for entity in entities - set(names)
        if (
            contained_aliases := [
                name for name in names if f" {name} " in f" {entity} "
            ]
        )
    ]
    entity_counts_df = create_df(
        spark, "entity string, n_articles bigint", [(entity, 1) for entity in entities]
    )
    matches_df = contained_matches(
        entity_counts_df, create_df(spark, VENDORS_SCHEMA, vendors)
    )
    assert collect_tuples(matches_df.drop("n_articles")) == sorted(expected)
