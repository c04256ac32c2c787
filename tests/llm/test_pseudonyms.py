"""Pseudonyms keep their format, stay linked and can be undone. Every value and key is made up for the tests."""

import ipaddress
import random
import re
import string
from datetime import datetime, timedelta
from hashlib import sha256

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support import collect_tuples
from tonewatch.llm import jobs
from tonewatch.llm.pseudonyms import feistel, pseudonymize, depseudonymize

KEY = "made up for the test"


def passes_luhn(number: str) -> bool:
    digits = map(int, reversed(re.findall(r"\d", number)))
    return (
        sum(sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits)) % 10 == 0
    )


def passes_mod_97(iban: str) -> bool:
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (iban[4:] + iban[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def make_pattern_validator(pattern: str, check=bool):
    return lambda value: re.fullmatch(pattern, value) and check(value)


def make_date_validator(date_format: str):
    return lambda value: 1900 <= datetime.strptime(value, date_format).year < 2100


VALID_CASES = {
    "4111111111111111": make_pattern_validator(r"4\d{15}", passes_luhn),
    "4111 1111 1111 1111": make_pattern_validator(r"4\d{3}( \d{4}){3}", passes_luhn),
    "3782-822463-10005": make_pattern_validator(r"3\d{3}-\d{6}-\d{5}", passes_luhn),
    "GB82 WEST 1234 5698 7654 32": make_pattern_validator(
        r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d", passes_mod_97
    ),
    "DE89370400440532013000": make_pattern_validator(r"DE\d{20}", passes_mod_97),
    "2223 0031 2200 3222": make_pattern_validator(r"22\d\d( \d{4}){3}", passes_luhn),
    "BE68 5390 0754 7034": make_pattern_validator(r"BE\d\d( \d{4}){3}", passes_mod_97),
    "ES91 2100 0418 4502 0005 1332": make_pattern_validator(
        r"ES\d\d( \d{4}){5}", passes_mod_97
    ),
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": make_pattern_validator(
        r"MT\d\d( \w{4}){6} \d\d[A-Z]", passes_mod_97
    ),
    "иван.петров@почта.рф": make_pattern_validator(
        r"(?!иван)[а-џ]{4}\.[а-џ]{6}@[а-џ]{5}\.рф"
    ),
    "ИВАН.ПЕТРОВ@ПОЧТА.РФ": make_pattern_validator(r"[Ѐ-Я]{4}\.[Ѐ-Я]{6}@[Ѐ-Я]{5}\.РФ"),
    "张伟𠀀@例子.中国": make_pattern_validator(r"(?!张伟)\w{3}@\w\w\.中国"),
    "राम@उदाहरण.भारत": make_pattern_validator(r"(?!राम)[ऀ-ॿ]{3}@[ऀ-ॿ]{6}\.भारत"),
    "q" * 80
    + "@"
    + "host." * 12
    + "org": make_pattern_validator(r"(?!.*(qqqq|host))[a-z]{80}@([a-z]{4}\.){12}org"),
    "+44 (0)20 7946 0958": make_pattern_validator(r"\+44 \(0\)\d\d \d{4} \d{4}"),
    "05 March 1990": make_date_validator("%d %B %Y"),
    "March 05, 1990": make_date_validator("%B %d, %Y"),
    "192.0.2.1": ipaddress.IPv4Address,
    "219-09-9999": make_pattern_validator(
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
    ),
    "+1 (202) 555-0143": make_pattern_validator(r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    "202.555.0143": make_pattern_validator(r"\d{3}\.\d{3}\.\d{4}"),
    "+44 20 7946 0958": make_pattern_validator(r"\+44 \d\d \d{4} \d{4}"),
    "ann.lée7@mail.example.com": make_pattern_validator(
        r"[a-z]{3}\.[a-z][^ -~][a-z]\d@[a-z]{4}\.[a-z]{7}\.com"
    ),
    "ANN.LÉE7@MAIL.EXAMPLE.COM": make_pattern_validator(
        r"[A-Z]{3}\.[A-Z][^ -~][A-Z]\d@[A-Z]{4}\.[A-Z]{7}\.COM"
    ),
    "2024-02-29": make_date_validator("%Y-%m-%d"),
    "29.02.2024": make_date_validator("%d.%m.%Y"),
    "02/29/2024": make_date_validator("%m/%d/%Y"),
    "2024/02/29": make_date_validator("%Y/%m/%d"),
    "3.7.1990": make_date_validator("%d.%m.%Y"),
    "25-12-1990": make_date_validator("%d-%m-%Y"),
    "12-25-1990": make_date_validator("%m-%d-%Y"),
    "7/3/1990": make_date_validator("%m/%d/%Y"),
    "25/12/1990": make_date_validator("%d/%m/%Y"),
    "25/7/1990": make_date_validator("%d/%m/%Y"),
    "3 Sep 1990": make_date_validator("%d %b %Y"),
    "Sep 3, 1990": make_date_validator("%b %d, %Y"),
    "1 January 1900": make_date_validator("%d %B %Y"),
    "December 31, 2099": make_date_validator("%B %d, %Y"),
}
INVALID_CASES = [
    *[
        "4111111111111112",
        "a4111111111111111",
        "0.4111111111111111",
        "DE88370400440532013000",
        "256.1.1.1",
    ],
    *[
        "1.2.3.4.5",
        "666-12-3456",
        "2023-02-29",
        "13/13/2020",
        "31 April 2020",
        "Version 2.0.",
        "me@home",
    ],
    *["7" * 100_000, "a." * 50_000 + "@", *corpus.EDGE_CASE_TEXTS],
]


@pytest.fixture(scope="module")
def images(spark) -> dict[str, str]:
    docs = corpus.documents(
        spark, [(None, f"See {value}, or {value}.", value) for value in VALID_CASES]
    )
    rows = collect_tuples(
        pseudonymize(docs, KEY).select("lang", "text", "n_pseudonyms")
    )
    assert {count for _, _, count in rows} == {2}
    return {
        value: re.fullmatch(r"See (.*), or \1\.", text)[1] for value, text, _ in rows
    }


@pytest.mark.parametrize("value", VALID_CASES)
def test_pseudonym_differs_from_original_and_stays_valid(images, value):
    assert images[value] != value and VALID_CASES[value](images[value])


def test_pseudonyms_are_consistent_across_formats(images):
    assert images["4111 1111 1111 1111"].replace(" ", "") == images["4111111111111111"]
    assert re.findall(r"\d", images["+1 (202) 555-0143"])[1:] == re.findall(
        r"\d", images["202.555.0143"]
    )
    assert (
        images["ANN.LÉE7@MAIL.EXAMPLE.COM"].lower()
        == images["ann.lée7@mail.example.com"]
    )
    assert images["ИВАН.ПЕТРОВ@ПОЧТА.РФ"].lower() == images["иван.петров@почта.рф"]
    assert (
        images["+44 (0)20 7946 0958"].replace("(0)", "") == images["+44 20 7946 0958"]
    )
    assert images["29.02.2024"].split(".")[::-1] == images["2024-02-29"].split("-")


def reference_feistel(digits: list[int], radices: list[int], kind: str) -> list[int]:
    key, digits, half = (
        sha256(f"{kind}|{KEY}".encode()).hexdigest(),
        list(digits),
        len(digits) // 2,
    )
    for round_index in range(10):
        indices, other_half = (
            (range(half, len(digits)), digits[:half])
            if round_index % 2
            else (range(half), digits[half:])
        )
        seed = xxhash.xxh64_intdigest(
            sha256(f"{key}|{round_index}|{radices}|{other_half}".encode())
            .hexdigest()
            .encode(),
            42,
        )
        for i in indices:
            shift = int.from_bytes(
                xxhash.xxh64_digest(i.to_bytes(4, "little"), seed), signed=True
            )
            digits[i] = (digits[i] + shift) % radices[i]
    return digits


def reference_scramble(text: str, kind: str) -> str:
    alphabets = string.digits, string.ascii_lowercase, string.ascii_uppercase
    alphabet_char_pairs = [
        (alphabet, char) for char in text for alphabet in alphabets if char in alphabet
    ]
    encrypted_digits = reference_feistel(
        [a.index(char) for a, char in alphabet_char_pairs],
        [len(a) for a, _ in alphabet_char_pairs],
        kind,
    )
    encrypted_chars = (
        alphabet[digit]
        for (alphabet, _), digit in zip(alphabet_char_pairs, encrypted_digits)
    )
    return re.sub(r"\w", lambda _: next(encrypted_chars), text)


def test_pseudonyms_match_reference_feistel_network(images):
    assert images["192.0.2.1"] == ".".join(
        map(str, reference_feistel([192, 0, 2, 1], [256] * 4, "ip"))
    )
    assert images["+44 20 7946 0958"] == "+44 " + reference_scramble(
        "20 7946 0958", "phone"
    )
    assert images["GB82 WEST 1234 5698 7654 32"][5:] == reference_scramble(
        "WEST 1234 5698 7654 32", "iban"
    )
    assert re.sub(r"^\d|\d\b", "", images["4111 1111 1111 1111"]) == reference_scramble(
        "11 111 111 111", "card"
    )


def test_surrounding_numbers_and_uppercase_words_do_not_affect_pseudonyms(
    spark, images
):
    rng = random.Random(6)

    def generate_noise() -> str:
        number = rng.choice([rng.randrange(1000), rng.randrange(10**6, 10**8)])
        year = rng.randint(1900, 2099)
        return str(
            rng.choice(
                [
                    number,
                    year,
                    "".join(rng.choices(string.ascii_uppercase, k=rng.randint(1, 4))),
                ]
            )
        )

    cases = [
        (
            f"{generate_noise()} {generate_noise()} {{}} {generate_noise()} {generate_noise()}",
            value,
        )
        for value in VALID_CASES
        for _ in range(25)
    ]
    cases += [("{}", value) for value in VALID_CASES] + [
        ("DE00 {} 00", "4111 1111 1111 1111")
    ]
    docs = corpus.documents(
        spark,
        [(n, template.format(value)) for n, (template, value) in enumerate(cases)],
    )
    pseudonymized = collect_tuples(pseudonymize(docs, KEY).select("doc_id", "text"))
    assert pseudonymized == [
        (n, template.format(images[value])) for n, (template, value) in enumerate(cases)
    ]
    assert collect_tuples(
        depseudonymize(corpus.documents(spark, pseudonymized), KEY).drop("n_pseudonyms")
    ) == collect_tuples(docs)


def test_long_digit_sequence_matches_reference_card_scan_and_round_trips(spark):
    rng = random.Random(7)
    groups = [f"{rng.randrange(10_000):04d}" for _ in range(20_000)]
    card_starts = [-4]
    for i, group in enumerate(groups[:-3]):
        if (
            i >= card_starts[-1] + 4
            and group >= "2200"
            and passes_luhn("".join(groups[i : i + 4]))
        ):
            card_starts.append(i)
    card_indices = {start + offset for start in card_starts[1:] for offset in range(4)}

    docs = corpus.documents(spark, [(1, " ".join(groups))])
    [(text, count)] = collect_tuples(
        pseudonymize(docs, KEY).select("text", "n_pseudonyms")
    )
    changed_indices = {
        i
        for i, (old, new) in enumerate(zip(groups, text.split(), strict=True))
        if old != new
    }
    assert (
        count == len(card_starts) - 1
        and changed_indices <= card_indices
        and len(changed_indices) > 0.98 * len(card_indices)
    )
    assert collect_tuples(
        depseudonymize(corpus.documents(spark, [(1, text)]), KEY).select("text")
    ) == [(" ".join(groups),)]


def test_invalid_values_and_other_columns_are_unchanged(spark):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, list(enumerate(INVALID_CASES)) * 2)
    )
    assert collect_tuples(pseudonymize(docs, KEY)) == [
        (*row, 0) for row in collect_tuples(docs)
    ]


def test_feistel_is_key_dependent_permutation(spark):
    vectors_df = spark.range(210).select(
        F.array([F.col("id") % radix for radix in (3, 7, 10)]).alias("plain")
    )
    radices = F.lit([3, 7, 10])
    permuted_df = vectors_df.select(
        "plain", *(feistel(F.col("plain"), radices, key).alias(key) for key in "ab")
    )
    plaintext, encrypted_a, encrypted_b, decrypted = zip(
        *collect_tuples(
            permuted_df.withColumn("undone", feistel(F.col("a"), radices, "a", True))
        )
    )
    assert (
        sorted(encrypted_a) == sorted(encrypted_b) == list(plaintext) == list(decrypted)
    )
    assert (
        sum(a == b for a, b in zip(encrypted_a, encrypted_b)) < 10
        and sum(a == b for a, b in zip(encrypted_a, plaintext)) < 10
    )


def test_depseudonymize_restores_every_format(spark, images):
    restored_df = depseudonymize(
        corpus.documents(
            spark, [(None, pseudonym, value) for value, pseudonym in images.items()]
        ),
        KEY,
    )
    assert collect_tuples(restored_df.select("text", "lang")) == sorted(
        (value, value) for value in VALID_CASES
    )


def test_ambiguous_date_formats_round_trip_without_collisions(spark):
    days = [datetime(2000, 1, 1) + timedelta(offset) for offset in range(366)]
    templates = (
        "{0:%d/%m/%Y}",
        "{0:%m/%d/%Y}",
        "{0.day}/{0.month}/{0.year}",
        "{0.month}/{0.day}/{0.year}",
    )
    dates = sorted(
        {
            template.format(day)
            for day in days
            for template in (*templates, "{0.day} {0:%b %Y}")
        }
    )
    docs = corpus.documents(spark, [(1, "; ".join(dates))])
    [(pseudonymized, count)] = collect_tuples(
        pseudonymize(docs, KEY).select("text", "n_pseudonyms")
    )
    assert (
        count == len(set(pseudonymized.split("; "))) == len(dates)
        and pseudonymized.count("2000") < len(dates) / 20
    )
    assert collect_tuples(
        depseudonymize(corpus.documents(spark, [(1, pseudonymized)]), KEY).select(
            "text"
        )
    ) == [("; ".join(dates),)]


def test_job_replaces_only_pii_in_sample_documents(spark, plain_tables):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\b\d+\.\d+\.\d+\.\d+\b|\b\d{16}\b"
    )
    result_df = jobs.pseudonymize_documents(spark, plain_tables.folder)
    assert corpus.has_no_python_udfs_or_cross_joins(
        corpus.get_executed_plan(result_df)
    ) and "Exchange" not in corpus.get_executed_plan(result_df)
    originals = {row["doc_id"]: row["text"] for row in plain_tables.rows("documents")}
    n_values = 0
    for doc_id, text, count in collect_tuples(result_df):
        values = [
            value
            for value in pii_pattern.findall(originals[doc_id])
            if not value.isdigit() or passes_luhn(value)
        ]
        assert count == len(values) and not any(value in text for value in values)
        assert pii_pattern.sub("", text) == pii_pattern.sub("", originals[doc_id])
        n_values += count
    assert n_values > 20


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError, match="key"):
        pseudonymize(corpus.documents(spark, []), "")
