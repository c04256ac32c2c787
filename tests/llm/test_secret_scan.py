"""Secrets by pattern and by novelty. Every key and password is made up for the tests, most by a seeded generator."""

import random
import re
import string
import sysconfig
from collections import Counter
from hashlib import sha256
from pathlib import Path

from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support import collect_dicts, collect_tuples
from tonewatch.llm import jobs
from tonewatch.llm.secret_scan import NoveltyScorer, SecretScanner, common_identifiers

BASE_62 = string.ascii_letters + string.digits


def generate_fake_key(seed: int, length: int = 32, alphabet: str = BASE_62) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_novel_secrets(spark, texts: list[str], identifiers=()) -> list[list[str]]:
    rows = collect_dicts(
        SecretScanner()
        .scan(corpus.documents(spark, enumerate(texts)), identifiers)
        .orderBy("doc_id")
    )
    return [
        [
            row["text"][s["start"] : s["end"]]
            for s in row["secrets"]
            if s["kind"] == "novel"
        ]
        for row in rows
    ]


def find_reference_spans(text: str) -> list[str]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    for kind, pattern, min_length in ("access", "AKIA[A-Z0-9]+", 20), (
        "hex",
        "[0-9a-f]+",
        24,
    ):
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if len(match[0]) >= min_length
        ]
    return ["%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])]


def test_job_reports_all_pattern_spans_and_no_novel_spans_in_samples(
    spark, plain_tables, tmp_path
):
    rng = random.Random(5)
    samples = [row["text"] for row in plain_tables.rows("documents")]
    fragments = [
        "Token",
        "API_key",
        "to\N{KELVIN SIGN}en",
        "=",
        ": ",
        '"',
        "AKIA",
        "X7" * 8,
        "0af" * 4,
        "𠀀",
        " ",
        "\n",
    ]
    texts = (
        samples
        + corpus.EDGE_CASE_TEXTS
        + ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    )
    corpus.documents(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    results = collect_tuples(jobs.scan_secrets(spark, str(tmp_path)))
    totals = Counter()
    assert len(results) == len(texts)
    for doc_id, *counts, digest, spans in results:
        expected = find_reference_spans(texts[doc_id] or "")
        kind_counts = Counter(span.partition(":")[0] for span in expected)
        assert counts == [
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        ]
        assert digest == sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("novel")
        ] == expected
        assert doc_id >= len(samples) or "novel" not in spans
        totals += kind_counts
    assert len(totals) == 3 and min(totals.values()) > 20


def test_reports_full_assignment_span_and_redacts_only_value(spark, tmp_path):
    texts = [
        f'𠀀 token = "{"0af" * 8}"',
        f"API_KEY:{generate_fake_key(1)}",
        "passwd=short",
    ]
    corpus.documents(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    scanned_df = jobs.scan_secrets(spark, str(tmp_path)).select(
        "doc_id", "spans", "base_sha256"
    )
    expected = enumerate(["assign:2:35,hex:11:35", "assign:0:40", ""])
    assert collect_tuples(scanned_df) == [
        (doc_id, spans, sha256(spans.encode()).hexdigest())
        for doc_id, spans in expected
    ]
    redacted_df = jobs.redact_secrets(spark, str(tmp_path)).select("doc_id", "text")
    assert collect_tuples(redacted_df) == list(
        enumerate(['𠀀 token = "<secret>"', "API_KEY:<secret>", "passwd=short"])
    )


def test_detects_keys_injected_into_real_code_with_high_precision_and_recall(spark):
    sources = [
        path.read_text(errors="replace")
        for path in sorted(Path(sysconfig.get_path("stdlib")).glob("*.py"))
    ]
    identifiers = common_identifiers(corpus.documents(spark, enumerate(sources[::2])))
    held_out = [source for source in sources[1::2] if len(source) > 2000]
    templates = [
        'stripeKey = "{}"',
        "Authorization: Bearer {}",
        "export DB_PASS={}",
        "# the signing key is {}.",
    ]
    alphabets = [BASE_62, BASE_62 + "+/", "0123456789ABCDEF"]
    keys = [
        generate_fake_key(n, 20 + n % 25, alphabets[n % 3])
        for n in range(len(held_out))
    ]
    texts_with_keys = [
        f"{text[:1000]}\n{templates[n % 4].format(keys[n])}\n{text[1000:]}"
        for n, text in enumerate(held_out)
    ]

    detected = find_novel_secrets(spark, texts_with_keys, identifiers)
    true_positives = sum(key in secrets for key, secrets in zip(keys, detected))
    assert true_positives >= 0.95 * len(keys) > 30 and true_positives >= 0.9 * sum(
        map(len, detected)
    )


def test_random_strings_are_flagged_only_in_sensitive_context(spark):
    key = generate_fake_key(1)
    pem_lines = [generate_fake_key(seed, 64) for seed in (2, 3)]
    cases = {
        f"request id {key}": [],
        f"the monkey {key} has an author {key}": [],
        f"a key\n{key}": [],
        f"key = {'x1' * 20}, or key = your_own_key_goes_here": [],
        f"é 𠀀 AWSSecretKey: {key}== and again the key {key}==": [f"{key}=="] * 2,
        f"postgres://app:{key}@db.example/main": [key],
        "\n".join(
            [
                "-----BEGIN MADE UP PRIVATE KEY-----",
                *pem_lines,
                "-----END MADE UP PRIVATE KEY-----",
                key,
            ]
        ): pem_lines,
    }
    assert find_novel_secrets(
        spark, list(cases), "your own key goes here".split()[::-1]
    ) == list(cases.values())


def test_detects_keys_in_code_and_config_formats(spark):
    key = generate_fake_key(1)
    pem_lines = [generate_fake_key(seed, 64) for seed in (2, 3)]
    password = (
        f"{generate_fake_key(4, 7)}&{generate_fake_key(5, 7)}?{generate_fake_key(6, 7)}"
    )
    sensitive_templates = [
        'api_key:\n  "{}"',
        'SECRET = (\r\n    "{}"\r\n)',
        "token: >-\n  {}",
        "keys:\n  - {}",
        "<password>\n  {}\n</password>",
        "- name: DB_PASSWORD\n  value: {}",
        '"name": "apiKey",\n"value": "{}"',
        "secretkey = {}",
        "PGPASS {}",
    ]
    benign_templates = [
        "the key is lost.\n{}",
        "key: short\nrequest: {}",
        "auth:\n  request: {}",
        "turnkey = {}",
    ]
    header = "-----BEGIN MADE UP PRIVATE KEY"
    cases = {template.format(key): [key] for template in sensitive_templates} | {
        template.format(key): [] for template in benign_templates
    }
    cases |= {
        f'password: "{password}"': [password],
        f"settings['db_pass'] = '{password}'": [password],
        f"postgres://app:{password}@db.example/main": [password],
        f'auth = "https://a.example/?sig={key}"': [key],
        "\n".join(
            [
                f"{header}-----",
                "Proc-Type: 4,ENCRYPTED",
                "DEK-Info: AES-128-CBC,0A1B",
                "",
                *pem_lines,
            ]
        ): pem_lines,
        "\n".join([f"{header} BLOCK-----", "Version: 2", "", *pem_lines]): pem_lines,
        "\\n".join([f"{header}-----", *pem_lines]): pem_lines,
        '\\n" +\n  "'.join([f"{header}-----", *pem_lines]): pem_lines,
    }
    assert (
        dict(zip(cases, find_novel_secrets(spark, list(cases), ["example", "https"])))
        == cases
    )


def test_redact_replaces_exactly_the_detected_spans(spark):
    rng = random.Random(2)
    fragments = [
        "token=",
        "key ",
        "AKIA" + "X7" * 8,
        "0af" * 9,
        generate_fake_key(1),
        "plain words",
        "𠀀",
        " ",
        "\n",
    ]
    texts = corpus.EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=12)) for _ in range(200)
    ]
    docs = corpus.documents(spark, enumerate(texts))

    def reference_redact(row: dict) -> tuple:
        secret_indices = {
            i for span in row["secrets"] for i in range(span["start"], span["end"])
        }
        span_starts = {i for i in secret_indices if i - 1 not in secret_indices}
        output_parts = (
            "[x]" if i in span_starts else "" if i in secret_indices else char
            for i, char in enumerate(row["text"] or "")
        )
        return row["doc_id"], row["text"] and "".join(output_parts), len(span_starts)

    expected = sorted(
        map(reference_redact, collect_dicts(SecretScanner().scan(docs, [])))
    )
    redacted_df = SecretScanner().redact(
        docs.withColumn("n_redacted", F.lit("mine")), [], marker="[x]"
    )
    assert (
        collect_tuples(redacted_df.select("doc_id", "text", "n_redacted")) == expected
    )
    assert (
        sum(count for *_, count in expected) > 200
        and collect_tuples(SecretScanner().redact(docs.limit(0), [])) == []
    )


def test_redacts_other_occurrences_of_keys_but_not_of_identifiers(spark):
    key = generate_fake_key(3)
    long_key = generate_fake_key(4, 1_000_000)
    identifier = "example_example_example"
    cases = {
        f"curl -u {key} host\nstripeKey = '{key}'\n/v1/x{key}y": "curl -u # host\nstripeKey = '#'\n/v1/x#y",
        f"password={key}\n𠀀 sent {key}": "password=#\n𠀀 sent #",
        f"token={long_key}\n{long_key}\n{long_key[:-1]}": f"token=#\n#\n{long_key[:-1]}",
        f"token = {identifier}\nprint({identifier})": f"token = #\nprint({identifier})",
    }
    texts = [*cases, *corpus.EDGE_CASE_TEXTS]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, enumerate(texts)))
    redacted_df = (
        SecretScanner()
        .redact(docs, identifier.split("_"), marker="#", with_copies=True)
        .select("doc_id", "text")
    )
    assert [
        doc_id
        for doc_id, text in collect_tuples(redacted_df)
        if text != cases.get(texts[doc_id], texts[doc_id])
    ] == []
    assert redacted_df.count() == len(texts)


def test_distinguishes_identifiers_from_keys_in_short_single_line_text(spark):
    words = [
        "current",
        "customer",
        "invoice",
        "number",
        "default",
        "handler",
        "primary",
        "column",
    ]
    identifiers = ["_".join(random.Random(seed).sample(words, 3)) for seed in range(30)]
    keys = [generate_fake_key(seed) for seed in range(30)]
    detected = find_novel_secrets(
        spark, [f"key = {value}" for value in identifiers + keys], words
    )
    assert detected == [[] for _ in identifiers] + [[key] for key in keys]


def test_dictionary_and_context_each_reduce_identifier_novelty():
    identifier = "quarterlyWarehouseManifest"
    words = ["quarterly", "warehouse", "manifest"]
    baseline = NoveltyScorer([]).measure(identifier, "")
    for n_bytes, novelty in NoveltyScorer(words).measure(identifier, ""), NoveltyScorer(
        []
    ).measure(identifier, "_".join(words)):
        assert (
            n_bytes < baseline[0] and novelty < SecretScanner.min_novelty < baseline[1]
        )


def test_common_identifiers_ranks_by_document_frequency_then_alphabetically(spark):
    texts = [
        "getUserName user user",
        "USER_NAME get id",
        "zeta user id",
        "zeta",
        None,
        "",
    ]
    docs = corpus.documents(spark, enumerate(texts)).repartition(3)
    assert common_identifiers(docs, size=3, min_docs=2) == ["user", "get", "name"]
    assert common_identifiers(docs.limit(0)) == []


def test_edge_case_rows_pass_through_without_shuffle(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "key " * 100_000,
        "token" + " " * 200_000,
        "://a:" * 50_000,
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [(None, text) for text in texts] * 2)
    )
    scanned_df = SecretScanner().scan(docs.withColumn("secrets", F.lit("mine")), [])
    assert collect_tuples(scanned_df) == [(*row, []) for row in collect_tuples(docs)]
    assert (
        "Exchange" not in corpus.get_executed_plan(scanned_df)
        and collect_tuples(SecretScanner().scan(docs.limit(0), [])) == []
    )
