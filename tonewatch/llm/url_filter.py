"""Classify pages by URL using explicit rules first, then a weighted vocabulary matched with Aho-Corasick."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.frames import wrap_rows, unwrap_rows
from tonewatch.llm.url_terms import COMPOUND_WORD_PARTS, SOFT_TERMS, STRICT_TERMS
from tonewatch.llm.words import lower_ascii, text_or_empty
from tonewatch.session import collect_bounded

MAX_TERMS = "spark.tonewatch.maxUrlTerms"

_NOT_LETTERS = re.compile(r"[\W\d_]+")


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Vocabulary:
    """Terms that block a URL: any ``strict`` one, or ``min_soft_terms`` distinct soft ones totaling ``min_weight``.

    Both thresholds are minimums. ``glue`` words are neutral, but can form compound words with the terms.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=lambda: SOFT_TERMS)
    min_soft_terms: int = 2
    min_weight: float = 1.0
    glue: Sequence[str] = COMPOUND_WORD_PARTS

    @classmethod
    def from_table(cls, terms: DataFrame) -> "Vocabulary":
        """Build a vocabulary from ``term`` and ``weight`` columns: strict if >= 1, glue if <= 0 or null, else soft.

        Duplicate terms use their maximum weight, and null terms are ignored. Raises an error if the term count
        exceeds the session's ``MAX_TERMS`` setting (default 10,000).
        """
        max_weights = (
            terms.dropna(subset="term")
            .groupBy("term")
            .agg(F.coalesce(F.max("weight"), F.lit(0.0)))
        )
        weights = dict(collect_bounded(max_weights.orderBy("term"), MAX_TERMS))
        soft = {term: weight for term, weight in weights.items() if 0 < weight < 1}
        strict = [term for term, weight in weights.items() if weight >= 1]
        return cls(
            strict, soft, glue=[term for term, weight in weights.items() if weight <= 0]
        )


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule] = (),
    vocabulary: Vocabulary = Vocabulary(),
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule``, ``verdict`` and vocabulary match columns.

    The longest matching rule applies, with ties resolved to ``block``. If no rule matches, the vocabulary is used.
    Terms are matched case-insensitively against the whole percent-decoded URL. A match must be delimited by
    non-letters or be part of a compound made entirely of terms and glue words: ``porn`` matches ``freeporn``, but
    ``sex`` does not match ``essex``. The match columns are ``strict_hits`` and ``soft_hits`` (occurrence counts), the
    distinct ``soft_terms`` and their ``soft_weight``. A URL that is null or lacks ``://`` has an empty host and path.

    Rules and terms are sent to the executors, so URLs are never shuffled. Time per URL is independent of the number
    of rules and terms. Duplicate rows are preserved, and empty input produces empty output. Other columns pass
    through unless an output column has the same name.
    """
    url = text_or_empty(url_col)
    host, path = (
        F.regexp_extract(url, "://([^/?#]*+)([^?#]*+)", group) for group in (1, 2)
    )
    parsed = wrap_rows(pages, host=lower_ascii(host), path=path, url=url)
    with_matches = _with_matching_rule(parsed, rules).withColumn(
        "found", _find_vocabulary_matches(F.col("url"), vocabulary)
    )
    match_cols = {
        name: F.col("found")[name]
        for name in ("strict_hits", "soft_hits", "soft_terms", "soft_weight")
    }
    has_min_terms = F.size(match_cols["soft_terms"]) >= vocabulary.min_soft_terms
    has_min_weight = match_cols["soft_weight"] >= vocabulary.min_weight
    term_verdict = F.when(
        (match_cols["strict_hits"] > 0) | (has_min_terms & has_min_weight), "block"
    ).otherwise("allow")
    output_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("ruling.rule"),
    }
    return unwrap_rows(
        with_matches,
        output_cols
        | {"verdict": F.coalesce("ruling.verdict", term_verdict)}
        | match_cols,
    )


def _with_matching_rule(urls: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Add a ``ruling`` struct with the longest matching ``rule`` and its ``verdict``, looked up by host suffix."""
    rules_by_host = defaultdict(list)
    for rule in rules:
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block: {rule}")
        name = rule.host.lower() + rule.path
        rules_by_host[rule.host.lower()].append(
            {
                "length": len(name),
                "verdict": rule.verdict,
                "rule": name,
                "to": rule.path,
            }
        )
    if not rules_by_host:
        return urls.withColumn(
            "ruling", F.lit(None).cast("struct<verdict: string, rule: string>")
        )

    rules_df = urls.sparkSession.createDataFrame(
        pa.table({"domain": list(rules_by_host), "rules": list(rules_by_host.values())})
    )
    matching_rules = []
    for n_labels in sorted({host.count(".") + 1 for host in rules_by_host}):
        domain_col = f"domain_{n_labels}"
        rules_col = f"rules_{n_labels}"
        host_suffix = F.substring_index("host", ".", -n_labels)
        urls = urls.join(
            F.broadcast(rules_df.toDF(domain_col, rules_col)),
            F.col(domain_col) == host_suffix,
            "left",
        )
        matching_rules.append(
            F.array_max(
                F.filter(rules_col, lambda rule: F.startswith("path", rule["to"]))
            )
        )
    return urls.withColumn("ruling", F.array_max(F.array(matching_rules)))


def _normalize_letter_runs(text: str) -> str:
    """Percent-decode and casefold the text, then return its letter runs, each surrounded by single spaces."""
    return _NOT_LETTERS.sub(" ", f" {unquote(text).casefold()} ")


def _bounded_terms(automaton: ahocorasick.Automaton, normalized_url: str) -> list[str]:
    """Return the matched terms that reach a word boundary on both sides, directly or through adjacent matches."""
    matches = [
        (last + 1 - length, last + 1, term)
        for last, (term, length) in automaton.iter(normalized_url)
    ]
    left_reachable, right_reachable = set(), set()
    for start, end, _ in matches:
        if normalized_url[start - 1] == " " or start in left_reachable:
            left_reachable.update((start, end))
    for start, end, _ in reversed(matches):
        if normalized_url[end] == " " or end in right_reachable:
            right_reachable.update((start, end))
    return [
        term
        for start, end, term in matches
        if term and start in left_reachable and end in right_reachable
    ]


def _find_vocabulary_matches(url: Column, vocabulary: Vocabulary) -> Column:
    strict_terms = set(vocabulary.strict)
    soft_weights = dict(vocabulary.soft)
    term_by_word = dict.fromkeys(vocabulary.glue) | {
        term: term for term in (*soft_weights, *sorted(strict_terms))
    }
    if invalid_terms := [
        word for word in term_by_word if _normalize_letter_runs(word) == " "
    ]:
        raise ValueError(f"terms must have letters: {invalid_terms}")

    def score_url(
        automaton: ahocorasick.Automaton, url: str
    ) -> tuple[int, int, list[str], float]:
        hits = Counter(
            _bounded_terms(automaton, _normalize_letter_runs(url))
            if term_by_word
            else ()
        )
        soft_terms = sorted(hits.keys() - strict_terms)
        soft_hits = sum(hits[term] for term in soft_terms)
        return (
            hits.total() - soft_hits,
            soft_hits,
            soft_terms,
            round(sum(soft_weights[term] for term in soft_terms), 9),
        )

    @F.arrow_udf(
        "strict_hits int, soft_hits int, soft_terms array<string>, soft_weight double"
    )
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for word, term in term_by_word.items():
            pattern = _normalize_letter_runs(word).strip()
            automaton.add_word(pattern, (term, len(pattern)))
        automaton.make_automaton()
        count_fields = {"strict_hits": pa.int32(), "soft_hits": pa.int32()}
        result_type = pa.struct(
            count_fields
            | {"soft_terms": pa.list_(pa.string()), "soft_weight": pa.float64()}
        )
        for urls in batches:
            yield pa.array(
                [score_url(automaton, url) for url in urls.to_pylist()], result_type
            )

    return score_batches(url)
