"""URL rules and the weighted vocabulary. The addresses are made up for the tests."""

import random
import re

import pytest

from tests.llm import corpus
from tests.support import create_df, collect_tuples
from tonewatch.llm.jobs import URL_RULES, judge_page_urls
from tonewatch.llm.url_filter import Rule, Vocabulary, classify_urls

CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    (
        "https://Blog.Example.COM/en/1?x=/#y",
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "https://m.www.example.com/en/porn",
        "m.www.example.com",
        "/en/porn",
        "www.example.com/en/",
        "allow",
    ),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://example.com?to=http://a.net/fr/", "example.com", "", None, "allow"),
    ("://net/fr/a\nb", "net", "/fr/a\nb", "net/fr/", "block"),
    ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
    ("http://a.org/%70ORN_1", "a.org", "/%70ORN_1", None, "block"),
    ("http://a.org/?q=payday+loans", "a.org", "/", None, "block"),
    ("http://casino-bonus.org", "casino-bonus.org", "", None, "block"),
    ("http://casino.org/casino", "casino.org", "/casino", None, "allow"),
    ("http://free-farm.org", "free-farm.org", "", None, "allow"),
    (
        "http://essex.org/adult/specialist",
        "essex.org",
        "/adult/specialist",
        None,
        "allow",
    ),
    ("http://a.org?" + "a." * 200_000 + "porn", "a.org", "", None, "block"),
    ("http://freeporn.org", "freeporn.org", "", None, "block"),
    ("http://onlinecasino.org", "onlinecasino.org", "", None, "block"),
    ("http://bestcheappillsshop.org", "bestcheappillsshop.org", "", None, "block"),
    ("http://pornic.org/hotels", "pornic.org", "/hotels", None, "allow"),
    (
        "http://a.org/pharmacy/sleeping-pills",
        "a.org",
        "/pharmacy/sleeping-pills",
        None,
        "allow",
    ),
    (
        "http://a.org/wiki/Super_Bowl_XXX",
        "a.org",
        "/wiki/Super_Bowl_XXX",
        None,
        "allow",
    ),
]


def test_rules_take_precedence_and_terms_require_word_boundaries(spark):
    rows = [(page_id, case[0]) for page_id, case in enumerate(CASES)] * 2
    result_df = classify_urls(
        corpus.with_conflicting_columns(
            create_df(spark, "page_id int, url string", rows)
        ),
        URL_RULES,
    )
    actual_df = result_df.select(
        "page_id", "url", "host", "path", "rule", "verdict", "key"
    )
    assert collect_tuples(actual_df) == [
        (page_id, *case, "mine") for page_id, case in enumerate(CASES) for _ in range(2)
    ]


def test_term_counts_match_brute_force(spark):
    def count_hits(term: str, url: str) -> int:
        normalized = re.sub("[^ab]+", " ", f" {url} ")
        compound_pattern = "(?:aba|b b|a|ab|a a)*"
        starts = (
            start
            for start in range(len(normalized))
            if re.search(f" {compound_pattern}$", normalized[:start])
        )
        return sum(
            bool(re.match(f"{term}{compound_pattern} ", normalized[start:]))
            for start in starts
        )

    rng = random.Random(9)
    vocabulary = Vocabulary(["aba", "b b"], {"a": 0.25, "ab": 0.5, "a a": 1.0})
    urls = sorted("".join(rng.choices("aab-/7", k=14)) for _ in range(500))
    expected = [
        (
            url,
            *(
                sum(count_hits(term, url) for term in terms)
                for terms in (vocabulary.strict, vocabulary.soft)
            ),
        )
        + (
            sum(
                weight
                for term, weight in vocabulary.soft.items()
                if count_hits(term, url)
            ),
        )
        for url in urls
    ]
    result_df = classify_urls(
        create_df(spark, "url string", zip(urls)), vocabulary=vocabulary
    )
    assert (
        collect_tuples(
            result_df.select("url", "strict_hits", "soft_hits", "soft_weight")
        )
        == expected
    )


def test_block_rule_wins_ties_and_empty_vocabulary_is_allowed(spark):
    pages_df = create_df(spark, "url string", [("http://a.org/",)])
    result_df = classify_urls(
        pages_df, [Rule("block", "A.org"), Rule("allow", "a.org")], Vocabulary([], {})
    )
    assert collect_tuples(result_df.select("verdict", "soft_terms")) == [("block", [])]
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages_df, [Rule("deny", "a.org")])


def test_job_reads_terms_from_table_and_matches_python_reference(
    spark, plain_tables, tmp_path
):
    def classify_page(page_id: int, url: str) -> tuple:
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        host, words = corpus.ascii_lower(host), set(re.findall("[a-z]+", url.lower()))
        matches = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        if rule := max(
            matches, key=lambda rule: len(rule.host + rule.path), default=None
        ):
            return page_id, host, path, rule.host + rule.path, rule.verdict
        return (
            page_id,
            host,
            path,
            None,
            "block" if "feed" in words or {"html", "www"} <= words else "allow",
        )

    pages = [
        tuple(row.values())
        for row in plain_tables.rows("SELECT page_id, url FROM pages ORDER BY page_id")
    ]
    pages += [(10**9, "http://WWW.example.com/en/feed")]
    terms = [
        ("feed", 0.1),
        ("feed", 1.0),
        ("html", 0.5),
        ("www", 0.5),
        ("org", None),
        (None, 1.0),
    ]
    create_df(spark, "page_id bigint, url string", pages).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    create_df(spark, "term string, weight double", terms).write.parquet(
        f"{tmp_path}/url_terms.parquet"
    )
    actual = [row[:5] for row in collect_tuples(judge_page_urls(spark, str(tmp_path)))]
    assert (
        actual == [classify_page(*page) for page in pages]
        and len({row[3:] for row in actual}) == len(URL_RULES) + 2
    )
