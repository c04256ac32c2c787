"""Namesakes are told from vendors in a feed that is made up for the test, so that the truth is known."""

import random
from collections import Counter

from tests.support import article, assert_same_rows, collect_dicts, utc, write_inputs
from tonewatch.plans.matching import disambiguate_namesakes
from tonewatch.plans.shared_sql import BASE_CTES


def test_detects_synthetic_namesakes(spark, tmp_path):
    rng = random.Random(0)
    articles, meta = [], []

    def add_articles(scenario, count, name, person=None, topic=""):
        for _ in range(count):
            url = f"{scenario}/{len(articles)}"
            unrelated_orgs = [f"firm {rng.randrange(400)}" for _ in range(2)]
            articles.append(
                article(url, ";".join([name, *unrelated_orgs]), persons=person)
            )
            meta.append(
                (
                    url,
                    utc(2024, 5, 7),
                    f"{rng.choice(['fined', 'sued', 'raided'])} {topic}",
                    "ENGLISH",
                )
            )

    add_articles("background", 600, "")
    add_articles("full name", 15, "apex mining", person="ann lee", topic="copper")
    add_articles("full name alone", 3, "apex mining")
    add_articles("with manager", 5, "apex", person="ann lee")
    add_articles("with topic", 5, "apex", topic="copper")
    add_articles("another apex", 60, "apex")
    add_articles("first twin", 10, "nova shipping lines", person="bo ek")
    add_articles("second twin", 10, "nova foods group", person="cy oh")
    add_articles("shared name", 5, "nova holdings", person="bo ek")
    watchlist = [
        (1, "apex", None, "Apex Mining", "apex"),
        (2, "ships", None, "Nova Shipping Lines", "nova holdings"),
        (3, "foods", None, "Nova Foods Group", "nova holdings"),
    ]
    input_dir = write_inputs(
        tmp_path, news_articles=articles, article_meta=meta, watchlist=watchlist
    )
    classified_hits = collect_dicts(disambiguate_namesakes(spark, input_dir))
    verdicts = Counter(
        (row["vendor_id"], row["document_identifier"].split("/")[0], row["verdict"])
        for row in classified_hits
    )
    assert verdicts == {
        ("apex", "full name", "vendor"): 15,
        ("apex", "full name alone", "likely_vendor"): 3,
        ("apex", "with manager", "vendor"): 5,
        ("apex", "with topic", "vendor"): 5,
        ("apex", "another apex", "namesake"): 60,
        ("ships", "first twin", "vendor"): 10,
        ("foods", "second twin", "vendor"): 10,
        ("ships", "shared name", "vendor"): 5,
        ("foods", "shared name", "namesake"): 5,
    }


def test_every_hit_gets_one_verdict(spark, tables):
    classified_df = disambiguate_namesakes(spark, tables.folder).dropna(
        subset="verdict"
    )
    assert_same_rows(
        classified_df.select("vendor_id", "document_identifier"),
        tables.rows(f"{BASE_CTES} FROM hits"),
    )


def test_high_confidence_verdicts_agree_with_mention_reviews(spark, plain_tables):
    reviews = plain_tables.rows(
        "FROM mention_reviews WHERE is_vendor IS NOT NULL ORDER BY review_id"
    )
    labels = {
        (row["vendor_id"], row["document_identifier"]): row["is_vendor"]
        for row in reviews
    }
    confident_df = disambiguate_namesakes(spark, plain_tables.folder).filter(
        "verdict IN ('vendor', 'namesake')"
    )
    verdicts = {
        (row["vendor_id"], row["document_identifier"]): row["verdict"] == "vendor"
        for row in collect_dicts(confident_df)
    }
    agreements = [
        verdicts[hit] == labels[hit] for hit in verdicts.keys() & labels.keys()
    ]
    assert sum(agreements) >= 0.8 * len(agreements) > 10
