"""Extending verdicts to open hits. The small cases are made up for the tests."""

import math
import zlib
from statistics import fmean

import pytest

from tests.support import (
    article,
    assert_same_rows,
    create_df,
    collect_dicts,
    write_inputs,
)
from tonewatch.operators.dismissals import VERDICTS_SCHEMA
from tonewatch.operators.match_odds import (
    predict_hit_probabilities,
    expected_risk,
    hit_features,
    select_most_uncertain,
)
from tonewatch.operators.metadata import enrich_articles
from tonewatch.plans.match_odds import estimate_match_probabilities
from tonewatch.plans.shared import JobData
from tonewatch.plans.shared_sql import BASE_CTES
from tonewatch.sources.scratch import materialize

ESTIMATES_SCHEMA = "vendor_id string, document_identifier string, story int, tone double, is_vendor boolean, probability double"

LABELLED_HITS_SQL = f"""{BASE_CTES},
verdicts AS (
    SELECT vendor_id, document_identifier, arg_max(is_vendor, review_id) AS is_vendor
    FROM mention_reviews WHERE is_vendor IS NOT NULL GROUP BY ALL
),
stories AS (SELECT document_identifier, min(list_sort(entities))::VARCHAR AS story FROM negative GROUP BY ALL)
FROM hits LEFT JOIN verdicts USING (vendor_id, document_identifier) JOIN stories USING (document_identifier)
"""


def build_hit_features(spark, data_dir: str, verdicts: list[tuple]):
    data = JobData(spark, data_dir)
    articles_df = enrich_articles(data.negative_news, data.titles)
    return materialize(
        hit_features(
            articles_df, data.vendors, create_df(spark, VERDICTS_SCHEMA, verdicts)
        )
    )


def predict_held_out_hits(spark, tables) -> list[tuple[float, bool]]:
    """Hold out a third of the stories, train on the rest and return (probability, label) for each held-out hit."""
    train_verdicts, holdout_labels = [], {}
    for hit in tables.rows(f"{LABELLED_HITS_SQL} WHERE is_vendor IS NOT NULL"):
        if zlib.crc32(hit["story"].encode()) % 3:
            train_verdicts.append(
                (hit["vendor_id"], hit["document_identifier"], 1, hit["is_vendor"])
            )
        else:
            holdout_labels[hit["vendor_id"], hit["document_identifier"]] = hit[
                "is_vendor"
            ]
    estimates = collect_dicts(
        predict_hit_probabilities(
            build_hit_features(spark, tables.folder, train_verdicts)
        )
    )
    probabilities = {
        (hit["vendor_id"], hit["document_identifier"]): hit["probability"]
        for hit in estimates
    }
    return [
        (probabilities[hit_key], label) for hit_key, label in holdout_labels.items()
    ]


def test_holdout_auc_exceeds_threshold(spark, plain_tables):
    estimates = predict_held_out_hits(spark, plain_tables)
    positives, negatives = (
        [prob for prob, label in estimates if label is target]
        for target in (True, False)
    )
    assert min(len(positives), len(negatives)) > 20
    assert fmean((a > b) + (a == b) / 2 for a in positives for b in negatives) > 0.75


def test_every_hit_keeps_its_label_and_has_valid_probability(spark, tables):
    estimates_df = estimate_match_probabilities(spark, tables.folder).filter(
        "probability BETWEEN 0 AND 1"
    )
    assert_same_rows(estimates_df.drop("probability"), tables.rows(LABELLED_HITS_SQL))


def test_label_contributes_to_similar_hits_without_leaking_into_own_features(
    spark, tmp_path
):
    entities_by_url = {
        "judged": "apex;bolt",
        "reprint": "apex;bolt",
        "similar": "apex;bolt;crane",
        "other": "apex mining",
    }
    articles = [article(url, entities) for url, entities in entities_by_url.items()]
    watchlist = [(1, "a", None, "Apex Mining", "apex")]
    data_dir = write_inputs(
        tmp_path, news_articles=articles, article_meta=[], watchlist=watchlist
    )
    hits = collect_dicts(
        build_hit_features(
            spark, data_dir, [("a", "judged", 1, False), ("a", "unknown", 2, True)]
        )
    )
    nonzero_features = {
        hit["document_identifier"]: {
            name for name in hit if name.endswith(("_for", "_against")) and hit[name]
        }
        for hit in hits
    }
    assert nonzero_features == {
        "judged": set(),
        "reprint": {
            "vendor_against",
            "name_against",
            "company_against",
            "story_against",
        },
        "similar": {"vendor_against", "name_against", "company_against"},
        "other": {"vendor_against"},
    }


def test_uncertainty_groups_reprints_and_excludes_labelled_hits(spark):
    hits = [
        ("a", "confirmed", 1, -5.0, True, 0.1),
        ("a", "dismissed", 2, -7.0, False, 0.9),
        ("a", "original", 3, -4.0, None, 0.5),
        ("a", "reprint", 3, -2.0, None, 0.5),
        ("a", "alone", 4, -10.0, None, 0.8),
        ("b", "settled", 4, -3.0, True, 0.5),
    ]
    estimates_df = create_df(spark, ESTIMATES_SCHEMA, hits)
    scores = [
        tuple(row.values())
        for row in collect_dicts(expected_risk(estimates_df).orderBy("vendor_id"))
    ]
    assert scores == [
        pytest.approx(("a", 5, 3, 28.0, 5 + 3 + 8, math.hypot(3, 4))),
        ("b", 1, 0, 3.0, 3.0, 0.0),
    ]
    review_queue = [
        tuple(row.values())
        for row in collect_dicts(select_most_uncertain(estimates_df, limit=5))
    ]
    assert review_queue == [
        pytest.approx(("a", "alone", 0.8, 1, 4.0)),
        ("a", "original", 0.5, 2, 3.0),
    ]
