"""Tests that the forecast ranks vendors well without data leakage from the holdout year."""

import numpy as np
import pytest

from tests.support import (
    article,
    assert_same_rows,
    collect_dicts,
    collect_tuples,
    utc,
    write_inputs,
)
from tonewatch.operators.forecast import coverage_features
from tonewatch.plans.shared import JobData
from tonewatch.plans.shared_sql import BASE_CTES
from tonewatch.plans.trends import forecast_adverse_news

OUTCOMES_SQL = f"""{BASE_CTES}
SELECT vendor_id, count(*) FILTER (loaded_at >= '2024-07-01' AND loaded_at < '2025-07-01') > 0 AS had_news
FROM codes LEFT JOIN matches USING (vendor_id) LEFT JOIN negative USING (record_no)
GROUP BY vendor_id
"""


def test_holdout_auc_meets_threshold_without_data_leakage(spark, tables, tmp_path):
    forecasts_df = forecast_adverse_news(spark, tables.folder, str(tmp_path / "out"))
    assert_same_rows(forecasts_df.drop("probability"), tables.rows(OUTCOMES_SQL))
    rows = collect_dicts(forecasts_df)
    positives, negatives = (
        [row["probability"] for row in rows if row["had_news"] is label]
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
    assert (
        auc >= 0.7
        and 0 <= min(positives + negatives)
        and max(positives + negatives) <= 1
    )
    [report] = collect_dicts(
        spark.read.parquet(str(tmp_path / "out/reports/forecast_quality"))
    )
    assert report["roc_area"] == pytest.approx(auc)

    history = [
        tuple(row.values())
        for row in tables.rows("news_articles")
        if row["partition_time"] < utc(2024, 7, 1)
    ]
    watchlist = [tuple(row.values()) for row in tables.rows("watchlist")]
    no_holdout_df = forecast_adverse_news(
        spark, write_inputs(tmp_path / "in", news_articles=history, watchlist=watchlist)
    )
    assert collect_tuples(no_holdout_df.drop("had_news")) == collect_tuples(
        forecasts_df.drop("had_news")
    )


def test_falls_back_to_base_rate_without_training_signal(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        news_articles=[article("u", "acme", loaded=utc(2025, 1, 1))],
        watchlist=[(1, "a", None, "Acme"), (2, "b", None, "Bolt")],
    )
    assert collect_tuples(forecast_adverse_news(spark, data_dir)) == [
        ("a", 0.25, True),
        ("b", 0.25, False),
    ]


def test_history_feature_has_unbounded_lookback(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        news_articles=[
            article("u", "acme", loaded=utc(2019, 1, 2)),
            article("v", "acme", loaded=utc(1999, 1, 2)),
        ],
        watchlist=[(1, "a", None, "Acme")],
    )
    data = JobData(spark, data_dir)
    features_df = coverage_features(
        data.toned_articles, data.vendors, utc(2024, 7, 1), data.rules
    )
    assert (
        collect_tuples(features_df.select("mentions_history", "mentions_year"))
        == [(pytest.approx(np.log1p(2)), 0)] * 2
    )
