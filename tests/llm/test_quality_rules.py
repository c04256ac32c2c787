"""Tests for text statistics against a Python reference, and for robust covariance against exhaustive subset search."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support import (
    assert_same_rows,
    create_df,
    collect_dicts,
    settings,
    collect_tuples,
)
from tonewatch.llm import jobs
from tonewatch.llm.quality_rules import QualityRules
from tonewatch.llm.robust_covariance import RobustCovariance, chi_squared_quantile


def compute_reference_statistics(text: str | None) -> dict:
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_indices = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated_indices),
        "base_failed": len(words) < 50 or 2 * len(repeated_indices) > len(words),
    }


def fit_group_estimates(
    spark, groups: dict[str, np.ndarray]
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return the robust mean and covariance fitted to each group of 2D points."""
    rows = [
        (name, *point) for name, points in groups.items() for point in points.tolist()
    ]
    vectors_df = create_df(spark, "group string, x double, y double", rows).withColumn(
        "vector", F.array("x", "y")
    )
    estimates = {}
    for name, _, whitening in collect_tuples(
        RobustCovariance([0.01, 0.01]).fit(vectors_df)
    ):
        matrix = np.reshape(whitening, (2, 3))
        cov_factor = np.linalg.inv(matrix[:, 1:])
        estimates[name] = -cov_factor @ matrix[:, 0], cov_factor @ cov_factor.T
    return estimates


def test_text_statistics_match_reference(spark):
    rng = random.Random(14)
    fragments = [*"abé𠀀#<\xa0\x1c", " ", " ", " ", "\n", "\n", "\r\n", "\v"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(200)
    ] + corpus.EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (None, "a b c " * 50), (None, "a b c " * 50)]
    result_df = QualityRules().judge(
        corpus.with_conflicting_columns(corpus.documents(spark, rows))
    )
    expected = [
        compute_reference_statistics(text) | {"doc_id": doc_id} for doc_id, text in rows
    ]
    assert_same_rows(result_df.select(*expected[0]), expected)
    assert result_df.filter("base_failed AND (kept OR distance IS NOT NULL)").isEmpty()


def test_robust_covariance_tolerates_25_percent_outliers_and_finds_optimal_subset(
    spark,
):
    rng = np.random.default_rng(15)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    large = np.vstack(
        [
            rng.multivariate_normal([5, -5], covariance, 4000),
            rng.normal([8, -9], 0.1, (1200, 2)),
        ]
    )
    small = np.vstack([rng.normal(0, 1, (9, 2)), rng.normal(30, 1, (3, 2))])
    with settings(spark, corpus.NO_BROADCAST_CONF):
        estimates = fit_group_estimates(
            spark, {"large": large, "small": small, "alike": np.ones((50, 2))}
        )

    assert estimates["large"][0] == pytest.approx([5, -5], abs=0.1)
    assert estimates["large"][1] == pytest.approx(covariance, rel=0.2)
    best_subset = min(
        combinations(small, 9),
        key=lambda subset: np.linalg.det(np.cov(np.transpose(subset))),
    )
    assert estimates["small"][0] == pytest.approx(np.mean(best_subset, axis=0))
    assert estimates["alike"][1] == pytest.approx(np.eye(2) * 1e-4)


def test_outliers_are_detected_per_language_and_source(spark):
    rng = random.Random(16)
    rows = [(0, corpus.prose(rng, 120), "short", None) for _ in range(40)]
    rows += [(0, corpus.prose(rng, 120, (5, 8)), "long", None) for _ in range(40)]
    rows += [
        (1, corpus.prose(rng, 120, (5, 8)), "short", None),
        (2, corpus.prose(rng, 120).upper(), "short", None),
        (3, corpus.prose(rng, 120).replace(" ", " | "), "short", None),
        (0, corpus.prose(rng, 20_000, (5, 8)), "long", None),
        (4, corpus.prose(rng, 120).upper(), "short", "alone"),
        (0, corpus.prose(rng, 120).upper(), "alone", None),
    ]
    rejected_df = QualityRules().judge(corpus.documents(spark, rows)).filter("NOT kept")
    assert collect_tuples(rejected_df.select("doc_id", "base_failed")) == [
        (1, False),
        (2, False),
        (3, False),
        (4, False),
    ]


def test_atypical_style_is_kept_in_large_source_and_rejected_in_small_source(spark):
    rng = random.Random(17)
    rows = [(0, corpus.prose(rng, 120), "l", "usual") for _ in range(1500)]
    rows += [(0, corpus.prose(rng, 120, (4, 6)), "l", "technical") for _ in range(500)]
    rows += [(1, corpus.prose(rng, 120, (4, 6)), "l", "small") for _ in range(3)]
    rejected_df = QualityRules().judge(corpus.documents(spark, rows)).filter("NOT kept")
    assert collect_tuples(rejected_df.select("doc_id")) == [(1,)] * 3


def test_junk_is_rejected_when_every_source_is_small(spark, plain_tables):
    labels = {row["doc_id"]: row["quality"] for row in plain_tables.rows("labels")}
    docs = jobs.read_table(spark, plain_tables.folder, "documents").withColumn(
        "source", F.col("doc_id") % 400
    )
    results = collect_dicts(QualityRules().judge(docs).filter("NOT base_failed"))
    junk_keep_flags, good_keep_flags = (
        [row["kept"] for row in results if labels.get(row["doc_id"]) == quality]
        for quality in (0, 1)
    )
    assert np.mean(good_keep_flags) >= 0.98 and np.mean(junk_keep_flags) <= 0.1


def test_job_keeps_good_samples_and_rejects_junk(spark, plain_tables):
    labels = {row["doc_id"]: row["quality"] for row in plain_tables.rows("labels")}
    results = collect_dicts(
        jobs.apply_quality_rules(spark, plain_tables.folder).filter("NOT base_failed")
    )
    junk_keep_flags, good_keep_flags = (
        [row["kept"] for row in results if labels.get(row["doc_id"]) == quality]
        for quality in (0, 1)
    )
    assert np.mean(good_keep_flags) >= 0.98 and np.mean(junk_keep_flags) <= 0.15


def test_chi_squared_quantiles_match_tabulated_values():
    quantiles = [chi_squared_quantile(0.975, 2), chi_squared_quantile(0.5, 5)]
    assert quantiles == pytest.approx([7.378, 4.351], abs=1e-3)
