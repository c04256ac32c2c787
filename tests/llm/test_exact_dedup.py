"""Tests for exact deduplication against a pure Python reference, including hash collisions."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support import assert_same_table, settings, collect_tuples
from tonewatch.llm import jobs, jobs_sql
from tonewatch.llm.exact_dedup import ExactDedup, md5_bytes
from tonewatch.llm.words import lower_ascii


def test_job_matches_reference_sql_without_python_udfs(spark, tables):
    with corpus.recorded_plans() as plans:
        result_df = jobs.find_exact_duplicates(spark, tables.folder)
    assert_same_table(result_df, tables.query(jobs_sql.EXACT_DUPLICATES_SQL))
    assert corpus.has_no_python_udfs_or_cross_joins(
        corpus.get_executed_plan(result_df), *plans
    )


@pytest.mark.parametrize(
    "digest, keep",
    [(md5_bytes, "largest"), (F.length, "smallest")],
    ids=["sound", "colliding"],
)
def test_groups_by_byte_identical_normalized_text(spark, digest, keep):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aAbÉé", k=rng.randint(1, 3))) for _ in range(200)]
    rows = list(enumerate(texts + ["Hot"] * 150 + corpus.EDGE_CASE_TEXTS * 2, -20))
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[corpus.ascii_lower(text)].append(doc_id)
    select_id = min if keep == "smallest" else max
    expected = [
        (doc_id, select_id(ids), len(ids), doc_id == select_id(ids), len(text))
        for text, ids in groups.items()
        for doc_id in ids
    ]

    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    with settings(spark, corpus.NO_BROADCAST_CONF):
        result_df = ExactDedup(lower_ascii, keep, digest).find(docs, length=F.length)
        assert collect_tuples(result_df.drop("text_hash")) == sorted(expected)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (1, "a", "fr"),
        (1, "a", "de"),
        (2, "a"),
        (2, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
    ]
    rows += [(3, None), (4, "")]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    deduped_df = ExactDedup().drop(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert [row[:3] for row in collect_tuples(deduped_df)] == [
        (None, "c", None),
        (1, "a", "de"),
        (2, "b", None),
        (3, None, None),
    ]


def test_invalid_keep_option_raises(spark):
    with pytest.raises(ValueError, match="smallest"):
        ExactDedup(keep="first").find(corpus.documents(spark, []))
