"""Check that risk scores updated from change feeds match a full recompute. Vendors and articles are synthetic."""

import random
from datetime import date

import pytest

from tests.support import (
    article,
    assert_same_rows,
    create_df,
    collect_dicts,
    rows_written,
    collect_tuples,
    utc,
    write_inputs,
)
from tonewatch.operators.dismissals import VERDICTS_SCHEMA, Dismissals
from tonewatch.operators.risk_ledger import score_changes
from tonewatch.plans import risk, screening, storage, upkeep
from tonewatch.plans.shared import Stored
from tonewatch.sources.catalog import read_table
from tonewatch.sources.tables import TableStore


def test_incremental_refresh_writes_only_changed_vendors(spark, tmp_path):
    watchlist = [(n, f"v{n}", None, None, f"firm {n}") for n in range(200)]
    articles = [article(f"u{n}", f"firm {n % 200}") for n in range(400)] + [
        article("worst", "renamed", tone=-9.0)
    ]
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    corrections = [("v7", "Renamed")]
    write_inputs(
        input_dir,
        watchlist=watchlist,
        news_articles=articles,
        article_meta=[],
        name_corrections=corrections,
    )

    def refresh_and_verify() -> tuple[list[tuple], int]:
        with rows_written(output_dir) as write_counts:
            changes = collect_tuples(
                upkeep.refresh_risk_scores(spark, str(input_dir), output_dir)
            )
        recomputed_df = risk.vendor_risk_scores(
            spark, str(input_dir), stored=Stored(news_table=f"{output_dir}/news")
        )
        assert_same_rows(
            read_table(spark, f"{output_dir}/news_risk"), collect_dicts(recomputed_df)
        )
        return changes, write_counts["news_risk"]

    screening.screen_vendors(spark, str(input_dir), output_dir)
    assert refresh_and_verify() == (
        sorted((f"v{n}", None, None, 2, 6.0) for n in range(200)),
        200,
    )
    assert refresh_and_verify() == ([], 0)

    screening.rescreen_corrected_vendors(spark, str(input_dir), output_dir)
    Dismissals(TableStore(spark, output_dir)).record(
        create_df(spark, VERDICTS_SCHEMA, [("v8", "u8", 1, False)])
    )
    assert refresh_and_verify() == (
        [("v7", 2, 6.0, 1, 9.0), ("v8", 2, 6.0, 1, 3.0)],
        2 + 2,
    )

    write_inputs(input_dir, watchlist=[*watchlist[1:], (200, "new")])
    Dismissals(TableStore(spark, output_dir)).record(
        create_df(spark, VERDICTS_SCHEMA, [("v8", "u8", 2, True)])
    )
    assert refresh_and_verify() == (
        [
            ("new", None, None, 0, 0.0),
            ("v0", 2, 6.0, None, None),
            ("v8", 1, 3.0, 2, 6.0),
        ],
        3 + 2,
    )

    storage.compact_news(spark, output_dir)
    assert refresh_and_verify()[0] == []


def test_score_changes_ignores_float_summation_error_at_rounding_boundary(spark):
    schema = "vendor_id string, n_articles bigint, risk_score double"
    before_df = create_df(
        spark, schema, [("same", 67, 217.00000049999997), ("moved", 1, 2.0)]
    )
    after_df = create_df(
        spark, schema, [("same", 67, 217.0000005), ("moved", 1, 2.00001)]
    )
    assert collect_tuples(score_changes(before_df, after_df)) == [
        ("moved", 1, 2.0, 1, 2.00001)
    ]


def test_scoring_requires_stored_news(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="screen the vendors first"):
        upkeep.refresh_risk_scores(
            spark, write_inputs(tmp_path, watchlist=[]), str(tmp_path / "out")
        )
