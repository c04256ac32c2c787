"""Check that reconciliation produces the same news as a full screening. Vendors and articles are synthetic."""

import pytest

from tests.support import (
    article,
    assert_same_table,
    rows_written,
    collect_tuples,
    utc,
    write_inputs,
)
from tonewatch.operators.screening import Screening
from tonewatch.plans import screening, screening_sql
from tonewatch.rules import Rules
from tonewatch.sources.tables import TableStore


def test_reconciles_news_screened_with_different_rules(spark, tables):
    store = TableStore(spark)
    screening.screen_vendors(
        spark, tables.folder, store.folder, Rules(years=6, threshold=-2.0)
    )
    screening.reconcile_stored_news(spark, tables.folder, store.folder)
    assert_same_table(
        Screening(store).read_news().drop("watch_id"),
        tables.query(screening_sql.VENDOR_NEWS_SQL),
    )
    assert screening.reconcile_stored_news(spark, tables.folder, store.folder).isEmpty()


def test_reconciliation_writes_only_differences(spark, tmp_path):
    watchlist = [(n, f"v{n}", None, f"firm {n}") for n in range(3)]
    articles = [article(f"u{n}", "firm 0") for n in range(500)] + [
        article("shared", "firm 1;firm 2;firm 3")
    ]
    input_dir = write_inputs(
        tmp_path / "in", watchlist=watchlist, news_articles=articles, article_meta=[]
    )
    output_dir = str(tmp_path / "out")
    screening.screen_vendors(spark, input_dir, output_dir)

    write_inputs(
        tmp_path / "in",
        watchlist=[
            watchlist[0],
            (1, None, None, "firm 1"),
            (3, "v3", None, "firm 3"),
            (4, "v4", None, "unnamed"),
        ],
        news_articles=[*articles[1:], articles[1]],
        article_meta=[("u2", utc(2025, 1, 1), "A late title", "ENGLISH")],
    )
    expected_drift = [(0, 3, 2, 2), (1, 1, 1, 1), (2, 1, 0, 1), (3, 1, 1, 0)]
    with rows_written(output_dir) as write_counts:
        assert (
            collect_tuples(
                screening.reconcile_stored_news(
                    spark, input_dir, output_dir, dry_run=True
                )
            )
            == expected_drift
        )
    assert write_counts.keys() == {"reports"}
    with rows_written(output_dir) as write_counts:
        assert (
            collect_tuples(
                screening.reconcile_stored_news(spark, input_dir, output_dir)
            )
            == expected_drift
        )
    assert write_counts["news"] == 6 + 5

    state = Screening(TableStore(spark, output_dir))
    assert collect_tuples(state.read_news().drop("watch_id")) == collect_tuples(
        screening.screen_vendors(spark, input_dir)
    )
    assert collect_tuples(state.log.read().select("watch_id")) == [
        (0,),
        (1,),
        (3,),
        (4,),
    ]
    versions = state.news.version(), state.log.version()
    assert screening.reconcile_stored_news(spark, input_dir, output_dir).isEmpty()
    assert (state.news.version(), state.log.version()) == versions


def test_retry_after_failure_before_log_write_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise RuntimeError("stopped")

    input_dir = write_inputs(
        tmp_path,
        watchlist=[(1, "v", None, "a")],
        news_articles=[article("u", "a")],
        article_meta=[],
    )
    state = Screening(TableStore(spark))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Screening, "log_wave", simulate_failure)
        screening.reconcile_stored_news(spark, input_dir, state.store.folder)
    assert screening.reconcile_stored_news(
        spark, input_dir, state.store.folder
    ).isEmpty()
    assert (state.read_news().count(), state.log.read().count()) == (1, 1)
