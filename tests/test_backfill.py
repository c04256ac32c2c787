"""Tests for backfilling redelivered days into the rolling news table. Vendors and articles are synthetic."""

from datetime import date

import pytest

from tests.support import article, rows_written, collect_tuples, utc, write_inputs
from tonewatch.operators.rolling_news import RollingNews
from tonewatch.plans import feed, screening, upkeep
from tonewatch.plans.shared import Stored
from tonewatch.rules import Rules
from tonewatch.sources.tables import TableStore


def test_backfill_writes_only_requested_days_and_matches_full_screening(
    spark, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise RuntimeError("stopped")

    out_of_range = [article(f"u{n}", "a", loaded=utc(2024, 3, 3)) for n in range(100)]
    withdrawn = article("withdrawn", "a", loaded=utc(2024, 3, 2))
    retained = article("kept", "b", loaded=utc(2024, 2, 29))
    late_arrivals = [article("late", "b", loaded=utc(2024, 3, 2))] * 2 + [
        article("expired", "b", loaded=utc(2020, 6, 30))
    ]
    store = TableStore(spark, str(tmp_path / "out"))
    watchlist = [(1, "a", None, "a"), (2, "b", None, "b")]
    meta = [("late", utc(2025, 1, 1), "A title", "ENGLISH")]
    data_dir = write_inputs(
        tmp_path,
        watchlist=watchlist,
        news_articles=[*out_of_range, withdrawn, retained],
        article_meta=meta,
    )
    upkeep.advance_stored_screening(spark, data_dir, store.folder, changes_only=True)

    write_inputs(tmp_path, news_articles=[*out_of_range, retained, *late_arrivals])
    feed.ingest_article_feed(spark, data_dir, store.folder)
    args = (
        date(2020, 1, 1),
        date(2024, 3, 2),
        Rules(date(2031, 1, 1)),
        Stored(feed_table=store.path("articles")),
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(RollingNews, "rescreen_days", simulate_failure)
        upkeep.backfill_feed_days(spark, data_dir, store.folder, *args)
    with rows_written(store.folder) as row_counts:
        assert collect_tuples(
            upkeep.backfill_feed_days(spark, data_dir, store.folder, *args)
        ) == [(1, 1, 0), (2, 1, 3)]
    assert (row_counts["negative_window"], row_counts["rolling_news"]) == (3, 3 + 2)

    expected_df = screening.screen_vendors(spark, data_dir)
    assert collect_tuples(
        RollingNews(store).read().select(expected_df.columns)
    ) == collect_tuples(expected_df)
    changes_df = upkeep.export_news_changes(spark, store.folder, rolling=True).select(
        "document_identifier", "n_change"
    )
    assert collect_tuples(changes_df) == [("late", 2), ("withdrawn", -1)]


def test_backfill_requires_valid_date_range_and_completed_advance(spark, tmp_path):
    folder = str(tmp_path)
    date_range = [date(2024, 1, 1), date(2024, 1, 2)]
    with pytest.raises(ValueError, match="no finished advance"):
        upkeep.backfill_feed_days(spark, folder, folder, *date_range)
    with pytest.raises(ValueError, match="is before"):
        upkeep.backfill_feed_days(spark, folder, folder, *reversed(date_range))
