"""Tests for article feed filtering, ingestion, rolling windows and indexing on small datasets."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    article,
    create_df,
    settings,
    collect_tuples,
    collect_urls,
    utc,
    write_inputs,
)
from tonewatch.operators.feed import LandedFeed, NegativeWindow
from tonewatch.plans import feed, screening
from tonewatch.plans.shared import JobData, Stored
from tonewatch.rules import Rules
from tonewatch.sources import schemas
from tonewatch.sources.tables import TableStore
from tonewatch.sources.versioned import Edit

MONDAY, TUESDAY = utc(2024, 5, 6), utc(2024, 5, 7)


def test_cutoff_uses_calendar_years():
    assert Rules().cutoff == utc(2020, 7, 1)
    assert Rules(as_of=date(2024, 2, 29)).cutoff == utc(2019, 2, 28)


def test_negative_news_filter(spark, tmp_path):
    included = [
        article("kept: at the cutoff", "a", loaded=utc(2020, 7, 1)),
        article("kept: empty list", ""),
        article("kept: future", "a", loaded=utc(2030, 1, 1)),
        article("kept: just below", "a", tone=" -1.01e0 "),
    ]
    excluded = [
        article("old", "a", loaded=utc(2020, 6, 30)),
        article(None, "a"),
        article("no lists", None),
    ]
    excluded += [
        article("tone", "a", tone=tone)
        for tone in (-1, None, "", "NaN", "-inf", "-2f", "-1e999")
    ]
    result_df = feed.build_negative_news(
        spark, write_inputs(tmp_path, news_articles=included + excluded)
    )
    assert collect_urls(result_df) == [row[3] for row in included]


def records(spark, *rows):
    return create_df(
        spark,
        schemas.NEWS_ARTICLES,
        [article(url, "a", tone, loaded=day) for url, tone, day in rows],
    )


def test_reloading_day_overwrites_only_its_partition_in_both_tables(spark, tmp_path):
    def list_other_partition_files():
        return {
            path
            for path in Path(tmp_path).rglob("*.parquet")
            if path.parent.name != "load_day=2024-05-07"
        }

    landed = LandedFeed(TableStore(spark, str(tmp_path)))
    earlier_rows = ("april", 1, utc(2024, 4, 1)), ("monday", 1, MONDAY)
    landed.load(
        records(spark, *earlier_rows, ("gone", 1, TUESDAY), ("mended", "?", TUESDAY))
    )
    files_before = list_other_partition_files()
    landed.load_day(
        records(spark, ("mended", 1, TUESDAY), ("other day", 1, MONDAY)), TUESDAY.date()
    )
    assert (
        collect_urls(landed.articles.read()),
        collect_urls(landed.quarantine.read()),
    ) == (["april", "mended", "monday"], [])
    assert list_other_partition_files() == files_before and len(files_before) == 2


def test_failed_reload_preserves_existing_partition(spark, tmp_path):
    landed = LandedFeed(TableStore(spark, str(tmp_path)))
    day_df = records(spark, ("kept", 1, MONDAY))
    landed.load(day_df)
    with pytest.raises(Exception, match="made up for the test"):
        landed.load_day(
            day_df.withColumn(
                "persons", F.raise_error("made up for the test").cast("string")
            ),
            MONDAY.date(),
        )
    assert collect_urls(landed.articles.read()) == ["kept"]


def test_daily_ingestion_is_idempotent(spark, tmp_path):
    rows = [
        article("a", "x"),
        article("b", "x", tone="?"),
        article("c", "x", loaded=utc(2024, 5, 5)),
    ]
    data_dir = write_inputs(tmp_path / "in", news_articles=rows)
    out_dir = str(tmp_path / "out")
    for _ in range(2):
        assert collect_tuples(
            feed.ingest_feed_day(spark, data_dir, out_dir, MONDAY.date())
        ) == [(MONDAY.date(), 1, 1, 0, 1)]


def test_window_resumes_from_watermark(spark, tmp_path):
    days = [
        utc(2023, 1, 31),
        utc(2023, 2, 1),
        utc(2023, 3, 9),
        utc(2023, 3, 10),
        utc(2024, 2, 1),
        utc(2024, 3, 12),
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        news_articles=[article(f"{day:%F}", "a", loaded=day) for day in days],
    )
    window = NegativeWindow(TableStore(spark, str(tmp_path)))

    def advance_window(as_of: date, since: date) -> list[int]:
        counts_df = feed.roll_negative_news_window(
            spark, data_dir, str(tmp_path), Rules(as_of, years=1), since
        )
        return list(map(sum, zip(*collect_tuples(counts_df.drop("load_month")))))

    assert advance_window(date(2024, 2, 1), since=date(2024, 2, 1)) == [3, 0, 0, 3]
    assert advance_window(date(2024, 3, 10), since=date(2024, 3, 1)) == [3, 2, 2, 3]
    assert collect_urls(window.records.read()) == [
        "2023-03-10",
        "2024-02-01",
        "2024-03-12",
    ]
    assert advance_window(date(2024, 3, 10), since=date(2024, 2, 1)) == [3, 0, 0, 3]
    assert advance_window(date(2024, 3, 20), since=date(2024, 2, 1)) == [3, 1, 0, 2]
    assert window.reached.get() == date(2024, 3, 20)
    with pytest.raises(ValueError, match="cannot advance"):
        advance_window(date(2024, 3, 19), since=date(2024, 2, 1))


def test_entity_lookup_in_stored_index(spark, tmp_path):
    articles = [
        article("a", "Acme;acme", persons="acme"),
        article("b", "bolt", persons="ACME"),
        article("c", "bolt"),
    ]
    feed.build_entity_index(
        spark, write_inputs(tmp_path / "in", news_articles=articles), str(tmp_path)
    )
    entries_df = feed.look_up_entity(spark, str(tmp_path), "Acme")
    roles_df = entries_df.select("document_identifier", "as_person", "as_organization")
    assert collect_tuples(roles_df) == [("a", True, True), ("b", True, False)]


def test_window_row_counts_reveal_data_loss(spark, tmp_path, monkeypatch):
    window = NegativeWindow(TableStore(spark, str(tmp_path)))
    original_add = Edit.add
    incoming_df = records(spark, ("kept", -2, MONDAY), ("lost", -2, MONDAY))
    window.build(incoming_df, Rules(MONDAY.date()))
    monkeypatch.setattr(
        Edit,
        "add",
        lambda edit, df: original_add(edit, df.filter("document_identifier = 'kept'")),
    )
    assert collect_tuples(
        window.advance_counting(incoming_df, Rules(TUESDAY.date()))
    ) == [(date(2024, 5, 1), 0, 0, 2, 1)]


def test_refresh_from_landed_feed_prunes_partitions_before_cutoff(spark, tmp_path):
    load_times = {
        "too old": utc(2020, 6, 30),
        "at the cutoff": utc(2020, 7, 1),
        "recent": MONDAY,
    }
    rows = [article(url, "acme", loaded=day) for url, day in load_times.items()] + [
        article("undated", "acme", published=0)
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        news_articles=rows,
        watchlist=[(1, "a", None, "Acme")],
        article_meta=[],
    )
    feed.ingest_article_feed(spark, data_dir, str(tmp_path))
    for skipped_file in (
        Path(data_dir, "news_articles.parquet"),
        *tmp_path.rglob("load_day=2020-06-30/*.parquet"),
    ):
        skipped_file.write_text("corrupted for the test")

    assert collect_urls(
        screening.refresh_from_landed_feed(spark, data_dir, str(tmp_path))
    ) == ["at the cutoff", "recent"]
    negative_news_df = JobData(
        spark, data_dir, stored=Stored(feed_table=str(tmp_path / "articles"))
    ).negative_news
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = negative_news_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*load_day#\d+ >= 2020-07-01", plan)
