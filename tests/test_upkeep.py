"""Tests for jobs that build on upstream jobs' tables, and for the outputs they persist."""

import random
from collections import defaultdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    article,
    assert_same_rows,
    assert_same_table,
    create_df,
    rows_written,
    settings,
    collect_tuples,
    collect_urls,
    utc,
    write_inputs,
)
from tonewatch.functions.aliases import NAME_COLUMNS
from tonewatch.operators.feed import AsOfDayCheckpoint
from tonewatch.operators.rolling_news import RollingNews
from tonewatch.operators.screening import Screening
from tonewatch.plans import (
    dashboard,
    feed,
    risk,
    risk_sql,
    screening,
    screening_sql,
    upkeep,
    upkeep_sql,
    vendor_files,
)
from tonewatch.plans.shared import JobData, Stored
from tonewatch.rules import Rules
from tonewatch.sources import schemas
from tonewatch.sources.catalog import load_vendor_csv
from tonewatch.sources.keyed import KeyedTable
from tonewatch.sources.scratch import ScratchFolder
from tonewatch.sources.tables import TableStore
from tonewatch.sources.versioned import Edit, Table


def test_correction_propagates_to_export_and_risk_table_without_raw_feed(
    spark, tmp_path, monkeypatch
):
    scratch_folders = []
    original_init = ScratchFolder.__init__
    monkeypatch.setattr(
        ScratchFolder,
        "__init__",
        lambda folder, session: scratch_folders.append(folder)
        or original_init(folder, session),
    )
    data_dir = write_inputs(
        tmp_path / "data",
        vendor_files=[
            (1, "list.csv", utc(2025, 1, 1), "Vendor,VendorName\n1,Blot GmbH\n2,Acme\n")
        ],
        news_articles=[
            article("wrong", "blot", -2),
            article("right", "bolt", -7),
            article("brand", "rocket", -4),
        ],
        article_meta=[],
        name_corrections=[("1", "Bolt GmbH")],
        extra_aliases=[("2", "Rocket")],
    )
    out_dir = str(tmp_path / "out")
    vendor_files.prepare_vendor_files(spark, data_dir, out_dir)
    load_vendor_csv(spark, f"{out_dir}/prepared_vendors", "chained", "vendors")
    feed.build_negative_news(spark, data_dir, out_dir)
    Path(data_dir, "news_articles.parquet").unlink()

    stored_tables = Stored(
        "chained.vendors",
        f"{out_dir}/negative_news",
        news_table=f"{out_dir}/news",
        extra_aliases=True,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_urls(
            screening.screen_vendors(spark, data_dir, out_dir, stored=stored_tables)
        ) == ["brand", "wrong"]
    screening.rescreen_corrected_vendors(spark, data_dir, out_dir, stored=stored_tables)
    assert collect_urls(
        dashboard.export_news_report(spark, data_dir, out_dir, stored=stored_tables)
    ) == ["brand", "right"]
    scores_df = risk.vendor_risk_scores(spark, data_dir, out_dir, stored=stored_tables)
    assert collect_tuples(scores_df.select("vendor_id", "risk_score")) == [
        ("1", 7),
        ("2", 4),
    ]
    assert (
        dashboard.dashboard_cube(spark, data_dir, out_dir, stored=stored_tables).count()
        == 8
    )
    assert scratch_folders and not [
        folder.path
        for folder in scratch_folders
        if Path(folder.path.removeprefix("file:")).exists()
    ]


def test_each_review_cycle_stage_matches_full_screening(
    spark, tables, by_hand, tmp_path
):
    aliases_by_vendor = defaultdict(set)
    for row in tables.rows("extra_aliases"):
        aliases_by_vendor[row["vendor_id"]].add(row["alias_name"])
    expected_news = defaultdict(list)
    for row in tables.rows("FROM watchlist WHERE vendor_id <> ''"):
        stage_inputs = ("loaded", row, set()), (
            "reviewed",
            by_hand.corrected(row),
            aliases_by_vendor[row["vendor_id"]],
        )
        for stage, vendor_row, extra_aliases in stage_inputs:
            names = sorted(
                ({vendor_row[column] for column in NAME_COLUMNS} | extra_aliases)
                - {None, ""}
            )
            news = by_hand.news_for({name.lower() for name in names})
            expected_news[stage, row["vendor_id"]] += [
                item | {"names": ", ".join(names)} for item in news
            ]

    def build_expected_summary(stage: str, vendor_id: str) -> dict:
        news = sorted(expected_news[stage, vendor_id], key=lambda item: -item["tone"])
        min_tones = {item["url"]: item["tone"] for item in news}
        return {
            "stage": stage,
            "vendor_id": vendor_id,
            "n_rows": len(news),
            "n_titled": sum(bool(item["title"]) for item in news),
            "vendor_names": max((item["names"] for item in news), default=None),
            "n_articles": len(min_tones),
            "last_seen": max(
                filter(None, (item["published_at"] for item in news)), default=None
            ),
            "risk_score": -sum(min_tones.values(), 0.0),
        }

    csv_path = TableStore(spark, str(tmp_path)).export(
        "checked", JobData(spark, tables.folder).watchlist
    )
    stages_df = upkeep.review_cycle_to_dashboard(
        spark, tables.folder, csv_path, str(tmp_path / "out")
    )
    assert_same_rows(stages_df, [build_expected_summary(*key) for key in expected_news])


def test_incremental_refresh_matches_full_rebuild(spark, tables, tmp_path):
    changes_df = upkeep.advance_stored_screening(spark, tables.folder, str(tmp_path))
    assert_same_table(changes_df, tables.query(upkeep_sql.NEWS_CHANGES_SQL))
    news_df = (
        RollingNews(TableStore(spark, str(tmp_path)))
        .read()
        .drop("partition_time", "watch_id")
    )
    assert_same_table(news_df, tables.query(screening_sql.VENDOR_NEWS_SQL))
    assert_same_table(
        spark.read.parquet(str(tmp_path / "vendor_risk")),
        tables.query(risk_sql.RISK_SCORES_SQL),
    )


def test_incremental_refresh_is_resumable_and_idempotent(spark, tmp_path, monkeypatch):
    load_times = {
        "expires": utc(2023, 2, 9),
        "stays": utc(2024, 1, 9),
        "arrives": utc(2024, 2, 9),
    }
    data_dir = write_inputs(
        tmp_path / "in",
        watchlist=[(1, "a", None, "Acme")],
        news_articles=[
            article(url, "acme", loaded=loaded_at)
            for url, loaded_at in load_times.items()
        ]
        * 2,
        article_meta=[("stays", utc(2024, 2, 20), "late title", "l")],
    )
    original_set = AsOfDayCheckpoint.set
    as_of = date(2024, 3, 1)

    def run_refresh() -> list[tuple]:
        changes_df = upkeep.advance_stored_screening(
            spark, data_dir, str(tmp_path), Rules(as_of, years=1), date(2024, 2, 1)
        )
        return collect_tuples(changes_df)

    def fail_on_final_checkpoint(
        checkpoint: AsOfDayCheckpoint, edit: Edit, day: date
    ) -> None:
        if day == as_of and "rolling_news" in checkpoint.table.path:
            raise InterruptedError
        original_set(checkpoint, edit, day)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AsOfDayCheckpoint, "set", fail_on_final_checkpoint)
        run_refresh()
    assert run_refresh() == [(1, "a", 4, 2, 2, 2, 4, 6)]
    files_before = set((tmp_path / "rolling_news").rglob("*.parquet"))
    assert (
        run_refresh() == [(1, "a", 4, 0, 0, 0, 4, 6)]
        and set((tmp_path / "rolling_news").rglob("*.parquet")) == files_before
    )
    news_df = (
        RollingNews(TableStore(spark, str(tmp_path)))
        .read()
        .select("document_identifier", "title")
    )
    assert (
        collect_tuples(news_df) == [("arrives", "")] * 2 + [("stays", "late title")] * 2
    )


def test_incremental_refresh_applies_watchlist_changes_after_failure(
    spark, tmp_path, monkeypatch
):
    load_times = {"old": utc(2024, 1, 9), "new": utc(2024, 2, 9)}
    names = ("acme", "blot", "bolt", "gone", "nova")
    articles = [
        article(f"{age} {name}", name, loaded=loaded_at)
        for age, loaded_at in load_times.items()
        for name in names
    ]
    initial_watchlist = [
        (1, None, None, "Acme"),
        (2, "b", None, "Blot"),
        (3, "g", None, "Gone"),
    ]
    updated_watchlist = [
        initial_watchlist[0],
        (2, "b", None, "Bolt"),
        (4, "n", None, "Nova"),
    ]
    original_append = Table.append

    def run_refresh(watchlist: list[tuple], as_of: date) -> list[tuple]:
        loaded_articles = [row for row in articles if row[0].date() < as_of]
        data_dir = write_inputs(
            tmp_path / "in",
            watchlist=watchlist,
            news_articles=loaded_articles,
            article_meta=[],
        )
        return collect_tuples(
            upkeep.advance_stored_screening(
                spark, data_dir, str(tmp_path), Rules(as_of)
            )
        )

    def fail_on_vendor_log_append(table: Table, df) -> None:
        if table.path.endswith("rolling_news_vendors"):
            raise InterruptedError
        original_append(table, df)

    run_refresh(initial_watchlist, date(2024, 2, 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_on_vendor_log_append)
        run_refresh(updated_watchlist, date(2024, 3, 1))
    changes = run_refresh(updated_watchlist, date(2024, 3, 1))
    assert changes == [
        (1, None, 2, 0, 0, 0, 2, None),
        (2, "b", 0, 0, 2, 0, 2, 6),
        (4, "n", 0, 0, 2, 0, 2, 6),
    ]
    expected = sorted(
        f"{age} {name}" for age in load_times for name in ("acme", "bolt", "nova")
    )
    assert (
        collect_urls(RollingNews(TableStore(spark, str(tmp_path))).read()) == expected
    )


def test_incremental_refresh_retains_dismissed_news_but_excludes_it_from_reports_and_scores(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path / "in",
        watchlist=[(1, "a", None, "Acme")],
        news_articles=[
            article("namesake", "acme", -8),
            article("confirmed", "acme", -4),
            article("open", "acme", -2),
        ],
        article_meta=[],
        mention_reviews=[
            (1, "a", "namesake", False),
            (2, "a", "confirmed", False),
            (3, "a", "confirmed", True),
        ],
    )
    for with_reviews in (True, False):
        rules = Rules(date(2024, 6, 1))
        changes_df = upkeep.advance_stored_screening(
            spark, data_dir, str(tmp_path), rules, with_reviews=with_reviews
        )
        assert collect_tuples(changes_df.select("n_after", "risk_score")) == [(3, 6)]
        assert collect_urls(
            spark.read.csv(str(tmp_path / "news_report"), header=True)
        ) == ["confirmed", "open"]


def test_mention_reviews_match_reference_sql(spark, tables, tmp_path):
    screening.screen_vendors(spark, tables.folder, str(tmp_path))
    status_df = upkeep.apply_mention_reviews(spark, tables.folder, str(tmp_path))
    assert_same_table(status_df, tables.query(upkeep_sql.MENTION_STATUS_SQL))


def test_newer_review_reverts_dismissal_regardless_of_arrival_order(
    spark, tmp_path, monkeypatch
):
    articles = [article("doubtful", "acme", -5)] * 2 + [article("plain", "acme", -2)]
    data_dir = write_inputs(
        tmp_path / "in",
        watchlist=[(1, "a", None, "Acme")],
        news_articles=articles,
        article_meta=[],
    )
    store = TableStore(spark, str(tmp_path))
    screening.screen_vendors(spark, data_dir, store.folder)

    def apply_reviews(*reviews: tuple[int, bool | None]) -> list[tuple]:
        rows = [
            (review_id, "a", "doubtful", is_vendor) for review_id, is_vendor in reviews
        ]
        reviews_df = create_df(spark, schemas.MENTION_REVIEWS, rows)
        return collect_tuples(
            upkeep.settle_mentions(reviews_df, JobData(spark, data_dir).vendors, store)
        )

    def fail_on_save(*_) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "save", fail_on_save)
        apply_reviews((2, False))
    assert apply_reviews((1, True), (3, None)) == [("a", 0, 1, 1, 1, 2, 2)]
    assert collect_tuples(
        spark.read.parquet(store.path("vendor_risk")).select("risk_score")
    ) == [(2,)]
    assert apply_reviews((4, True), (2, False)) == [("a", 1, 0, 1, 3, 0, 7)]
    assert collect_urls(Screening(store).read_news()) == [
        "doubtful",
        "doubtful",
        "plain",
    ]


def test_reverted_dismissal_restores_only_articles_matching_current_names(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path / "in",
        watchlist=[(1, "a", None, None, "blot")],
        news_articles=[
            article("old name", "blot"),
            article("new name", "bolt"),
            article("both", "blot;bolt"),
        ],
        article_meta=[],
        name_corrections=[("a", "Bolt")],
    )
    store = TableStore(spark, str(tmp_path / "out"))
    stored_tables = Stored(news_table=store.path("news"))

    def apply_reviews(review_id: int, is_vendor: bool) -> None:
        reviews = [(review_id, "a", url, is_vendor) for url in ("old name", "both")]
        upkeep.settle_mentions(
            create_df(spark, schemas.MENTION_REVIEWS, reviews),
            JobData(spark, data_dir).vendors,
            store,
        )

    def export_report() -> list[tuple]:
        report_df = dashboard.export_news_report(
            spark, data_dir, store.folder, stored=stored_tables
        )
        return collect_tuples(report_df.select("document_identifier", "vendor_names"))

    screening.screen_vendors(spark, data_dir, store.folder)
    apply_reviews(1, is_vendor=False)
    screening.rescreen_corrected_vendors(spark, data_dir, store.folder)
    assert export_report() == [("new name", "bolt")]
    apply_reviews(2, is_vendor=True)
    assert export_report() == [("both", "bolt"), ("new name", "bolt")]


def test_single_vendor_rescreen_or_dismissal_writes_only_affected_rows(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in",
        watchlist=[(n, f"v{n}", None, None, f"firm {n}") for n in range(1000)],
        news_articles=[article(f"u{n}", f"firm {n % 1001}") for n in range(5005)],
        article_meta=[],
        name_corrections=[("v7", "Firm 1000")],
        mention_reviews=[(1, "v8", "u8", False)],
    )
    out_dir = str(tmp_path / "out")
    assert screening.screen_vendors(spark, data_dir, out_dir).count() == 5000
    with rows_written(out_dir) as write_counts:
        screening.rescreen_corrected_vendors(spark, data_dir, out_dir)
    assert (write_counts["news"], write_counts["screened_log"]) == (1 + 5, 1 + 1)
    with rows_written(out_dir) as write_counts:
        upkeep.apply_mention_reviews(spark, data_dir, out_dir)
    assert (write_counts["news"], write_counts["mention_verdicts"]) == (0, 1)
    news_df = Screening(TableStore(spark, out_dir)).read_news()
    assert news_df.count() == 4999 and collect_urls(news_df.filter("watch_id = 7")) == [
        f"u{n}" for n in range(1000, 5005, 1001)
    ]


def test_daily_refresh_looks_up_and_writes_only_changed_rows(
    spark, tmp_path, monkeypatch
):
    load_times = {f"quiet {n}": utc(2023, 4 + n % 9, 5) for n in range(50)} | {
        "new": utc(2024, 3, 1)
    }
    load_times |= {
        "expires": utc(2023, 3, 1),
        "lapses": utc(2023, 6, 1),
        "retitled": utc(2023, 7, 1),
    }
    metadata_rows = [
        (url, utc(2023, 3, 1) if url == "lapses" else utc(2024, 1, 1), "first", "l")
        for url in load_times
    ]
    data_dir = tmp_path / "in"
    out_dir = str(tmp_path / "out")
    lookup_urls = []
    original_look_up = KeyedTable.look_up

    def spy_look_up(table: KeyedTable, keys_df):
        lookup_urls.extend(url for (url,) in collect_tuples(keys_df.select("url")))
        return original_look_up(table, keys_df)

    def run_refresh(day: int, metadata_batch: list[tuple]) -> tuple:
        rules = Rules(date(2024, 3, day), years=1)
        articles = [
            article(url, "acme", loaded=loaded_at)
            for url, loaded_at in load_times.items()
            if loaded_at.date() < rules.as_of
        ]
        write_inputs(
            data_dir, watchlist=[(1, "a", None, "Acme")], news_articles=articles
        )
        if metadata_batch:
            (data_dir / "article_meta.parquet").mkdir(exist_ok=True)
            pq.write_table(
                create_arrow_table(schemas.ARTICLE_META, metadata_batch),
                data_dir / f"article_meta.parquet/{day}.parquet",
            )
        lookup_urls.clear()
        [change_summary] = collect_tuples(
            upkeep.advance_stored_screening(spark, str(data_dir), out_dir, rules)
        )
        news_df = (
            RollingNews(TableStore(spark, out_dir))
            .read()
            .drop("partition_time", "watch_id")
        )
        assert collect_tuples(news_df) == collect_tuples(
            screening.screen_vendors(spark, str(data_dir), rules=rules)
        )
        return change_summary[2:-1]

    monkeypatch.setattr(KeyedTable, "look_up", spy_look_up)
    assert run_refresh(1, metadata_rows) == (53, 0, 0, 0, 53)
    with rows_written(out_dir) as write_counts:
        assert run_refresh(2, []) == (53, 1, 1, 1, 53)
    assert (write_counts["article_meta"], write_counts["rolling_news"]) == (
        0,
        2 + 2,
    ) and lookup_urls == ["lapses", "new"]

    with rows_written(out_dir) as write_counts:
        assert run_refresh(3, []) == (53, 0, 0, 0, 53)
    assert write_counts.keys() == {"vendor_risk", "reports"} and not lookup_urls

    with rows_written(out_dir) as write_counts:
        assert run_refresh(
            4, [metadata_rows[0], ("retitled", utc(2024, 1, 2), "came late", "l")]
        ) == (53, 0, 0, 1, 53)
    assert (write_counts["article_meta"], write_counts["rolling_news"]) == (1, 1 + 1)
    assert set(lookup_urls) == {"quiet 0", "retitled"}
