"""Tests for jobs that update the watchlist and propagate the changes to news matches and risk scores."""

from collections import defaultdict

from tests.by_hand import get_aliases
from tests.support import article, assert_same_rows, collect_tuples, write_inputs
from tonewatch.plans import dashboard, screening, watchlist
from tonewatch.plans.shared import Stored
from tonewatch.sources.catalog import read_table
from tonewatch.sources.csv_files import read_csv


def test_appended_vendors_get_sequential_ids(spark, tables, by_hand):
    existing_rows = [row | {"is_new": False} for row in tables.rows("watchlist")]
    named_rows = (row for row in by_hand.vendor_rows if row["name_clean"])
    first_id = max((row["watch_id"] for row in existing_rows), default=0) + 1
    new_rows = [
        row | {"watch_id": watch_id, "is_new": True}
        for watch_id, row in enumerate(named_rows, first_id)
    ]
    assert_same_rows(
        watchlist.append_new_vendors(spark, tables.folder), existing_rows + new_rows
    )


def test_merge_corrections_marks_changed_rows_pending_and_is_idempotent(
    spark, tables, by_hand, tmp_path
):
    screened_ids = {row["watch_id"] for row in tables.rows("screened_log")}
    merged = [by_hand.corrected(row) for row in tables.rows("watchlist")]
    expected = [
        row | {"pending": row["changed"] or row["watch_id"] not in screened_ids}
        for row in merged
    ]
    assert_same_rows(
        watchlist.merge_corrections_into_watchlist(spark, tables.folder, str(tmp_path)),
        expected,
    )
    rerun_df = watchlist.merge_corrections_into_watchlist(
        spark, tables.folder, str(tmp_path)
    )
    assert_same_rows(rerun_df, [row | {"changed": False} for row in expected])


def test_rescreening_matches_full_screening_of_corrected_watchlist(
    spark, tables, by_hand, tmp_path
):
    expected, final_news = [], []
    for row in tables.rows("watchlist"):
        corrected = by_hand.corrected(row)
        before, after = (
            [item["url"] for item in by_hand.news_for(get_aliases(vendor))]
            for vendor in (row, corrected)
        )
        gained = set(after) - set(before)
        lost = set(before) - set(after)
        counts = {
            "n_before": len(before),
            "n_after": len(after),
            "n_gained": len(gained),
            "n_lost": len(lost),
        }
        expected.append(corrected | counts)
        final_news += [row | {"document_identifier": url} for url in after]

    assert_same_rows(
        screening.rescreen_corrected_vendors(spark, tables.folder, str(tmp_path)),
        expected,
    )
    rerun_df = screening.rescreen_corrected_vendors(spark, tables.folder, str(tmp_path))
    assert_same_rows(
        rerun_df,
        [
            row | {"n_before": row["n_after"], "n_gained": 0, "n_lost": 0}
            for row in expected
        ],
    )
    assert_same_rows(
        read_table(spark, str(tmp_path / "news")).select(
            "watch_id", "document_identifier"
        ),
        final_news,
    )


def test_screening_includes_corrected_and_appended_vendors(spark, tmp_path):
    data = write_inputs(
        tmp_path / "in",
        watchlist=[(1, "kept", None, "Acme"), (2, "mended", None, None, "blot")],
        name_corrections=[("mended", "Bolt")],
        vendor_rows=[(1, "added", None, "Cog Ltd")],
        news_articles=[article(name, name) for name in ("acme", "blot", "bolt", "cog")],
        article_meta=[],
    )
    out = str(tmp_path / "out")
    for job in (
        screening.screen_vendors,
        watchlist.merge_corrections_into_watchlist,
        watchlist.append_new_vendors,
    ):
        job(spark, data, out)
    news_df = screening.screen_pending_vendors(
        spark, data, out, stored=Stored(vendor_table=f"{out}/watchlist")
    )
    assert collect_tuples(news_df.select("watch_id", "document_identifier")) == [
        (1, "acme"),
        (2, "bolt"),
        (3, "cog"),
    ]


def test_vendor_list_to_risk_report_end_to_end(spark, tables, by_hand, tmp_path):
    extra_aliases = defaultdict(set)
    news_by_vendor = defaultdict(list)
    for row in tables.rows(
        "FROM extra_aliases WHERE vendor_id IS NOT NULL AND alias_name <> ''"
    ):
        extra_aliases[row["vendor_id"]].add(row["alias_name"].lower())
    for row in by_hand.prepared_rows:
        news_by_vendor[row["vendor_id"]] += by_hand.news_for(
            get_aliases(row) | extra_aliases[row["vendor_id"]]
        )

    def build_expected_summary(vendor_id):
        sorted_articles = sorted(
            news_by_vendor[vendor_id], key=lambda item: (item["tone"], item["url"])
        )
        tones = {
            item["url"]: item["tone"] for item in reversed(sorted_articles)
        }.values()
        worst_article = sorted_articles[0] if tones else defaultdict(lambda: None)
        return {
            "vendor_id": vendor_id,
            "n_articles": len(tones),
            "avg_tone": sum(tones) / len(tones) if tones else None,
            "min_tone": worst_article["tone"],
            "last_seen": max(
                filter(None, (item["published_at"] for item in sorted_articles)),
                default=None,
            ),
            "risk_score": -sum(tones, 0.0),
            "worst_url": worst_article["url"],
            "worst_title": worst_article["title"],
        }

    # Simulate a partial run, whose leftover tables must be overwritten.
    screening.screen_vendors(spark, tables.folder, str(tmp_path))
    scores_df = dashboard.vendor_list_to_risk_report(
        spark, tables.folder, str(tmp_path)
    )
    assert_same_rows(
        scores_df, map(build_expected_summary, news_by_vendor.keys() - {None})
    )
    assert read_csv(spark, str(tmp_path / "news_report")).count() == sum(
        map(len, news_by_vendor.values())
    )
    assert {"vendors", "negative_news", "news", "vendor_risk"} <= {
        path.name for path in tmp_path.iterdir()
    }
