"""Tests for screening rules on small inputs, and for stored table state after failures and reruns."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    article,
    assert_same_table,
    rows_written,
    settings,
    collect_tuples,
    collect_urls,
    utc,
    write_inputs,
)
from tonewatch.operators.numbering import assign_batches
from tonewatch.operators.screening import Screening, ScreeningPass
from tonewatch.plans import screening, screening_sql, storage, vendor_files
from tonewatch.plans.shared import JobData, Stored
from tonewatch.sources.catalog import load_vendor_csv
from tonewatch.sources.tables import TableStore


def test_literal_screening_differs_from_default_screening(spark, tmp_path):
    articles = [
        article("accent", "acmé", persons="x"),
        article("both lists", "acme;ACME", persons="acme"),
        article("longer", "acme holdings", persons="x"),
        article("no persons", "acme"),
        article("seen twice", "acme", persons="x"),
        article("stale", "acme", persons="x"),
        article("wildcard", "bolt", persons="x"),
    ]
    meta = [("seen twice", utc(2024, 1, day), "t", "l") for day in (1, 2)] + [
        ("stale", utc(2019, 1, 1), "t", "l")
    ]
    watchlist = [(1, "v", "s", "Acme", "b_lt")]
    input_dir = write_inputs(
        tmp_path, news_articles=articles, article_meta=meta, watchlist=watchlist
    )
    assert collect_urls(screening.screen_vendors(spark, input_dir)) == [
        "both lists",
        "no persons",
        "seen twice",
        "stale",
    ]
    literal_df = screening.screen_vendors_literal(spark, input_dir)
    assert collect_urls(literal_df) == [
        "both lists",
        "seen twice",
        "seen twice",
        "wildcard",
    ]


def test_screening_returns_same_news_without_broadcast(spark, tables):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_table(
            screening.screen_vendors(spark, tables.folder),
            tables.query(screening_sql.VENDOR_NEWS_SQL),
        )


@pytest.mark.parametrize("ids", [(1, 1), (1, None)])
def test_rejects_duplicate_or_null_watch_ids_before_writing(spark, tmp_path, ids):
    watchlist = [(watch_id, "v", "s", "Acme") for watch_id in ids]
    input_dir = write_inputs(
        tmp_path / "in",
        watchlist=watchlist,
        news_articles=[article("u", "acme")],
        article_meta=[],
    )
    with pytest.raises(ValueError, match="watch_id"):
        screening.screen_vendors(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_end_to_end_screening_from_manually_edited_csv(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        'Vendor,VendorName\r\n007,"Nórvex, S.A. de C.V."\r\n008,***\r\n', "utf-8-sig"
    )
    (tmp_path / "two.csv").write_text("VendorName,Vendor\nBlot GmbH,009\n")
    input_dir = write_inputs(
        tmp_path / "data", news_articles=[article("u", "norvex;bolt")], article_meta=[]
    )
    vendor_files.collect_vendor_files(spark, str(tmp_path), input_dir)
    vendor_files.prepare_vendor_files(spark, input_dir, str(tmp_path / "out"))

    (tmp_path / "edited").mkdir()
    for path in (tmp_path / "out/prepared_vendors").glob("*.csv"):
        (tmp_path / "edited" / path.name).write_bytes(
            path.read_bytes().replace(b"blot", b"bolt")
        )
    load_vendor_csv(spark, str(tmp_path / "edited"), "edited", "vendors")

    news_df = screening.screen_vendors(
        spark, input_dir, stored=Stored(vendor_table="edited.vendors")
    )
    assert collect_tuples(news_df.select("vendor_id", "document_identifier")) == [
        ("007", "u"),
        ("009", "u"),
    ]


@pytest.fixture
def seven_vendors(spark, tmp_path) -> JobData:
    """Return inputs for seven vendors, where each but the last is mentioned in two identical article records."""
    input_dir = write_inputs(
        tmp_path / "in",
        watchlist=[
            (number, f"v{number}", None, f"firm {number}") for number in range(7)
        ],
        news_articles=[article(f"u{number}", f"firm {number}") for number in range(6)]
        * 2,
        article_meta=[],
        screened_log=[(0,), (0,), (None,), (99,)],
    )
    return JobData(spark, input_dir)


def test_screening_is_idempotent(spark, seven_vendors, tmp_path):
    for job, first_screened_id in (
        (screening.screen_pending_vendors, 1),
        (screening.screen_vendors, 0),
    ):
        for _ in range(2):
            news_df = job(spark, seven_vendors.folder, str(tmp_path))
        assert collect_urls(news_df) == [
            f"u{number}" for number in range(first_screened_id, 6) for _ in range(2)
        ]
        log_df = (
            Screening(TableStore(spark, str(tmp_path)))
            .log.read()
            .filter("watch_id BETWEEN 1 AND 6")
        )
        assert collect_tuples(log_df.select("watch_id")) == [
            (number,) for number in range(1, 7)
        ]


@pytest.mark.parametrize("logged_before_the_stop", [0, 1])
def test_resume_after_interrupted_second_wave_has_no_loss_or_duplicates(
    spark, seven_vendors, tmp_path, logged_before_the_stop
):
    data = seven_vendors
    store = TableStore(spark, str(tmp_path))
    vendors_df = assign_batches(data.vendors, ["watch_id"], size=3)
    interrupted_run = Screening(store)
    for logged_count in (3, logged_before_the_stop):
        wave = interrupted_run.next_wave(vendors_df, batches=1)
        interrupted_run.store_wave(wave, data.negative_news, data.titles)
        interrupted_run.log_wave(
            ScreeningPass(wave.label, wave.vendors.limit(logged_count))
        )

    resumed_run = Screening(store)
    assert (
        resumed_run.resume(vendors_df, data.negative_news, data.titles, batches=1) == 2
    )
    vendor_counts_df = resumed_run.holdings(vendors_df).select(
        "watch_id", "times_logged", "n_news"
    )
    assert collect_tuples(vendor_counts_df) == [
        (number, 1, 2 if number < 6 else 0) for number in range(7)
    ]


def test_failed_refresh_preserves_news_and_log(spark, seven_vendors, tmp_path):
    data = seven_vendors
    state = Screening(TableStore(spark, str(tmp_path)))
    state.refresh(data.vendors, data.negative_news, data.titles)
    counts_before = collect_tuples(state.holdings(data.vendors.select("watch_id")))
    failing_df = data.negative_news.withColumn(
        "tone", F.raise_error("made up for the test").cast("double")
    )
    with pytest.raises(Exception, match="made up for the test"):
        state.refresh(data.vendors, failing_df, data.titles)
    assert (
        collect_tuples(state.holdings(data.vendors.select("watch_id"))) == counts_before
    )


def test_unlisted_vendor_is_tombstoned_until_compaction(spark, seven_vendors, tmp_path):
    output_dir = str(tmp_path / "out")
    reduced_input_dir = write_inputs(tmp_path / "shorter", watchlist=zip(range(1, 7)))
    screening.screen_vendors(spark, seven_vendors.folder, output_dir)
    with rows_written(output_dir) as write_counts:
        assert collect_tuples(
            screening.remove_unlisted_vendors(spark, reduced_input_dir, output_dir)
        ) == [(0, "v0", 2)]
        assert (
            collect_tuples(
                screening.remove_unlisted_vendors(spark, reduced_input_dir, output_dir)
            )
            == []
        )
    assert write_counts == {"news": 1, "screened_log": 1}
    with rows_written(output_dir) as write_counts:
        assert storage.compact_news(spark, output_dir).count() == 2
    assert write_counts == {"news": 10, "screened_log": 6}
    rescreened_df = screening.screen_pending_vendors(
        spark, seven_vendors.folder, output_dir
    )
    assert collect_urls(rescreened_df) == [
        f"u{number}" for number in range(6) for _ in range(2)
    ]
