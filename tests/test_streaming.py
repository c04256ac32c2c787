"""Tests for streaming jobs, using two input batches and replaying the last micro-batch to simulate recovery."""

import json
import random
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_arrow_table,
    article,
    settings,
    count_shuffled_rows,
    collect_tuples,
    utc,
    write_inputs,
)
from tonewatch.plans import live
from tonewatch.plans.shared import JobData
from tonewatch.sources import schemas
from tonewatch.sources.catalog import read_table
from tonewatch.sources.keyed import KeyedTable
from tonewatch.sources.tables import TableStore
from tonewatch.streaming.articles import (
    _match_vendor_mentions,
    vendor_alerts,
    vendor_risk,
)
from tonewatch.streaming.base import read_parquet_stream
from tonewatch.streaming.vendors import screen_new_vendors

INITIAL_ARTICLES = [
    article("a", "acme;acme inc", tone=-2),
    article("a", "acme;acme inc", tone=-2),
    article("b", "bolt", tone=2),
]
LATE_ARTICLES = [
    article("a", "ACME", tone=-5, published=20240507000000),
    article("c", "acme;bolt", loaded=utc(2020, 7, 1)),
    article("d", "acme", tone="garbled"),
]


def deliver(input_dir: Path, schema: str, rows: list[tuple]) -> None:
    input_dir.mkdir(exist_ok=True)
    file_name = f"{len(list(input_dir.iterdir()))}.parquet"
    staging_path = input_dir / ".arriving"
    pq.write_table(create_arrow_table(schema, rows), staging_path)
    staging_path.rename(input_dir / file_name)


def remove_last_checkpoint_commit(out_dir: Path) -> None:
    """Remove the last checkpoint commit to simulate a failure after the batch was written."""
    [commits_dir] = out_dir.glob("progress/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def data_dir(tmp_path) -> str:
    watchlist = [
        (1, "acme", None, "Acme", "acme inc"),
        (2, "acme", None, "acme"),
        (3, "bolt", None, "Bolt"),
    ]
    return write_inputs(
        tmp_path / "in",
        watchlist=watchlist,
        news_articles=INITIAL_ARTICLES + LATE_ARTICLES,
        translation_cache=[],
        translator_replies=[],
    )


@pytest.fixture
def after_each_delivery(spark, tmp_path):
    """Return a runner that collects a job's output after each input batch and asserts that replay is idempotent."""

    def run_job(
        job,
        batches=(INITIAL_ARTICLES, LATE_ARTICLES),
        schema=schemas.NEWS_ARTICLES,
        **options,
    ):
        input_dir = tmp_path / "inbox"
        out_dir = tmp_path / "out"
        snapshots = []
        for rows in batches:
            deliver(input_dir, schema, rows)
            snapshots.append(
                collect_tuples(
                    job(spark, inbox=str(input_dir), out_dir=str(out_dir), **options)
                )
            )
        remove_last_checkpoint_commit(out_dir)
        assert (
            collect_tuples(
                job(spark, inbox=str(input_dir), out_dir=str(out_dir), **options)
            )
            == snapshots[-1]
        )
        return snapshots

    return run_job


def test_negative_news_is_appended_without_deduplication(after_each_delivery):
    snapshots = after_each_delivery(live.follow_negative_news)
    assert [sorted(row[1] for row in snapshot) for snapshot in snapshots] == [
        ["a", "a"],
        ["a", "a", "a", "c"],
    ]


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_alerts_are_deduplicated_by_vendor_and_url(
    spark, after_each_delivery, data_dir, broadcast_threshold
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        snapshots = after_each_delivery(live.follow_vendor_alerts, data_dir=data_dir)
    first, final = (
        [(vendor, url, tone) for vendor, url, _, tone in snapshot]
        for snapshot in snapshots
    )
    assert first == [("acme", "a", -2)]
    assert final == [("acme", "a", -2), ("acme", "c", -3), ("bolt", "c", -3)]


def test_late_records_update_daily_tone_for_their_event_date(
    after_each_delivery, data_dir
):
    first, final = after_each_delivery(live.follow_daily_tone, data_dir=data_dir)
    monday = date(2024, 5, 6)
    tuesday = date(2024, 5, 7)
    assert first == [("acme", monday, 2, 2, 0, -2, -2), ("bolt", monday, 1, 0, 1, 2, 2)]
    assert final == [
        ("acme", monday, 3, 3, 0, -3, -2),
        ("acme", tuesday, 1, 1, 0, -5, -5),
        ("bolt", monday, 2, 1, 1, -3, 2),
    ]


def test_lower_tone_replaces_previous_risk_contribution(after_each_delivery, data_dir):
    first, final = after_each_delivery(live.follow_vendor_risk, data_dir=data_dir)
    assert first == [("acme", 1, -2, -2, utc(2024, 5, 6, 12), 2)]
    assert final == [
        ("acme", 2, -4, -5, utc(2024, 5, 7), 8),
        ("bolt", 1, -3, -3, utc(2024, 5, 6, 12), 3),
    ]


def test_risk_stream_avoids_python_udfs_and_aggregates_hot_key_before_shuffle(
    spark, data_dir, tmp_path
):
    deliver(
        tmp_path / "inbox",
        schemas.NEWS_ARTICLES,
        [article("hot", "bolt", tone=-2 - n) for n in range(8000)],
    )
    articles_df = read_parquet_stream(
        spark, str(tmp_path / "inbox"), schemas.NEWS_ARTICLES
    )
    stream = vendor_risk(
        articles_df,
        JobData(spark, data_dir).vendors,
        TableStore(spark, str(tmp_path / "out")),
    )
    query = stream.writer.trigger(availableNow=True).start()
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert not re.search("Python|Pandas|Arrow", plan) and plan.index(
        "Exchange hash"
    ) < plan.index("partial_min")
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert collect_tuples(stream.read().select("n_articles", "risk_score")) == [
        (1, 8001)
    ]


@pytest.fixture
def long_list(spark, tmp_path):
    """Yield 3,000 non-broadcast vendors and a skewed feed that mentions one 1,000 times and 100 others once each."""
    watchlist = [(i, f"v{i}", None, f"firm {i}") for i in range(3000)]
    data = JobData(spark, write_inputs(tmp_path / "in", watchlist=watchlist))
    records = [article(f"u{i}", f"firm {max(0, i - 999)}") for i in range(1100)]
    deliver(Path(data.path("news_articles")), schemas.NEWS_ARTICLES, records)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield data


def run_one_batch(job, data: JobData):
    """Process the whole feed in one micro-batch and return the output DataFrame and shuffled row count."""
    articles_df = read_parquet_stream(
        data.spark, data.path("news_articles"), schemas.NEWS_ARTICLES
    )
    stream = job(
        articles_df,
        data.vendors,
        TableStore(data.spark),
        read_arrived=lambda: data.news_articles,
    )
    query = stream.writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return stream.read(), count_shuffled_rows(
        query._jsq.streamingQuery().lastExecution().executedPlan()
    )


def test_risk_stream_does_not_replicate_large_watchlist(long_list):
    scores_df, n_shuffled = run_one_batch(vendor_risk, long_list)
    assert collect_tuples(scores_df.select("n_articles", "risk_score")) == [
        (1, 3)
    ] * 100 + [(1000, 3000)]
    assert 3000 < n_shuffled < 6000


def test_alert_stream_does_not_replicate_large_watchlist(long_list):
    alerts_df, n_shuffled = run_one_batch(vendor_alerts, long_list)
    expected = sorted((f"v{max(0, i - 999)}", f"u{i}") for i in range(1100))
    assert (
        collect_tuples(alerts_df.select("vendor_id", "document_identifier")) == expected
    )
    assert 3000 < n_shuffled < 6000


def test_large_watchlist_join_spreads_skewed_key_across_partitions(long_list):
    mentions_df = _match_vendor_mentions(
        long_list.news_articles,
        long_list.vendors,
        long_list.rules,
        lambda: long_list.news_articles,
    )
    partition_counts = [
        count
        for _, count in collect_tuples(
            mentions_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_counts) == 1100 and max(partition_counts) < 550


def test_risk_scores_stay_exact_with_duplicate_urls_failures_and_clock_rollback(
    spark, data_dir, tmp_path, monkeypatch
):
    rng = random.Random(8)
    input_dir = tmp_path / "inbox"
    out_dir = tmp_path / "out"
    min_tones = {}
    original_upsert = KeyedTable.upsert

    def run_with_upsert_failure(table_name: str) -> None:
        def failing_upsert(table: KeyedTable, *args) -> None:
            if table.versions.path.endswith(table_name):
                raise InterruptedError("made up for the test")
            original_upsert(table, *args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made up for the test"
        ):
            patch.setattr(KeyedTable, "upsert", failing_upsert)
            live.follow_vendor_risk(spark, data_dir, str(input_dir), str(out_dir))

    def backdate_batch_timestamp(batch_id: int) -> None:
        """Backdate the micro-batch start time in the offset log, which is where a replay reads it from."""
        [offset_file] = out_dir.glob(f"progress/*/offsets/{batch_id}")
        header, metadata, *offsets = offset_file.read_text().split("\n")
        offset_file.write_text(
            "\n".join(
                [
                    header,
                    json.dumps(json.loads(metadata) | {"batchTimestampMs": 10**12}),
                    *offsets,
                ]
            )
        )
        offset_file.with_name(f".{batch_id}.crc").unlink(missing_ok=True)

    for batch_id in range(5):
        records = [
            (f"u{rng.randrange(40)}", -rng.randint(2, 6 + 2 * batch_id))
            for _ in range(30)
        ]
        deliver(
            input_dir,
            schemas.NEWS_ARTICLES,
            [article(url, "bolt", tone) for url, tone in records],
        )
        for url, tone in records:
            min_tones[url] = min(tone, min_tones.get(url, 0))
        if batch_id == 2:
            run_with_upsert_failure("live_vendor_risk")
            backdate_batch_timestamp(batch_id)
        if batch_id == 3:
            run_with_upsert_failure("returning_hits")
        scores_df = live.follow_vendor_risk(
            spark, data_dir, str(input_dir), str(out_dir)
        )
        assert collect_tuples(scores_df.select("n_articles", "risk_score")) == [
            (len(min_tones), -sum(min_tones.values()))
        ]


def test_enrichment_joins_metadata_arriving_before_or_after_article(spark, tmp_path):
    articles_dir = tmp_path / "inbox"
    metadata_dir = tmp_path / "meta"
    out_dir = tmp_path / "out"
    january, june = utc(2024, 1, 1), utc(2024, 6, 1)

    def run_enrichment():
        return collect_tuples(
            live.follow_enriched_news(
                spark, str(articles_dir), str(metadata_dir), str(out_dir)
            )
        )

    deliver(articles_dir, schemas.NEWS_ARTICLES, INITIAL_ARTICLES)
    deliver(
        metadata_dir,
        schemas.ARTICLE_META,
        [("c", june, "early", None), ("nowhere", june, "t", "l")],
    )
    assert run_enrichment() == [("a", 2, -2, None, "", "")]
    deliver(
        metadata_dir,
        schemas.ARTICLE_META,
        [("a", june, "late", "l"), ("c", january, "older", "l")],
    )
    assert run_enrichment() == [("a", 2, -2, june, "late", "l")]
    deliver(articles_dir, schemas.NEWS_ARTICLES, LATE_ARTICLES)
    expected = [("a", 3, -5, june, "late", "l"), ("c", 1, -3, june, "early", "")]
    assert run_enrichment() == expected
    remove_last_checkpoint_commit(out_dir)
    assert run_enrichment() == expected


def test_each_vendor_file_is_screened_once(
    spark, after_each_delivery, data_dir, tmp_path
):
    def make_vendor_file(
        file_id,
        text="Vendor,VendorName\n1,***\n2,ACME Ltd.\n3,Nobody\ntoo,many,fields\n",
    ):
        return file_id, "list.csv", utc(2025, 1, 1), text

    batches = [make_vendor_file(1), make_vendor_file(2, 'VendorName\n"open')], [
        make_vendor_file(1),
        make_vendor_file(3),
    ]
    _, final = after_each_delivery(
        live.follow_vendor_files, batches, schemas.VENDOR_FILES, data_dir=data_dir
    )
    assert final == [
        row
        for n in (1, 3)
        for row in ((n, 1, "2", "acme ltd.", 2, -5), (n, 2, "3", "nobody", 0, None))
    ]
    quarantine_df = read_table(spark, str(tmp_path / "out/file_quarantine")).select(
        "file_id", "reason"
    )
    assert collect_tuples(quarantine_df) == [
        (1, "wrong_field_count"),
        (2, "broken_quoting"),
        (3, "wrong_field_count"),
    ]


@pytest.mark.parametrize(
    "job", [live.follow_vendor_alerts, live.follow_vendor_risk, live.follow_daily_tone]
)
def test_micro_batch_does_not_read_previous_output(spark, data_dir, tmp_path, job):
    input_dir = tmp_path / "inbox"
    out_dir = tmp_path / "out"
    deliver(input_dir, schemas.NEWS_ARTICLES, INITIAL_ARTICLES)
    initial_count = job(spark, data_dir, str(input_dir), str(out_dir)).count()
    original_files = {path: path.read_bytes() for path in out_dir.rglob("*.parquet")}
    for path, content in original_files.items():
        path.write_bytes(bytes(len(content)))

    deliver(input_dir, schemas.NEWS_ARTICLES, LATE_ARTICLES)
    result_df = job(spark, data_dir, str(input_dir), str(out_dir))
    for path, content in original_files.items():
        path.write_bytes(content)
    assert result_df.count() > initial_count


def test_running_vendor_stream_indexes_news_lazily_and_incrementally(spark, tmp_path):
    def screen_file(file_id: int) -> list[tuple]:
        deliver(
            input_dir,
            schemas.VENDOR_FILES,
            [(file_id, "list.csv", utc(2025, 1, 1), "VendorName\nAcme\n")],
        )
        query.processAllAvailable()
        return collect_tuples(
            stream.read().where(f"file_id = {file_id}").select("n_articles", "min_tone")
        )

    data = JobData(spark, write_inputs(tmp_path / "a b"))
    articles_dir = tmp_path / "a b/news_articles.parquet"
    input_dir = tmp_path / "inbox"
    index_dir = tmp_path / "out/mention_index"
    deliver(articles_dir, schemas.NEWS_ARTICLES, [article("before", "acme", tone=-9)])
    input_dir.mkdir()
    files_df = read_parquet_stream(spark, str(input_dir), schemas.VENDOR_FILES)
    store = TableStore(spark, str(index_dir.parent))
    stream = screen_new_vendors(
        files_df, data.read_negative_news, data.translations, [], store
    )
    query = stream.follow("100 milliseconds")
    try:
        query.processAllAvailable()
        assert not index_dir.exists()
        assert screen_file(1) == [(1, -9)]
        deliver(articles_dir, schemas.NEWS_ARTICLES, [article("after", "acme")])
        assert screen_file(2) == [(2, -9)]
        (articles_dir / "0.parquet").unlink()
        assert screen_file(3) == [(1, -3)]
    finally:
        query.stop()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in index_dir.glob("_rows/*/*.parquet")
        )
        == 2
    )
