"""Data skipping tests that use scan row counts to measure how much of a large table a selective lookup reads."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_arrow_table, create_df, collect_tuples, utc
from tonewatch.operators.articles import explode_entities
from tonewatch.operators.mention_index import MentionIndex
from tonewatch.plans.feed import changed_article_meta
from tonewatch.rules import Rules
from tonewatch.sources import schemas, skipping
from tonewatch.sources.tables import TableStore


@contextmanager
def rows_scanned() -> Iterator[list[int]]:
    """Record the Parquet reader's output row count for each data-skipping scan run inside the context."""
    scan_counts = []
    original_materialize = skipping.materialize

    def record_scan_count(df: DataFrame) -> DataFrame:
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scan_counts.append(scan.metrics().apply("numOutputRows").value())
        return original_materialize(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skipping, "materialize", record_scan_count)
        yield scan_counts


def test_lookup_of_100_vendors_scans_under_10_percent_of_large_index(
    spark, tmp_path, monkeypatch
):
    name_cols = (
        F.concat(F.lit("firm "), F.pmod(F.xxhash64("id", F.lit(n)), F.lit(200_000)))
        for n in range(4)
    )
    articles_df = spark.range(400_000).select(
        F.concat(F.lit("https://paper.example/"), "id").alias("document_identifier"),
        (-2.0 - F.col("id") % 7).alias("tone"),
        F.lit("").alias("persons"),
        F.concat_ws(";", *name_cols).alias("organizations"),
    )
    store = TableStore(spark, str(tmp_path))
    news_df = store.save("negative", articles_df)
    index = MentionIndex(store, Rules())
    aliases_df = create_df(
        spark,
        "vendor int, alias string",
        [(n // 3, f"firm {n * 701}") for n in range(300)],
    )
    matches_df = explode_entities(news_df, "document_identifier", "tone").join(
        aliases_df, F.col("entity") == F.col("alias")
    )
    expected = collect_tuples(
        matches_df.groupBy("vendor", "document_identifier").min("tone")
    )

    with rows_scanned() as scan_counts:
        assert collect_tuples(index.look_up(aliases_df, news_df)) == expected
    assert 2000 < len(expected) < sum(scan_counts) < index.entries.read().count() / 10

    monkeypatch.setattr(skipping, "MAX_HASHES", 299)
    with rows_scanned() as scan_counts:
        assert (
            collect_tuples(index.look_up(aliases_df, news_df)) == expected
            and not scan_counts
        )


def test_replacing_negative_news_leaves_no_stale_index_entries(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    aliases_df = create_df(spark, "alias string", [("acme",)])
    schema = (
        "document_identifier string, tone double, persons string, organizations string"
    )
    index = MentionIndex(store, Rules())
    for url in ("first", "second"):
        news_df = store.save_clustered(
            "negative",
            create_df(spark, schema, [(url, -2.0, "Acme", "bolt")]),
            ["persons"],
        )
        assert collect_tuples(index.look_up(aliases_df, news_df)) == [(url, -2.0)]
    assert spark.read.parquet(*index.entries.read().inputFiles()).count() == 2


def test_keyed_table_lookup_scans_bounded_number_of_pages(spark, tmp_path):
    table = TableStore(spark, str(tmp_path)).keyed_table(
        "t", "id int, n bigint", ["id"]
    )
    for value in (1, 2):
        table.upsert(spark.range(0, 300_000, value).withColumn("n", F.lit(value)))
    with rows_scanned() as scan_counts:
        result_df = table.look_up(spark.range(299_980, 300_020))
        assert collect_tuples(result_df) == [
            (key, 2 - key % 2) for key in range(299_980, 300_000)
        ]
    assert 0 < sum(scan_counts) <= 2 * 40 * skipping.PAGE_ROWS


def test_incremental_load_skips_merged_files_and_ingests_backdated_files(
    spark, tmp_path
):
    def write_and_ingest(url: str, mtime: int) -> list[tuple]:
        pq.write_table(
            create_arrow_table(schemas.ARTICLE_META, [(url, utc(2024, 1, 1))]),
            feed_dir / url,
        )
        os.utime(feed_dir / url, (mtime, mtime))
        return collect_tuples(
            changed_article_meta(spark, str(tmp_path), str(tmp_path / "out")).select(
                "url"
            )
        )

    feed_dir = tmp_path / "article_meta.parquet"
    feed_dir.mkdir()
    assert (write_and_ingest("first", 2000), write_and_ingest("backdated", 1000)) == (
        [("first",)],
        [("backdated",)],
    )
    (feed_dir / "first").write_bytes(bytes((feed_dir / "first").stat().st_size))
    os.utime(feed_dir / "first", (2000, 2000))
    assert write_and_ingest("next", 3000) == [("next",)]
