"""Properties of the physical plans that the jobs rely on when the tables are large."""

import random
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import article, create_df, settings, collect_tuples, utc
from tonewatch.operators.dashboard import news_cube
from tonewatch.operators.metadata import enrich_articles
from tonewatch.operators.numbering import assign_ids
from tonewatch.operators.risk import most_negative_articles
from tonewatch.operators.screening import find_matches
from tonewatch.operators.skew import fan_out_join, skew_join
from tonewatch.plans import coverage, curation, matching, names, risk, trends
from tonewatch.plans.shared import JobData
from tonewatch.sources import schemas
from tonewatch.sources.scratch import ScratchFolder

FULL_SCAN_METADATA_CONF = {"spark.sql.maxMetadataStringLength": "1000"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
AGGRESSIVE_SKEW_JOIN_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "16",
}


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        coverage.curation_uplift,
        coverage.negative_news_funnel,
        curation.ambiguous_aliases,
        curation.suggest_acronym_aliases,
        matching.match_contained_aliases,
        matching.match_misspelt_entities,
        matching.match_wildcard_aliases,
        names.vendor_name_variants,
        risk.vendor_associated_persons,
        trends.vendor_news_episodes,
    ],
    ids=lambda job: job.__name__,
)
def test_no_cross_join_no_python_and_no_forced_broadcast(
    spark, tables, job, monkeypatch
):
    plans, hold = [], ScratchFolder.hold

    def record_and_hold(folder, rows):
        plans.append(get_executed_plan(rows))
        return hold(folder, rows)

    monkeypatch.setattr(ScratchFolder, "hold", record_and_hold)
    with settings(spark, NO_BROADCAST_CONF):
        plans.append(get_executed_plan(job(spark, tables.folder)))
    assert not [
        step
        for step in ("Cartesian", "Broadcast", "Python")
        for plan in plans
        if step in plan
    ]


def test_a_short_list_is_matched_in_the_scan_with_filters_and_columns_pushed_down(
    spark, tables
):
    data = JobData(spark, tables.folder)
    with settings(spark, FULL_SCAN_METADATA_CONF):
        plan = get_executed_plan(find_matches(data.vendors, data.negative_news))
    assert "GreaterThanOrEqual(partition_time" in plan
    assert not [
        part
        for part in ("hashpartitioning", "source_name", "name_lang")
        if part in plan
    ]


def test_large_metadata_is_narrowed_to_the_wanted_urls_before_it_is_shuffled(
    spark, tables
):
    few = create_df(
        spark,
        "document_identifier string",
        [("http://x/1",), ("http://x/2",), ("http://x/2",), (None,)],
    )
    titles = JobData(spark, tables.folder).titles
    with settings(
        spark, FULL_SCAN_METADATA_CONF | {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    ):
        narrowed = enrich_articles(few, titles)
        plan = get_executed_plan(narrowed)
    assert collect_tuples(narrowed) == collect_tuples(enrich_articles(few, titles))
    assert (
        plan.index("hashpartitioning(url")
        < plan.index("LeftSemi")
        < plan.index("GreaterThanOrEqual(seen_at")
    )


def test_a_hot_key_is_split_even_between_two_aggregations(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    facts = spark.range(60_000, numPartitions=8).select(
        key, F.md5(F.col("id").cast("string")).alias("payload")
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        joined = skew_join(facts, facts.groupBy("key").count(), "key")
        totals = joined.groupBy("key").agg(F.max("payload"), F.max("count"))
        assert len(totals.collect()) == 1000
        assert "skew=true" in get_executed_plan(totals)


def test_copies_of_one_url_are_spread_when_they_get_their_title(spark):
    url = (
        F.when(F.col("id") % 2 == 0, 0)
        .otherwise(F.col("id"))
        .cast("string")
        .alias("document_identifier")
    )
    titles = create_df(
        spark,
        "document_identifier string, title string, lang string",
        [("0", "hot", "l"), ("1", "t", "l")],
    )
    with settings(
        spark,
        NO_BROADCAST_CONF
        | {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"},
    ):
        titled = enrich_articles(spark.range(400_000).select(url), titles)
        assert collect_tuples(titled.groupBy("title").count()) == [
            ("", 199_999),
            ("hot", 200_000),
            ("t", 1),
        ]
        assert (
            max(
                n
                for _, n in collect_tuples(
                    titled.groupBy(F.spark_partition_id()).count()
                )
            )
            < 100_000
        )


def test_a_feed_partitioned_by_load_time_is_pruned(spark, tmp_path):
    records = create_df(
        spark,
        schemas.NEWS_ARTICLES,
        [article("old", "a", loaded=utc(2019, 1, 1)), article("new", "a")],
    )
    records.write.partitionBy("partition_time").parquet(
        str(tmp_path / "news_articles.parquet")
    )
    with settings(spark, FULL_SCAN_METADATA_CONF):
        plan = get_executed_plan(JobData(spark, str(tmp_path)).negative_news)
    assert re.search(r"PartitionFilters: \[[^]]*partition_time#\d+ >=", plan)


def test_top_lists_are_cut_before_the_shuffle(spark, tables):
    assert "row_number(), 5, Partial" in get_executed_plan(
        most_negative_articles(JobData(spark, tables.folder).hits)
    )


def test_ids_are_gapless_across_many_ranges(spark):
    keys = random.Random(5).sample(range(-(10**9), 10**9), 5000)
    many_ranges = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_ranges):
        numbered = assign_ids(
            create_df(spark, "key bigint", [(key,) for key in keys]),
            ["key"],
            "id",
            start=2**40,
        )
        assert len(numbered.inputFiles()) == 23
        assert collect_tuples(numbered) == [
            (key, number) for number, key in enumerate(sorted(keys), 2**40)
        ]


def test_a_key_with_many_rows_on_both_sides_is_joined_in_many_tasks(spark):
    left = spark.range(50).select(
        F.when(F.col("id") > 1, 0).otherwise(F.col("id") + 1).alias("key")
    )
    right = spark.range(6001).select(
        (F.col("id") == 0).cast("bigint").alias("key"), F.lit("same").alias("value")
    )
    with settings(
        spark,
        NO_BROADCAST_CONF
        | {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"},
    ):
        joined = fan_out_join(left, right, "key", "left")
        assert collect_tuples(joined.groupBy("key", "value").count()) == [
            (0, "same", 288_000),
            (1, "same", 1),
            (2, None, 1),
        ]
        assert (
            max(
                n
                for _, n in collect_tuples(
                    joined.groupBy(F.spark_partition_id()).count()
                )
            )
            < 96_000
        )


def test_the_cube_expands_each_reduced_table_once_and_without_urls(spark, tables):
    plan = get_executed_plan(news_cube(JobData(spark, tables.folder).news))
    assert [branch.count("Expand") for branch in plan.split("FileScan")] == [1, 1, 1, 0]
    assert "document_identifier" not in plan
