"""Tests for the shared skew-aware join and prefix sum helpers."""

from itertools import accumulate

from pyspark.sql import functions as F

from tests.llm.corpus import NO_BROADCAST_CONF
from tests.support import settings, collect_tuples
from tonewatch.llm.frames import skew_aware_left_join, add_prefix_sums
from tonewatch.sources.scratch import materialize

FIXED_PARTITIONS_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def test_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, id, 0) AS key"
    )
    with settings(spark, FIXED_PARTITIONS_CONF):
        joined_df = skew_aware_left_join(
            skewed_df,
            skewed_df.filter("key <> 1").groupBy("key").count(),
            "key",
            "count",
        )
        assert collect_tuples(joined_df.groupBy(F.col("count").alias("n")).count()) == [
            (None, 1),
            (1, 19_999),
            (10_000, 10_000),
        ]
        rows_per_file_df = materialize(joined_df).groupBy(F.input_file_name()).count()
        assert max(n for _, n in collect_tuples(rows_per_file_df)) < 2000


def test_prefix_sums_accumulate_across_range_partitions(spark):
    with settings(spark, FIXED_PARTITIONS_CONF):
        result_df = add_prefix_sums(
            spark.range(1000).repartition(5),
            ["id"],
            before=F.col("id") * 2**30,
            rank=F.lit(1),
        )
        totals = accumulate((i * 2**30 for i in range(999)), initial=0)
        assert collect_tuples(result_df) == [
            (i, total, i) for i, total in enumerate(totals)
        ]
