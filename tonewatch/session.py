"""Helpers for creating a SparkSession and reading the session configuration used by the operators."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SIZE_UNITS = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}

# Spark compares its broadcast threshold to file sizes; the uncompressed data is larger by roughly this factor.
_COMPRESSION_RATIO = 8

# Config keys that limit the size of the two lists collected to the driver.
MAX_LEGAL_FORMS = "spark.tonewatch.maxLegalForms"
MAX_LANGUAGES = "spark.tonewatch.maxLanguages"
_DEFAULT_LIST_LIMIT = "10000"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for the jobs. Job results are the same in any other session."""
    builder = SparkSession.builder.appName("tonewatch")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Streaming queries keep state for every URL, which would not fit in the executor heaps.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tables are partitioned by day, and the default would launch one listing task per partition.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
        # A single job generates more classes than the default cache size of 100, which would cause recompilation.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Capturing the Python call site of every expression takes longer than query planning.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * _SIZE_UNITS[unit]


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum uncompressed size to broadcast, in bytes; negative if auto-broadcast is disabled."""
    return _get_broadcast_threshold(spark) * _COMPRESSION_RATIO


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, which is based on its source file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def will_auto_broadcast(df: DataFrame) -> bool:
    """Return whether Spark will broadcast the DataFrame without a hint."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


@contextmanager
def temporarily(spark: SparkSession, setting: str, value: int | str) -> Iterator[None]:
    """Override a session setting within a ``with`` block and restore it on exit."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: one per core, or the number of shuffle partitions if that is set higher."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


def collect_bounded(df: DataFrame, setting: str) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` if they exceed the limit configured by ``setting``."""
    limit = int(df.sparkSession.conf.get(setting, _DEFAULT_LIST_LIMIT))
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"the list has more than {limit} entries; raise {setting} if that is intended"
        )
    return rows
