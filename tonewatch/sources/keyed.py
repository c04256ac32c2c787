"""Tables with one row per key, maintained by merge-on-read upserts."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.sources.manifests import total_bytes, worth_merging
from tonewatch.sources.skipping import (
    isin_values,
    prefilter_by_hash,
    get_small_page_options,
)
from tonewatch.sources.versioned import Edit, WriteLayout, Table

# Buckets larger than this are split.
MAX_BUCKET_BYTES = 1 << 30
# An upsert stops compacting further buckets after rewriting MAX_BUCKET_BYTES plus this multiple of its own size.
COMPACTION_FACTOR = 8

# Bucket ID = group * _GROUP_SPAN + node index in a binary tree over the leading bits of the key hash.
# Node 1 covers the whole group, and the children of node n are 2n and 2n + 1.
_GROUP_SPAN = 10**12
_METADATA_COLUMNS = ("key_hash", "version", "bucket")


def get_latest_records(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record per key from the stored rows of a ``KeyedTable`` that does not use ``combine``."""
    value_cols = versions_df.drop(*keys, *_METADATA_COLUMNS).columns
    return (
        versions_df.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_cols), "version").alias("row"))
        .select(*keys, "row.*")
    )


def _rebalance_and_sort_buckets(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", "bucket").sortWithinPartitions("bucket", "key_hash")


class KeyedTable:
    """A merge-on-read table with one row per non-null key, where write cost scales with the changed rows.

    An upsert appends rows to their keys' buckets under the next table version. A read returns the latest version of
    each key, or merges its versions with the aggregates in ``combine``, which must be associative. Buckets are
    compacted individually and split as they grow, which avoids full-table compactions. ``bucket`` is a non-negative
    integer expression over the key that co-locates rows that are updated together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Sequence[Column] = (),
        bucket: Column | None = None,
    ):
        storage_schema = ", ".join(
            [schema, *(f"{column} bigint" for column in _METADATA_COLUMNS)]
        )
        self.versions = Table(
            spark,
            path,
            storage_schema,
            "bucket",
            WriteLayout(
                _rebalance_and_sort_buckets, get_small_page_options("key_hash")
            ),
        )
        self.keys = list(keys)
        self.combine = combine
        self._group = F.lit(0) if bucket is None else bucket
        self._key_hash = F.xxhash64(
            *(F.col(key).cast(self.versions.schema[key].dataType) for key in keys)
        )

    def is_empty(self) -> bool:
        return not self.versions.partitions()

    def version(self) -> int:
        """Return the table version, which increases with every commit regardless of wall-clock time."""
        return self.versions.version()

    def read(self, version: int | None = None) -> DataFrame:
        return self._merged(self.versions.read(version)).drop("version")

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys. Small lookups read only matching pages. ``keys_df`` is read twice."""
        distinct_keys_df = keys_df.select(self.keys).distinct()
        candidates_df = prefilter_by_hash(
            self.versions.read(),
            distinct_keys_df.select(self._key_hash.alias("key_hash")),
        )
        return self._merged(
            candidates_df.join(distinct_keys_df, self.keys, "left_semi")
        ).drop("version")

    def changed_keys(self, since: int) -> DataFrame:
        """Return the keys upserted after version ``since``, reading only the files written after it."""
        new_segments = [
            segment
            for segment in self.versions.history.current().segments
            if segment.version > since
        ]
        return (
            self.versions.read_segments(new_segments)
            .filter(F.col("version") > since)
            .select(self.keys)
            .distinct()
        )

    def replace(self, rows: DataFrame) -> None:
        with self.versions.edit(tidy=False) as edit:
            edit.clear()
            bytes_written = self._add(
                edit, rows.withColumn("version", F.lit(edit.version))
            )
        self._compact(bytes_written)

    def upsert(self, updates_df: DataFrame, batch_id: int | None = None) -> None:
        """Insert new keys and update existing ones. ``updates_df`` must have one row per key; empty input writes no data.

        ``batch_id`` is committed with the rows, so replaying the last micro-batch is idempotent.
        """
        if self.versions.has_batch(batch_id):
            return
        with self.versions.edit(tidy=False) as edit:
            bytes_written = self._add(
                edit, updates_df.withColumn("version", F.lit(edit.version))
            )
            edit.note_batch(batch_id)
        if bytes_written:
            self._compact(bytes_written)

    def _add(self, edit: Edit, rows: DataFrame) -> int:
        """Write rows to their buckets and return the number of bytes written."""
        buckets_by_depth = defaultdict(list)
        for bucket in edit.properties.get("split_buckets", []):
            buckets_by_depth[(bucket % _GROUP_SPAN).bit_length() - 1].append(bucket)
        bucket_exprs = {
            depth: f"bucket + {1 << depth} + shiftrightunsigned(key_hash, {64 - depth})"
            for depth in buckets_by_depth
        }
        split_cases = (
            F.when(isin_values(expr, buckets_by_depth[depth]), F.expr(expr))
            for depth, expr in bucket_exprs.items()
        )
        hashed_df = rows.withColumns(
            {
                "key_hash": self._key_hash,
                "bucket": self._group.cast("bigint") * _GROUP_SPAN,
            }
        )
        return total_bytes(
            edit.add(
                hashed_df.withColumn(
                    "bucket", F.coalesce(*split_cases, F.col("bucket") + 1)
                )
            )
        )

    def _merged(self, versions_df: DataFrame) -> DataFrame:
        value_cols = versions_df.drop(*self.keys, *_METADATA_COLUMNS).columns
        agg_exprs = self.combine or [
            F.max_by(column, "version").alias(column) for column in value_cols
        ]
        return versions_df.groupBy(self.keys).agg(
            *agg_exprs, F.max("version").alias("version")
        )

    def _compact(self, bytes_written: int) -> None:
        """Split oversized buckets and merge accumulated versions, starting with the buckets with the most segments."""
        with self.versions.edit(tidy=False) as edit:
            split_buckets, segments_to_rewrite = (
                set(edit.properties.get("split_buckets", [])),
                [],
            )
            budget_bytes = MAX_BUCKET_BYTES + COMPACTION_FACTOR * bytes_written
            for bucket, segments in sorted(
                edit.base.by_partition().items(), key=lambda item: -len(item[1])
            ):
                bucket_bytes = total_bytes(segments)
                if bucket_bytes > MAX_BUCKET_BYTES:
                    split_buckets.discard(int(bucket))
                    split_buckets.update(_get_split_buckets(int(bucket), bucket_bytes))
                else:
                    segments = worth_merging(segments)
                segments_to_rewrite += segments
                budget_bytes -= total_bytes(segments)
                if budget_bytes <= 0:
                    break
            if segments_to_rewrite:
                edit.properties["split_buckets"] = sorted(split_buckets)
                edit.drop(segments_to_rewrite)
                self._add(
                    edit, self._merged(self.versions.read_segments(segments_to_rewrite))
                )


def _get_split_buckets(bucket: int, bucket_bytes: int) -> range:
    """Return the bucket IDs produced by repeatedly halving a bucket until each part has room to grow."""
    split_depth = math.ceil(math.log2(1.5 * bucket_bytes / MAX_BUCKET_BYTES))
    group, node_index = divmod(bucket, _GROUP_SPAN)
    first_bucket = group * _GROUP_SPAN + (node_index << split_depth)
    return range(first_bucket, first_bucket + (1 << split_depth))
