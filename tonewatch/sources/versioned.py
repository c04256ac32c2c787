"""Versioned tables with atomic commits: Spark stages new files, then a new manifest makes them visible.

Data files are immutable, so a failed write leaves the table unchanged, a DataFrame read before a commit keeps
returning its original snapshot, and a write can safely read from the table it modifies.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonewatch.sources.folders import (
    StagingPath,
    to_struct_type,
    list_entry_names,
    create_empty_df,
    read_folder,
    get_entry_sizes,
)
from tonewatch.sources.manifests import (
    ROWS,
    TOMBSTONES,
    WRITE_ID,
    ConcurrentChange,
    History,
    Manifest,
    Segment,
    Tombstones,
    worth_merging,
)

# A segment is rewritten without its deleted rows once they exceed this fraction of its row count.
MAX_DELETED_RATIO = 0.1


@dataclass(frozen=True)
class WriteLayout:
    """The distribution of rows across files and the Parquet writer options, applied to every write."""

    arrange: Callable[[DataFrame], DataFrame] | None = None
    options: Mapping[str, object] = field(default_factory=dict)


class Table:
    """A versioned table at ``path`` that reads as empty until the first write. Any partition column comes last.

    Deletes write only the keys, as tombstones applied at read time. The table is compacted when tombstones or small
    writes accumulate. Only one writer is supported at a time; a conflicting commit raises ``ConcurrentChange``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
        layout: WriteLayout = WriteLayout(),
    ):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.partition_by = partition_by
        self.layout = layout
        self.history = History(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table | None":
        """Open the table at ``path`` for reading with its last committed schema, or return None if there is none."""
        manifest = History(spark, path).current()
        return (
            cls(
                spark, path, StructType.fromJson(manifest.schema), manifest.partition_by
            )
            if manifest.version
            else None
        )

    def version(self) -> int:
        return self.history.current().version

    def exists(self) -> bool:
        return self.version() > 0

    def properties(self) -> dict:
        """Return the table properties committed with the data, such as the last processed date."""
        return dict(self.history.current().properties)

    def partitions(self) -> list[str]:
        """Return the partition values that have data files, as strings."""
        return sorted(self.history.current().by_partition())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current snapshot or an earlier version. An unversioned Parquet directory is read directly."""
        manifest = (
            self.history.current() if version is None else self.history.at(version)
        )
        if not manifest.version:
            return read_folder(self.spark, self.path, self.schema)
        return self.read_segments(manifest.segments, manifest.tombstones)

    def read_partitions(self, partitions: Iterable) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        manifest = self.history.current()
        partition_values = set(map(str, partitions))
        return self.read_segments(
            [
                segment
                for segment in manifest.segments
                if segment.partition in partition_values
            ],
            manifest.tombstones,
        )

    def read_segments(
        self, segments: Sequence[Segment], tombstones: Sequence[Tombstones] = ()
    ) -> DataFrame:
        return self._alive(segments, tombstones).select(self.schema.names)

    def changes(
        self, since: int, until: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the change feed from version ``since`` to ``until`` as (removed rows, added rows).

        Rows that were only rewritten appear in both. Files shared by the two versions are read only if there are new
        tombstones, and then only to find the deleted keys. ``until`` defaults to the current version.
        """
        before = self.history.at(since)
        after = self.history.at(self.version() if until is None else until)
        if after.version < before.version:
            return self.changes(after.version, before.version)[::-1]
        common_segments = set(before.segments).intersection(after.segments)
        removed_df, added_df = (
            self.read_segments(
                [
                    segment
                    for segment in manifest.segments
                    if segment not in common_segments
                ],
                manifest.tombstones,
            )
            for manifest in (before, after)
        )
        retained_df = self._alive(sorted(common_segments), before.tombstones)
        for keys, tombstones_df in self._deleted(
            [entry for entry in after.tombstones if entry not in before.tombstones]
        ):
            removed_df = removed_df.union(
                retained_df.join(tombstones_df, _is_deleted(keys), "left_semi").select(
                    self.schema.names
                )
            )
            retained_df = retained_df.join(
                tombstones_df, _is_deleted(keys), "left_anti"
            )
        return removed_df, added_df

    def touched_rows(self, since: int) -> DataFrame:
        """Return the union of the rows removed and added after version ``since``; see ``changes``."""
        return DataFrame.union(*self.changes(since))

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the micro-batch has already been committed, which can happen on replay."""
        if batch_id is None:
            return False
        last_batch_id = self.properties().get("batch_id", -1)
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.path} is at batch {last_batch_id}, but its stream went back to {batch_id}"
            )
        return batch_id == last_batch_id

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, filling missing columns with null.

        ``batch_id`` is committed with the rows, so replaying the last micro-batch is idempotent.
        """
        if not self.has_batch(batch_id):
            with self.edit() as edit:
                edit.add(df)
                edit.note_batch(batch_id)

    def replace(self, df: DataFrame) -> None:
        """Create or replace the table. Readers see the previous version until the write commits."""
        with self.edit() as edit:
            edit.clear()
            edit.add(df)

    def truncate(self) -> None:
        """Remove all rows, creating the table if it does not exist."""
        with self.edit() as edit:
            edit.clear()

    def delete_matching(self, keys_df: DataFrame) -> None:
        """Delete rows that match ``keys_df`` on all of its columns, using null-safe equality."""
        with self.edit() as edit:
            edit.delete_matching(keys_df)

    def delete_where(self, condition: Column) -> None:
        """Delete rows that satisfy ``condition``, using all columns as the tombstone key."""
        self.delete_matching(self.read().filter(condition))

    @contextmanager
    def edit(self, tidy: bool = True) -> Iterator["Edit"]:
        """Open a transaction that commits atomically when the block exits, or rolls back if it raises."""
        edit = Edit(self)
        try:
            yield edit
        except BaseException:
            edit.abandon()
            raise
        edit.commit()
        if tidy:
            if self.history.current().has_many_tombstones():
                self.purge()
            self._merge_small_segments()

    def purge(self, dead_share: float = MAX_DELETED_RATIO) -> None:
        """Rewrite segments whose deleted-row ratio exceeds ``dead_share`` and drop obsolete tombstones."""
        with self.edit(tidy=False) as edit:
            segments = edit.base.segments
            tombstones = edit.base.tombstones
            if not tombstones:
                return
            total_counts = self._counts(segments)
            live_counts = self._counts(segments, tombstones)
            segments_to_rewrite = [
                segment
                for segment in segments
                if live_counts[segment.folder]
                < (1 - dead_share) * total_counts[segment.folder]
            ]
            edit.drop(segments_to_rewrite)
            unpurged_df = self._scan(
                [
                    segment
                    for segment in edit.segments
                    if live_counts[segment.folder] < total_counts[segment.folder]
                ]
            )
            edit.tombstones = []
            for keys, tombstones_df in self._deleted(tombstones):
                edit.add_tombstones(
                    keys,
                    tombstones_df.join(unpurged_df, _is_deleted(keys), "left_semi"),
                )
            self._rewrite(edit, segments_to_rewrite)

    def _merge_small_segments(self) -> None:
        with self.edit(tidy=False) as edit:
            self._rewrite(
                edit,
                [
                    segment
                    for segments in edit.base.by_partition().values()
                    for segment in worth_merging(segments)
                ],
            )

    def _rewrite(self, edit: "Edit", segments: Sequence[Segment]) -> None:
        if segments:
            df = self.read_segments(segments, edit.base.tombstones)
            edit.drop(segments)
            edit.add(
                df
                if self.layout.arrange
                else df.hint("rebalance", *filter(None, [self.partition_by]))
            )

    def _counts(
        self, segments: Sequence[Segment], tombstones: Sequence[Tombstones] = ()
    ) -> dict[str, int]:
        """Count rows per segment directory. The collected result is bounded by the number of manifest entries."""
        if not segments:
            return {}
        file_counts_df = (
            self._alive(segments, tombstones)
            .groupBy(F.col("_metadata.file_path").alias("file"))
            .count()
        )
        segment_dir = F.regexp_extract("file", f"({ROWS}/{WRITE_ID}=.*)/", 1)
        return defaultdict(
            int,
            (
                (unquote(name), n_rows)
                for name, n_rows in file_counts_df.groupBy(segment_dir).sum().collect()
            ),
        )

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        schema = StructType(list(self.schema)).add(WRITE_ID, "string")
        if not segments:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{ROWS}"
        )
        return reader.parquet(
            *(f"{self.path}/{segment.folder}" for segment in segments)
        )

    def _alive(
        self, segments: Sequence[Segment], tombstones: Sequence[Tombstones]
    ) -> DataFrame:
        df = self._scan(segments)
        for keys, tombstones_df in self._deleted(tombstones):
            df = df.join(tombstones_df, _is_deleted(keys), "left_anti")
        return df

    def _deleted(
        self, tombstones: Sequence[Tombstones]
    ) -> Iterator[tuple[list[str], DataFrame]]:
        """Yield each set of key columns with a DataFrame of its tombstones."""
        paths_by_keys = defaultdict(list)
        for tombstone_dir, keys in tombstones:
            paths_by_keys[tuple(keys)].append(f"{self.path}/{tombstone_dir}")
        for keys, paths in paths_by_keys.items():
            schema = StructType().add(
                "deleted_key", StructType([self.schema[key] for key in keys])
            )
            yield list(keys), self.spark.read.schema(
                schema.add("deleted_in", "long")
            ).parquet(*paths)


def _is_deleted(keys: Sequence[str]) -> Column:
    """Build the join condition matching a row to a tombstone with the same key and a later version."""
    is_later_version = F.col("deleted_in") > F.substring_index(WRITE_ID, "-", 1).cast(
        "bigint"
    )
    return reduce(
        and_,
        (F.col(key).eqNullSafe(F.col("deleted_key")[key]) for key in keys),
        is_later_version,
    )


class Edit:
    """A transaction that builds the next table version. Its deletes never affect the rows it adds."""

    def __init__(self, table: Table):
        self.table = table
        self.base = table.history.current()
        if not self.base.version and any(list_entry_names(table.spark, table.path)):
            raise FileExistsError(
                f"{table.path} holds files that are not a versioned table; use another folder"
            )
        self.version = self.base.version + 1
        self.segments = list(self.base.segments)
        self.tombstones = list(self.base.tombstones)
        self.properties = dict(self.base.properties)
        self._drafts: list[StagingPath] = []

    def add(self, df: DataFrame) -> list[Segment]:
        """Write rows and return the new segments. Missing columns are filled with null."""
        table = self.table
        staging = self._draft(ROWS, f"{WRITE_ID}=")
        df = _conform_to_schema(df, table.schema)
        writer = (
            table.layout.arrange(df) if table.layout.arrange else df
        ).write.options(**table.layout.options)
        writer.parquet(staging.path, partitionBy=table.partition_by)

        write_dir = f"{ROWS}/{staging.name}"
        sizes = get_entry_sizes(table.spark, staging.path)
        if table.partition_by:
            new_segments = [
                Segment(
                    f"{write_dir}/{name}",
                    self.version,
                    name.partition("=")[2],
                    sizes[name],
                )
                for name in sizes
            ]
        else:
            new_segments = [Segment(write_dir, self.version, None, sum(sizes.values()))]
        if not new_segments:
            staging.discard()
        self.segments += sorted(new_segments)
        return new_segments

    def clear(self) -> None:
        self.drop(self.base.segments)
        self.tombstones = []

    def drop(self, segments: Iterable[Segment]) -> None:
        segments_to_drop = set(segments)
        self.segments = [
            segment for segment in self.segments if segment not in segments_to_drop
        ]

    def drop_partitions(self, partitions: Iterable) -> None:
        if not self.table.partition_by:
            raise ValueError(f"{self.table.path} is not partitioned")
        partition_values = set(map(str, partitions))
        self.drop(
            segment
            for segment in self.base.segments
            if segment.partition in partition_values
        )

    def delete_matching(self, keys_df: DataFrame) -> None:
        """Tombstone previously committed rows that match ``keys_df`` on all of its columns, without scanning them."""
        if self.base.segments:
            typed_keys = (
                F.col(key).cast(self.table.schema[key].dataType).alias(key)
                for key in keys_df.columns
            )
            version = F.lit(self.version).cast("bigint").alias("deleted_in")
            self.add_tombstones(
                keys_df.columns,
                keys_df.distinct().select(
                    F.struct(*typed_keys).alias("deleted_key"), version
                ),
            )

    def add_tombstones(self, keys: Sequence[str], tombstones_df: DataFrame) -> None:
        staging = self._draft(TOMBSTONES)
        tombstones_df.write.parquet(staging.path)
        if read_folder(self.table.spark, staging.path, tombstones_df.schema).isEmpty():
            staging.discard()
        else:
            self.tombstones.append(
                Tombstones(f"{TOMBSTONES}/{staging.name}", list(keys))
            )

    def note_batch(self, batch_id: int | None) -> None:
        if batch_id is not None:
            self.properties["batch_id"] = batch_id

    def commit(self) -> None:
        table = self.table
        content = (self.segments, self.tombstones, self.properties)
        if self.base.version and content == (
            self.base.segments,
            self.base.tombstones,
            self.base.properties,
        ):
            return
        try:
            table.history.commit(
                Manifest(
                    self.version, table.schema.jsonValue(), table.partition_by, *content
                )
            )
        except ConcurrentChange:
            self.abandon()
            raise

    def abandon(self) -> None:
        for staging in self._drafts:
            staging.discard()

    def _draft(self, subdir: str, prefix: str = "") -> StagingPath:
        self._drafts.append(
            StagingPath(
                self.table.spark,
                f"{self.table.path}/{subdir}",
                f"{prefix}{self.version}-",
            )
        )
        return self._drafts[-1]


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    source_types = dict(df.dtypes)
    target_types = {column.name: column.dataType.simpleString() for column in schema}
    if list(source_types.items()) == list(target_types.items()):
        return df
    source_exprs = {
        name: f"`{name}`" if name in source_types else "NULL" for name in target_types
    }
    return df.selectExpr(
        [
            f"CAST({source_exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in target_types.items()
        ]
    )
