"""Maintenance jobs for the versioned tables in an output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.operators.changes import diff_rows
from tonewatch.operators.rolling_news import RollingNews
from tonewatch.operators.screening import Screening
from tonewatch.operators.skew import skew_join
from tonewatch.sources.manifests import total_bytes
from tonewatch.sources.scratch import materialize
from tonewatch.sources.tables import TableStore
from tonewatch.sources.versioned import Table


def _open_versioned_table(spark: SparkSession, out_dir: str, name: str) -> Table:
    path = TableStore(spark, out_dir).path(name)
    if table := Table.open(spark, path):
        return table
    raise FileNotFoundError(f"there is no versioned table at {path}")


def list_table_versions(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """List the versions of a stored table, with the total size and bytes written for each."""
    history = _open_versioned_table(spark, out_dir, table).history

    def summarize_version(version: int) -> tuple:
        manifest = history.at(version)
        bytes_written = total_bytes(
            segment for segment in manifest.segments if segment.version == version
        )
        return (
            version,
            len(manifest.segments),
            len(manifest.tombstones),
            total_bytes(manifest.segments),
            bytes_written,
        )

    schema = "version bigint, n_segments int, n_tombstone_sets int, n_bytes bigint, n_bytes_written bigint"
    return spark.createDataFrame(
        list(map(summarize_version, history.versions())), schema
    )


def compare_table_versions(
    spark: SparkSession, out_dir: str, table: str, since: int, until: int | None = None
) -> DataFrame:
    """Return the rows added to or removed from a stored table since a given version, e.g. by a rescreening.

    The change feed identifies changed rows. If there are few, their occurrences are counted without shuffling the table.
    """
    versioned_table = _open_versioned_table(spark, out_dir, table)
    hash_col = "compared_row_hash"
    until, hash_expr = (
        versioned_table.version() if until is None else until
    ), F.xxhash64(*versioned_table.schema.names).alias(hash_col)
    changed_hashes = materialize(
        diff_rows(*versioned_table.changes(since, until)).select(hash_expr)
    )
    snapshots = (
        versioned_table.read(version).select("*", hash_expr)
        for version in (since, until)
    )
    return diff_rows(
        *(
            skew_join(df, changed_hashes, hash_col, "left_semi").drop(hash_col)
            for df in snapshots
        )
    )


def compact_news(
    spark: SparkSession, out_dir: str, dead_share: float = 0.0
) -> DataFrame:
    """Purge deleted rows from the news and log tables without waiting for tombstones to accumulate.

    Rewrites only segments whose deleted fraction exceeds ``dead_share``. Returns each table's size before and after.
    """
    store, sizes = TableStore(spark, out_dir), []
    screening = Screening(store)
    rolling_news = RollingNews(store)
    for table in filter(
        Table.exists,
        (screening.news, screening.log, rolling_news.table, rolling_news.log),
    ):
        old_manifest = table.history.current()
        table.purge(dead_share)
        sizes.append(
            (
                table.path,
                total_bytes(old_manifest.segments),
                total_bytes(table.history.current().segments),
            )
        )
    return spark.createDataFrame(
        sizes, "table string, n_bytes_before bigint, n_bytes_after bigint"
    )


def list_unused_paths(spark: SparkSession, out_dir: str, keep: int = 2) -> DataFrame:
    """List deletable paths: superseded results and data not referenced by any table's last ``keep`` versions.

    Jobs never delete stored files automatically. Retain enough versions for readers that are still running.
    """
    return spark.createDataFrame(
        [(path,) for path in TableStore(spark, out_dir).unused_paths(keep)],
        "path string",
    )
