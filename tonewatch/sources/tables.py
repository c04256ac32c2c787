"""Path-based storage for job outputs. Later applications discover tables from the directory, without a metastore.

Tables that jobs maintain are versioned. Results that are always fully overwritten are plain Parquet or CSV
directories, which any tool can read. In both cases, a failed write leaves existing data intact.
"""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonewatch.sources.csv_files import csv_writer
from tonewatch.sources.folders import StagingPath, exists, list_entry_names, rename
from tonewatch.sources.keyed import KeyedTable
from tonewatch.sources.scratch import ScratchFolder, staged
from tonewatch.sources.versioned import WriteLayout, Table

log = logging.getLogger(__name__)

SUPERSEDED = "_superseded"


class TableStore:
    """A job's output directory, with one subdirectory per table. Defaults to a scratch directory.

    A job replaces only the tables it writes and never deletes previously stored data; see ``unused_paths``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or ScratchFolder(spark).path

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | str,
        partition_by: str | None = None,
        layout: WriteLayout = WriteLayout(),
    ) -> Table:
        return Table(self.spark, self.path(name), schema, partition_by, layout)

    def keyed_table(
        self, name: str, schema: str, keys: Sequence[str], **options
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, keys, **options)

    def versioned_tables(self) -> dict[str, Table]:
        tables = {
            name: Table.open(self.spark, self.path(name))
            for name in sorted(list_entry_names(self.spark, self.folder))
        }
        return {name: table for name, table in tables.items() if table}

    def unused_paths(self, keep: int) -> list[str]:
        """List paths safe to delete: superseded results and files unreferenced by each table's last ``keep`` versions."""
        superseded_paths = [
            self.path(f"{SUPERSEDED}/{name}")
            for name in sorted(list_entry_names(self.spark, self.path(SUPERSEDED)))
        ]
        histories = (table.history for table in self.versioned_tables().values())
        return superseded_paths + [
            path for history in histories for path in history.unused_paths(keep)
        ]

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a plain Parquet directory and read it back."""
        return self.spark.read.schema(df.schema).parquet(
            self._publish(name, df.write.format("parquet"))
        )

    def save_clustered(self, name: str, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Create or replace a versioned table, range-partitioned and sorted on ``by``, and read it back.

        A random tie-breaker lets a skewed value span multiple files, even if its rows are identical.
        Staging keeps the tie-breaker stable and avoids an extra source scan to sample the range boundaries.
        """
        table = self.table(name, df.schema)
        with staged(
            df.withColumn("tie_break", F.rand(seed=0).cast("float"))
        ) as salted_df:
            table.replace(
                salted_df.repartitionByRange(*by, "tie_break")
                .drop("tie_break")
                .sortWithinPartitions(*by)
            )
        log.info("wrote %s", table.path)
        return table.read()

    def export(
        self,
        name: str,
        df: DataFrame,
        bom: bool = False,
        partition_by: str | None = None,
    ) -> str:
        """Create or replace a directory of CSV files with headers and return its path."""
        writer = csv_writer(df, bom)
        return self._publish(
            name, writer.partitionBy(partition_by) if partition_by else writer
        )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Save an auxiliary result under ``reports/`` for manual inspection and read it back."""
        return self.save(f"reports/{name}", df)

    def _publish(self, name: str, writer: DataFrameWriter) -> str:
        """Write to a staging directory, then rename it into place, archiving any previous output."""
        path = self.path(name)
        staging = StagingPath(self.spark, self.folder, prefix="_draft-")
        backup_path = self.path(
            f"{SUPERSEDED}/{name.replace('/', '-')}-{uuid.uuid4().hex}"
        )
        try:
            writer.save(staging.path)
            if exists(self.spark, path):
                rename(self.spark, path, backup_path)
            rename(self.spark, staging.path, path)
        except BaseException:
            if exists(self.spark, backup_path) and not exists(self.spark, path):
                rename(self.spark, backup_path, path)
            staging.discard()
            raise
        log.info("wrote %s", path)
        return path
