"""Shared utilities for streaming jobs: file sources and checkpointed execution."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonewatch.sources.folders import read_folder
from tonewatch.sources.keyed import KeyedTable
from tonewatch.sources.scratch import releasing_scratch, staged
from tonewatch.sources.tables import TableStore


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream Parquet files from a directory, processing any backlog in size-limited micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


@dataclass(frozen=True)
class Stream:
    """A streaming job that resumes from a checkpoint stored alongside its tables."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    @classmethod
    def appending(cls, df: DataFrame, store: TableStore, name: str) -> "Stream":
        """Create a stream that appends to a table. The file sink's metadata log ensures exactly-once writes."""
        writer = (
            _create_checkpointed_writer(df, store, name)
            .format("parquet")
            .option("path", store.path(name))
        )
        return cls(
            writer, lambda: read_folder(store.spark, store.path(name), df.schema)
        )

    @classmethod
    def batchwise(
        cls,
        df: DataFrame,
        store: TableStore,
        name: str,
        write_batch: Callable[[DataFrame, int], None],
        read: Callable[[], DataFrame],
    ) -> "Stream":
        """Create a stream that passes each micro-batch's new or updated rows to ``write_batch``.

        ``write_batch`` must be idempotent because a batch may be replayed.
        """
        return cls(
            _create_checkpointed_writer(df, store, name)
            .outputMode("update")
            .foreachBatch(releasing_scratch()(write_batch)),
            read,
        )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new data at the given trigger interval until the returned query is stopped."""
        return self.writer.trigger(processingTime=interval).start()


def _create_checkpointed_writer(
    df: DataFrame, store: TableStore, name: str
) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", store.path(f"progress/{name}"))


def upsert_batch(table: KeyedTable, changes: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch's changes exactly once.

    The changes are materialized even on replay, which is required to update the streaming state.
    """
    with staged(changes, table.versions.spark) as staged_df:
        table.upsert(staged_df, batch_id)


def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
