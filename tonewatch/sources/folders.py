"""Utilities for any Hadoop-compatible file system available to the session."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of a directory's non-hidden entries, or nothing if it does not exist."""
    return (name for name, _ in _iter_entries(*resolve_hadoop_path(spark, folder)))


def get_entry_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the total size in bytes of each entry listed by ``list_entry_names``."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return {
        name: fs.getContentSummary(entry).getLength()
        for name, entry in _iter_entries(fs, hadoop_path)
    }


def _iter_entries(
    fs: JavaObject, folder: JavaObject
) -> Iterator[tuple[str, JavaObject]]:
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        entry = status.getPath()
        if not (name := entry.getName()).startswith(("_", ".")):
            yield name, entry


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(target)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not rename {source} to {target}")


class StagingPath:
    """A staging file or directory with a newly generated unique name, which makes it safe to delete."""

    def __init__(self, spark: SparkSession, folder: str, prefix: str = ""):
        self.spark = spark
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{folder}/{self.name}"

    def discard(self) -> None:
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.path)
        fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by writing to a staging path and renaming it."""
    staging = StagingPath(spark, path.rpartition("/")[0], prefix="_")
    fs, hadoop_path = resolve_hadoop_path(spark, staging.path)
    try:
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())
        rename(spark, staging.path, path)
    finally:
        staging.discard()


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can treat as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in to_struct_type(schema)
    ]
    return spark.range(0).select(null_columns).limit(0)


def read_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read plain Parquet files, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_empty_df(spark, schema)
    )
