"""Incremental file ingestion: distinguish new input files from processed ones and read only the new files."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.sources.folders import create_empty_df

# A file overwritten at the same path is treated as a new file.
_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
_MODIFIED = "unix_micros(_metadata.file_modification_time)"


def list_source_files(df: DataFrame) -> DataFrame:
    """Return one row per source file of ``df``, with its ID (``file``) and modification time (``modified``)."""
    spark = df.sparkSession
    paths = list(map(unquote, df.inputFiles()))
    if not paths:
        return create_empty_df(spark, "file bigint, modified bigint")
    return (
        spark.read.format("binaryFile")
        .load(paths)
        .selectExpr(f"{_FILE_ID} AS file", f"{_MODIFIED} AS modified")
    )


def filter_by_source_files(df: DataFrame, files: DataFrame) -> DataFrame | None:
    """Filter ``df`` to rows from ``files`` and add the ``file`` column; return None if ``files`` is empty.

    ``files`` is a subset of the ``list_source_files`` output. Files older than the oldest of these are not opened.
    ``df`` must come directly from a file scan.
    """
    min_modified = files.agg(F.min("modified")).first()[0]
    if min_modified is None:
        return None
    recent_df = df.filter(f"{_MODIFIED} >= {min_modified}").withColumn(
        "file", F.expr(_FILE_ID)
    )
    return recent_df.join(files.select("file"), "file", "left_semi")
