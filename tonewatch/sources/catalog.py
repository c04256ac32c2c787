"""Load DataFrames into session catalog tables, where other tools can query them."""

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.sources.csv_files import read_csv
from tonewatch.sources.folders import qualify_path, exists
from tonewatch.sources.keyed import get_latest_records
from tonewatch.sources.schemas import WATCHLIST, get_column_names
from tonewatch.sources.tables import TableStore
from tonewatch.sources.versioned import Table

LOAD_MODES = ("overwrite", "append", "create")


def get_namespace(folder: str) -> str:
    """Derive a namespace name from a hash of the output directory path."""
    return f"vendors_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"


def _create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create the namespace if it does not exist, storing its tables under ``location`` if one is given."""
    statement = f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`"
    if location:
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        statement += f" LOCATION '{escaped_location}'"
    spark.sql(statement)


def load_table(
    df: DataFrame,
    namespace: str,
    table: str,
    mode: str = "overwrite",
    location: str | None = None,
) -> DataFrame:
    """Load a DataFrame into a table, creating the table and its namespace if needed, and return the table.

    An existing table is replaced ('overwrite'), appended to ('append') or left unchanged ('create').
    The table is created and loaded in one write, so the initial load stores each row once in every mode. With a
    ``location``, a table written there by an earlier application is treated as existing even without a metastore.

    Overwrites are staged and then swapped in, so a failed overwrite leaves the table unchanged. The old data is
    retained: in ``_superseded`` next to an external table, and otherwise as ``<table>_superseded_<id>``.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"mode must be one of {', '.join(LOAD_MODES)}, not {mode!r}")
    if not (namespace.isidentifier() and table.isidentifier()):
        raise ValueError(f"{namespace}.{table} is not a plain table name")
    spark = df.sparkSession
    name = f"`{namespace}`.`{table}`"
    # The catalog would resolve a relative location against its warehouse directory.
    location = location and qualify_path(spark, location)
    path = location and f"{location}/{table}"
    _create_namespace(spark, namespace, location)
    if path and exists(spark, path) and not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path, "parquet")
    if mode == "append" or not spark.catalog.tableExists(name):
        df.write.saveAsTable(
            name, "parquet", "append", **({"path": path} if path else {})
        )
    elif mode == "overwrite" and spark.catalog.getTable(name).tableType == "EXTERNAL":
        _replace_external_table(df, name)
    elif mode == "overwrite":
        _replace_managed_table(df, namespace, table)
    return spark.table(name)


def _replace_external_table(df: DataFrame, name: str) -> None:
    """Swap the table's data directory. Dropping an external table removes only its metadata, not its files."""
    spark = df.sparkSession
    path = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }["Location"]
    parent, _, folder = path.rpartition("/")
    TableStore(spark, parent).save(folder, df)
    if spark.table(name).dtypes != df.dtypes:
        spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(name, path, "parquet", df.schema)
    spark.catalog.refreshTable(name)


def _replace_managed_table(df: DataFrame, namespace: str, table: str) -> None:
    """Write a staging table and swap it in by renaming both tables, which also moves their data directories."""
    spark, uid = df.sparkSession, uuid.uuid4().hex
    name, staging, backup = (
        f"`{namespace}`.`{table}{tag}`"
        for tag in ("", f"_draft_{uid}", f"_superseded_{uid}")
    )
    try:
        df.write.saveAsTable(staging, "parquet")
        spark.sql(f"ALTER TABLE {name} RENAME TO {backup}")
        spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
    except BaseException:
        if spark.catalog.tableExists(backup) and not spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {backup} RENAME TO {name}")
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
        raise


def load_vendor_csv(
    spark: SparkSession,
    path: str,
    namespace: str,
    table: str,
    mode: str = "overwrite",
    location: str | None = None,
) -> DataFrame:
    """Load a manually reviewed vendor CSV into a catalog table in 'overwrite', 'append' or 'create' mode.

    Column names come from the header. Sequence number columns are cast to bigint; all others remain strings.
    """
    vendors = read_csv(spark, path)
    id_columns = {"watch_id", "vendor_no", "row_no", "file_id"}.intersection(
        vendors.columns
    )
    typed = vendors.withColumns(
        {column: F.col(column).cast("bigint") for column in id_columns}
    )
    return load_table(typed, namespace, table, mode, location)


def is_table_path(spark: SparkSession, table: str) -> bool:
    """Return whether ``table`` is a path rather than a catalog table name."""
    return "`" not in table and ("/" in table or exists(spark, table))


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the current contents of a versioned table, plain Parquet directory or catalog table."""
    if is_table_path(spark, table):
        versioned = Table.open(spark, table)
        return versioned.read() if versioned else spark.read.parquet(table)
    if not table.startswith("parquet."):
        spark.catalog.refreshTable(table)
    return spark.table(table)


def read_watchlist(spark: SparkSession, table: str) -> DataFrame:
    """Read a vendor table as a watchlist. Prepared lists lack ``watch_id``, so it is derived from sequence numbers."""
    vendors = read_table(spark, table)
    if {"watch_id", "version", "bucket"}.issubset(vendors.columns):
        return get_latest_records(vendors, ["watch_id"])
    if "watch_id" not in vendors.columns:
        file_id = F.col("file_id") if "file_id" in vendors.columns else F.lit(0)
        vendors = vendors.withColumn(
            "watch_id", file_id * (1 << 32) + F.col("vendor_no")
        )
    return vendors.select(
        [column for column in get_column_names(WATCHLIST) if column in vendors.columns]
    )
