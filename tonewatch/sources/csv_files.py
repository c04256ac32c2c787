"""Read and write UTF-8 CSV with a header row, preserving values on a round trip."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Mapping from vendor CSV headers to column names.
VENDOR_HEADERS = {"Vendor": "vendor_id", "SID": "sid", "VendorName": "vendor_name"}
NAME_HEADER = "VendorName"


def csv_writer(df: DataFrame, bom: bool = False) -> DataFrameWriter:
    """Return a writer for RFC 4180 CSV files. Null and '' are both written as an empty field.

    With ``bom``, each file starts with a byte order mark, which spreadsheets need to recognise UTF-8.
    """
    if bom:
        df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    return df.write.format("csv").options(
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV file or directory, failing on a header mismatch or malformed record. Empty fields are read as null.

    Without a schema, column names come from the header and all values are strings, which preserves leading zeros.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        escape='"',
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_vendor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a vendor list with a single schema, renaming the standard columns and keeping any extra ones."""
    vendors = read_csv(spark, path)
    if NAME_HEADER not in vendors.columns:
        raise ValueError(f"{path} has no {NAME_HEADER} column")
    return vendors.withColumnsRenamed(VENDOR_HEADERS)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each UTF-8 CSV file under a path as one unparsed row: ``file_name``, ``sent_at`` and ``csv_text``."""
    files = spark.read.text(path, wholetext=True, pathGlobFilter="*.[cC][sS][vV]")
    return files.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_modification_time AS sent_at",
        "value AS csv_text",
    )
