"""Jobs that ingest and process vendor list CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.operators import vendor_files
from tonewatch.operators.names import DERIVED_COLUMNS
from tonewatch.operators.numbering import assign_ids
from tonewatch.plans.shared import JobData
from tonewatch.sources.catalog import load_table, get_namespace
from tonewatch.sources.csv_files import VENDOR_HEADERS, read_csv, read_whole_files
from tonewatch.sources.scratch import materialize, releasing_scratch, staged
from tonewatch.sources.tables import TableStore

PREPARED_COLUMNS = ("file_id", "vendor_no", *VENDOR_HEADERS.values(), *DERIVED_COLUMNS)


def _parse_with_quarantine(data: JobData, store: TableStore) -> DataFrame:
    parsed = materialize(vendor_files.parse_files(data.vendor_files))
    store.save("quarantined_vendors", vendor_files.rejected(parsed))
    return parsed


@releasing_scratch()
def collect_vendor_files(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Ingest CSV files, oldest first, into the ``vendor_files`` input table of the data directory ``out_dir``."""
    files = assign_ids(
        read_whole_files(spark, csv_dir), ["sent_at", "file_name"], "file_id"
    )
    target = JobData(spark, out_dir)
    files.write.parquet(target.path("vendor_files"))
    return target.vendor_files.drop("csv_text")


@releasing_scratch()
def read_vendor_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read vendor files of any column layout, preserving raw values, and quarantine invalid files and records."""
    store = TableStore(spark, out_dir)
    records = vendor_files.accepted_records(
        _parse_with_quarantine(JobData(spark, data_dir), store)
    )
    columns = "file_id", "record_no", *VENDOR_HEADERS.values(), "other_fields"
    return store.save("vendor_records", records.select(*columns))


def audit_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, blank and accepted records per file, and flag files too large to translate in one batch."""
    return vendor_files.audit_files(
        vendor_files.parse_files(JobData(spark, data_dir).vendor_files)
    )


def infer_vendor_file_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str | None = None,
    table: str = "received_vendors",
) -> DataFrame:
    """Infer a unified schema across all vendor files, and create the catalog table from it if it does not exist.

    ``namespace`` defaults to a name derived from the output directory. Returns one row per column.
    """
    store = TableStore(spark, out_dir)
    namespace = namespace or get_namespace(store.folder)
    with staged(
        vendor_files.parse_files(JobData(spark, data_dir).vendor_files)
    ) as parsed:
        schema_df = store.save("vendor_file_schema", vendor_files.infer_columns(parsed))
        keys = ("file_id", "record_no")
        typed = vendor_files.accepted_records(parsed).select(
            *keys, *vendor_files.field_columns(schema_df, taken=keys)
        )
        load_table(typed, namespace, table, "create", store.path(namespace))
    return schema_df


@releasing_scratch()
def prepare_vendor_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export vendor files as spreadsheet-ready CSV with name variants, a language and a per-file sequence number.

    The CSV also includes the files' extra columns. Returns the standard columns, read back from the export.
    """
    data = JobData(spark, data_dir)
    store = TableStore(spark, out_dir)
    parsed = _parse_with_quarantine(data, store)
    records = vendor_files.accepted_records(parsed)
    extra_columns = vendor_files.field_columns(
        vendor_files.text_columns(parsed), PREPARED_COLUMNS, skip=VENDOR_HEADERS
    )
    prepared = vendor_files.prepare_records(
        records, data.translations, data.spellings()
    )
    prepared = prepared.select(*PREPARED_COLUMNS, *extra_columns)

    sorted_df = prepared.hint("rebalance", "file_id").sortWithinPartitions(
        "file_id", "vendor_no"
    )
    path = store.export("prepared_vendors", sorted_df, bom=True)
    exported = (
        read_csv(spark, path, prepared.schema)
        .select(*PREPARED_COLUMNS)
        .fillna("", list(DERIVED_COLUMNS))
    )

    rows_before = records.agg(F.count("*").alias("rows_before"))
    store.report(
        "row_counts",
        rows_before.withColumn("rows_after", exported.agg(F.count("file_id")).scalar()),
    )
    return exported
