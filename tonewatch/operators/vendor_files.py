"""Parse incoming vendor files, which arrive as one row of CSV text each and differ in schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.csv_text import (
    parse_fields,
    has_valid_quoting,
    split_records,
    strip_bom,
)
from tonewatch.functions.text import normalize_name, null_to_empty
from tonewatch.operators.names import drop_blank_names, name_variants
from tonewatch.operators.skew import repartition_evenly
from tonewatch.operators.translation import REQUEST_LIMIT
from tonewatch.sources.csv_files import NAME_HEADER, VENDOR_HEADERS

QUARANTINE_SCHEMA = "file_id bigint, record_no bigint, reason string, text string"

# A leading zero marks a code, not a number.
_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]{0,17})"


def parse_files(files: DataFrame) -> DataFrame:
    """Parse CSV text into one row per file (``record_no`` 0) and one per data record of each accepted file.

    ``status`` is 'ok' or the reason for rejection: 'empty', 'broken_quoting' or 'bad_header' for a file,
    'wrong_field_count' for a record. Rejected rows keep their ``text``; records have ``header`` and ``fields``.
    """
    text = F.col("text")
    lines = F.col("lines")
    header = F.col("header")
    split_files = (
        files.select("file_id", strip_bom(null_to_empty("csv_text")).alias("text"))
        .withColumn("lines", F.when(has_valid_quoting(text), split_records(text)))
        .withColumn("header", parse_fields(F.get(lines, 0)))
    )
    has_valid_header = F.array_contains(header, NAME_HEADER) & (
        F.size(F.array_distinct(header)) == F.size(header)
    )
    status = (
        F.when(lines.isNull(), "broken_quoting")
        .when(F.size(lines) == 0, "empty")
        .when(~has_valid_header, "bad_header")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    rows = split_files.withColumn("status", status).select(
        "file_id",
        "status",
        "header",
        F.posexplode(F.when(is_ok, lines).otherwise(F.array(text))).alias(
            "line_no", "text"
        ),
    )
    has_wrong_field_count = F.size("fields") != F.size(header)
    return (
        repartition_evenly(rows)
        .withColumn("fields", F.when(is_ok, parse_fields(text)))
        .withColumn(
            "status",
            F.when(is_ok & has_wrong_field_count, "wrong_field_count").otherwise(
                F.col("status")
            ),
        )
        .withColumns(
            {"record_no": F.col("line_no").cast("bigint"), "text": F.when(~is_ok, text)}
        )
        .select("file_id", "record_no", "status", "header", "fields", "text")
    )


def _is_accepted_record() -> Column:
    return (F.col("status") == "ok") & (F.col("record_no") > 0)


def get_field_by_header(name: str) -> Column:
    """Return a parsed record's value for a header name; null if it is empty or the file has no such column."""
    position = F.array_position("header", F.lit(name)).cast("int")
    return F.nullif(F.get("fields", position - 1), F.lit(""))


def _fields_except(names: Iterable[str]) -> Column:
    """Return a parsed record's (header, fields) pairs in header order, excluding the headers in ``names``."""
    return F.filter(
        F.arrays_zip("header", "fields"), lambda pair: ~pair["header"].isin(*names)
    )


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the accepted records, with ``vendor_id``, ``sid``, ``vendor_name`` and the rest in ``other_fields``."""
    other_fields = F.transform(
        _fields_except(VENDOR_HEADERS),
        lambda pair: F.concat_ws("=", pair["header"], pair["fields"]),
    )
    known_fields = {
        column: get_field_by_header(name) for name, column in VENDOR_HEADERS.items()
    }
    return (
        parsed.filter(_is_accepted_record())
        .withColumns(known_fields | {"other_fields": other_fields})
        .drop("status", "text")
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected files (``record_no`` null) and records, with the rejection reason and raw text."""
    return parsed.filter(F.col("status") != "ok").select(
        "file_id",
        F.nullif("record_no", F.lit(0)).alias("record_no"),
        F.col("status").alias("reason"),
        "text",
    )


def audit_files(parsed: DataFrame, limit: int = REQUEST_LIMIT) -> DataFrame:
    """Return one row per file with its status and counts of malformed, blank and kept records."""
    names = parsed.withColumn("name", normalize_name(get_field_by_header(NAME_HEADER)))
    n_records = F.max("record_no")
    is_blank = F.col("name") == ""
    return names.groupBy("file_id").agg(
        F.max(F.when(F.col("record_no") == 0, F.col("status"))).alias("status"),
        n_records.alias("n_records"),
        F.count_if(F.col("status") == "wrong_field_count").alias("n_malformed"),
        F.count_if(_is_accepted_record() & is_blank).alias("n_blank"),
        F.count_if(_is_accepted_record() & ~is_blank).alias("n_kept"),
        (n_records > limit).alias("over_limit"),
    )


def prepare_records(
    records: DataFrame, translations: DataFrame, legal_forms: Sequence[str]
) -> DataFrame:
    """Drop the accepted records whose name is blank, number the rest within their file and add the name variants."""
    non_blank = drop_blank_names(
        records.withColumn("name_clean", normalize_name("vendor_name"))
    )
    # Each file arrived as a single value, which bounds its window partition; the costly steps around it are distributed.
    file_window = Window.partitionBy("file_id").orderBy("record_no")
    numbered = non_blank.withColumn(
        "vendor_no", F.row_number().over(file_window).cast("bigint")
    )
    return name_variants(numbered, translations, legal_forms)


def infer_columns(parsed: DataFrame) -> DataFrame:
    """Return one row per header name in the accepted files, with the narrowest type that fits all its values."""
    cells = parsed.filter(F.col("status") == "ok").select(
        "record_no",
        F.inline(F.arrays_zip("header", "fields")).alias("column_name", "value"),
    )
    value = F.col("value")
    is_data_row = F.col("record_no") > 0
    has_value = is_data_row & (value != "")
    type_checks = {
        "bigint": value.rlike(rf"\A{_INTEGER_PATTERN}\z"),
        "double": value.rlike(rf"\A{_INTEGER_PATTERN}(?:\.[0-9]+)?\z"),
        "boolean": value.rlike(r"(?i)\A(?:true|false)\z"),
        "date": value.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        & value.try_cast("date").isNotNull(),
    }
    narrowest_type = F.coalesce(
        *(
            F.when(F.bool_and(F.when(has_value, check)), name)
            for name, check in type_checks.items()
        )
    )
    return cells.groupBy("column_name").agg(
        F.coalesce(narrowest_type, F.lit("string")).alias("inferred_type"),
        F.count_if(~is_data_row).alias("n_files"),
        F.count_if(has_value).alias("n_values"),
        F.count_if(is_data_row & ~has_value).alias("n_empty"),
    )


def field_columns(
    column_types: DataFrame, taken: Iterable[str], skip: Iterable[str] = ()
) -> list[Column]:
    """Build expressions that project parsed records into typed columns, given ``infer_columns`` or equivalent rows.

    Every header that is not in ``skip`` becomes a column of the same name. A numeric suffix is added only if the name
    collides, case-insensitively, with another column or with ``taken``.
    """
    included = column_types.filter(~F.col("column_name").isin(*skip)).orderBy(
        F.desc("n_files"), "column_name"
    )
    used_names = {name.lower() for name in taken}
    schema = included.select("column_name", "inferred_type").collect()
    return [
        get_field_by_header(name)
        .cast(dtype)
        .alias(_unique_column_name(name, used_names))
        for name, dtype in schema
    ]


def text_columns(parsed: DataFrame) -> DataFrame:
    """Like ``infer_columns``, but read only the headers and type every column as string."""
    headers = parsed.filter((F.col("status") == "ok") & (F.col("record_no") == 0))
    names = headers.select(F.explode("header").alias("column_name"))
    return names.groupBy("column_name").agg(
        F.lit("string").alias("inferred_type"), F.count("*").alias("n_files")
    )


def _unique_column_name(header: str, used_names: set[str]) -> str:
    name = base_name = header or "unnamed"
    suffix = 1
    while name.lower() in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    used_names.add(name.lower())
    return name
