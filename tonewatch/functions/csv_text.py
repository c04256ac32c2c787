"""Parse a column containing whole RFC 4180 CSV files into records and fields.

Spark's CSV reader silently repairs malformed quoting and requires one schema for all files, so incoming
files are validated and split with regexes instead. All quantifiers are possessive, which keeps matching
linear and avoids stack overflows regardless of file size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD = r'(?:"[^"]*+")++'
_UNQUOTED_FIELD = r'(?:[^",\r\n]++|\r(?!\n))*+'
_FIELD = f"(?>{_QUOTED_FIELD}|{_UNQUOTED_FIELD})"
_FILE = rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"
_RECORD = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'


def strip_bom(text: Column) -> Column:
    """Remove the leading byte order mark, if present."""
    return F.regexp_replace(text, r"\A\x{feff}", "")


def has_valid_quoting(text: Column) -> Column:
    """Check whether every quote in a file opens a field, closes it or is escaped by doubling inside it."""
    return text.rlike(_FILE)


def split_records(text: Column) -> Column:
    """Split a file with valid quoting into non-empty records, preserving line breaks inside quotes."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def parse_fields(record: Column) -> Column:
    """Split a record with valid quoting into unquoted field values."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_QUOTED_FIELD}|[^,]*+),"), 1
    )
    return F.transform(fields, unquote)
