"""Parse the encoded fields of an article record: tone, timestamps and entity lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewatch.functions.text import fingerprint

SECONDS_PER_DAY = 86_400

# Matches a decimal number in the first comma-separated field. A bare cast would also accept
# 'NaN', '1d' and hexadecimal.
_LEADING_NUMBER = (
    r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *(?:,|\z)"
)


def tone_of(tone_col: str = "v2tone") -> Column:
    """Parse the first score as a double, returning null if it is not a finite decimal number."""
    tone_sql = f"try_cast(substring_index({tone_col}, ',', 1) AS DOUBLE)"
    return F.expr(
        f"if({tone_col} RLIKE r'{_LEADING_NUMBER}' AND abs({tone_sql}) < double('inf'), {tone_sql}, NULL)"
    )


def classify_sentiment(tone: Column, threshold: float) -> Column:
    """Label a tone 'negative' below ``threshold``, 'positive' above ``abs(threshold)`` and 'neutral' otherwise.

    A null tone returns null.
    """
    return (
        F.when(tone < threshold, "negative")
        .when(tone > abs(threshold), "positive")
        .when(tone.isNotNull(), "neutral")
    )


def published_at(date_col: str = "article_date") -> Column:
    """Parse a yyyyMMddHHmmss number as a UTC timestamp, returning null unless it is a valid 14-digit value."""
    month_to_second = ", ".join(
        f"int({date_col} div {100**exponent} % 100)" for exponent in (4, 3, 2, 1, 0)
    )
    timestamp = (
        f"try_make_timestamp(int({date_col} div {10**10}), {month_to_second}, 'UTC')"
    )
    return F.expr(
        f"if({date_col} >= {10**13} AND {date_col} < {10**14} AND {date_col} % 100 < 60, {timestamp}, NULL)"
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def load_month() -> Column:
    """Return the first day of the UTC month in which a record was loaded."""
    return F.trunc(to_utc_date("partition_time"), "month").alias("load_month")


def concat_entities() -> Column:
    """Concatenate a record's persons and organizations into one lowercase, semicolon-delimited string."""
    return F.expr(
        "lower(concat(coalesce(persons, ''), ';', coalesce(organizations, '')))"
    )


def entity_list_key() -> Column:
    """Hash the entity lists into a compact key. Records with the same key match the same vendors."""
    return fingerprint(concat_entities())


def extract_entities(*entity_cols: str) -> Column:
    """Return the distinct non-empty entities in the given columns, lowercased but not trimmed.

    The columns default to ``persons`` and ``organizations``.
    """
    columns_sql = ", ".join(entity_cols or ("persons", "organizations"))
    return F.expr(
        f"array_remove(array_distinct(split(lower(concat_ws(';', {columns_sql})), ';')), '')"
    )
