"""Text helpers for the corpus operators, where a word is a run of characters other than ASCII whitespace.

On UTF-8 input, ``bytes.split()`` produces the same words and ``bytes.lower()`` is equivalent to ``lower_ascii``.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def utf8(col_name: str) -> Column:
    return text_or_empty(col_name).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is a much faster path, but is equivalent only for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\S++"), 0)


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\S++")).cast("bigint")


def first_words(text: Column, count: Column) -> Column:
    """Truncate the text after ``count`` words, preserving the original whitespace."""
    return F.array_join(
        F.slice(
            F.regexp_extract_all(text, F.lit(r"\G\s*+\S++"), 0), 1, count.cast("int")
        ),
        "",
    )
