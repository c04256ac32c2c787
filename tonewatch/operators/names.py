"""Derive vendor name variants: normalized, without legal form, and both in English."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.legal_forms import without_forms
from tonewatch.functions.text import normalize_name, fold
from tonewatch.operators.skew import repartition_evenly
from tonewatch.operators.translation import translate_names

DERIVED_COLUMNS = (
    "name_clean",
    "name_noabbr",
    "name_translated",
    "name_lang",
    "name_translated_noabbr",
)


def fold_diacritics(
    df: DataFrame, input_col: str = "vendor_name", output_col: str = "name_folded"
) -> DataFrame:
    """Add a copy of ``input_col`` with diacritics and Unicode compatibility forms folded. Nulls are preserved."""
    return df.withColumn(
        output_col, F.when(F.col(input_col).isNotNull(), fold(F.col(input_col)))
    )


def clean_names(
    df: DataFrame, input_col: str = "vendor_name", output_col: str = "name_clean"
) -> DataFrame:
    """Add a normalized copy of a name column."""
    return repartition_evenly(df).withColumn(output_col, normalize_name(input_col))


def strip_legal_forms(
    df: DataFrame,
    legal_forms: Sequence[str],
    input_col: str = "name_clean",
    output_col: str = "name_noabbr",
) -> DataFrame:
    """Add a copy of a name column with legal forms removed. The result may be empty."""
    return df.withColumn(output_col, without_forms(input_col, legal_forms))


def drop_blank_names(vendors: DataFrame) -> DataFrame:
    return vendors.filter(F.col("name_clean") != "")


def name_variants(
    vendors: DataFrame, translations: DataFrame, legal_forms: Sequence[str]
) -> DataFrame:
    """Derive the other ``DERIVED_COLUMNS`` from ``name_clean`` and record the translation source in ``origin``.

    Names are translated with their legal form included. Translations are stripped as is, without normalization.
    """
    variants = strip_legal_forms(
        repartition_evenly(translate_names(vendors, translations)), legal_forms
    )
    same_as_clean = F.when(
        F.col("name_translated") == F.col("name_clean"), F.col("name_noabbr")
    )
    stripped = same_as_clean.otherwise(without_forms("name_translated", legal_forms))
    return variants.withColumn("name_translated_noabbr", stripped)


def audit_row_counts(vendors: DataFrame) -> DataFrame:
    """Return a single row with the row counts before and after dropping blank names."""
    return vendors.agg(
        F.count("*").alias("rows_before"),
        F.count_if(F.col("name_clean") != "").alias("rows_after"),
    )
