"""Apply manual spelling corrections to vendor names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.operators.names import DERIVED_COLUMNS, clean_names, name_variants
from tonewatch.operators.skew import skew_join


def resolve_corrections(corrections: DataFrame) -> DataFrame:
    """Return one row per ``vendor_id`` with its cleaned ``correction``, which is null if its entries conflict.

    ``least_entry`` and ``greatest_entry`` differ on a conflict. Entries that are empty after cleaning are ignored.
    """
    cleaned = clean_names(
        corrections.filter(F.col("vendor_id").isNotNull()), "corrected_name", "entry"
    )
    min_max_entries = (
        cleaned.filter(F.col("entry") != "")
        .groupBy("vendor_id")
        .agg(
            F.min("entry").alias("least_entry"), F.max("entry").alias("greatest_entry")
        )
    )
    is_consistent = F.col("least_entry") == F.col("greatest_entry")
    return min_max_entries.withColumn(
        "correction", F.when(is_consistent, F.col("least_entry"))
    )


def find_conflicting_corrections(resolved_corrections: DataFrame) -> DataFrame:
    """Return vendor ids with conflicting corrections, along with two of the conflicting spellings."""
    return resolved_corrections.filter(F.col("correction").isNull()).drop("correction")


def apply_corrections(vendors: DataFrame, resolved_corrections: DataFrame) -> DataFrame:
    """Replace ``name_clean`` where there is a correction; ``status`` is 'corrected', 'conflict' or 'untouched'."""
    status = F.when(F.col("correction").isNull(), "conflict").otherwise("corrected")
    corrections_with_status = resolved_corrections.select(
        "vendor_id", "correction", status.alias("status")
    )
    joined = skew_join(vendors, corrections_with_status, "vendor_id", "left").fillna(
        "untouched", "status"
    )
    return joined.withColumn("name_clean", F.coalesce("correction", "name_clean")).drop(
        "correction"
    )


def build_corrected_rows(
    watchlist: DataFrame,
    resolved_corrections: DataFrame,
    translations: DataFrame,
    legal_forms: Sequence[str],
) -> DataFrame:
    """Return watchlist rows whose ``name_clean`` is changed by a correction, with all name variants rebuilt."""
    valid_corrections = resolved_corrections.filter(
        F.col("correction").isNotNull()
    ).select("vendor_id", "correction")
    changed = skew_join(watchlist, valid_corrections, "vendor_id").filter(
        ~F.col("name_clean").eqNullSafe(F.col("correction"))
    )
    corrected = changed.drop(*DERIVED_COLUMNS).withColumnRenamed(
        "correction", "name_clean"
    )
    return name_variants(corrected, translations, legal_forms).select(
        *watchlist.columns
    )
