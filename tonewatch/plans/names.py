"""Jobs that normalize the names in a raw vendor list."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.operators import names
from tonewatch.operators.corrections import apply_corrections
from tonewatch.operators.numbering import assign_ids
from tonewatch.plans.shared import JobData
from tonewatch.sources.scratch import releasing_scratch, staged
from tonewatch.sources.tables import TableStore


def fold_name_diacritics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold diacritics and Unicode compatibility forms in vendor names in any script, with no other changes."""
    return names.fold_diacritics(JobData(spark, data_dir).vendor_rows).select(
        "row_no", "name_folded"
    )


def clean_vendor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize punctuation, stray symbols, whitespace, case and accents in vendor names."""
    return JobData(spark, data_dir).clean_rows.select("row_no", "name_clean")


def strip_legal_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove legal forms from the cleaned names, since news articles usually omit them."""
    data = JobData(spark, data_dir)
    return names.strip_legal_forms(data.clean_rows, data.spellings()).select(
        "row_no", "name_clean", "name_noabbr"
    )


def vendor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive four search variants and the language for every raw vendor row, including rows with blank names."""
    data = JobData(spark, data_dir)
    variants = names.name_variants(data.clean_rows, data.translations, data.spellings())
    return variants.select("row_no", "vendor_name", *names.DERIVED_COLUMNS)


def apply_name_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply manual spelling corrections to the cleaned names and report conflicting corrections."""
    data = JobData(spark, data_dir)
    corrected = apply_corrections(
        data.clean_rows, data.settled_corrections(TableStore(spark, out_dir))
    )
    return corrected.select("row_no", "vendor_id", "name_clean", "status")


@releasing_scratch()
def prepare_reviewed_vendors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the vendor table: correct raw rows, drop blank names, assign consecutive IDs and add name variants."""
    data = JobData(spark, data_dir)
    store = TableStore(spark, out_dir)
    with staged(
        apply_corrections(data.clean_rows, data.settled_corrections(store)).drop(
            "status"
        )
    ) as corrected:
        store.report("row_counts", names.audit_row_counts(corrected))
        numbered = assign_ids(
            names.drop_blank_names(corrected), ["row_no"], "vendor_no"
        )
    variants = names.name_variants(numbered, data.translations, data.spellings())
    return store.save(
        "vendors",
        variants.select("vendor_no", *data.vendor_rows.columns, *names.DERIVED_COLUMNS),
    )
