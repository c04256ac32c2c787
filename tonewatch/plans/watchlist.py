"""Jobs that maintain the watchlist, the vendor table used for screening."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.operators.aliases import add_aliases, escape_aliases
from tonewatch.operators.corrections import build_corrected_rows
from tonewatch.operators.names import drop_blank_names, name_variants
from tonewatch.operators.numbering import assign_ids, require_unique_ids
from tonewatch.operators.screening import Screening
from tonewatch.plans.shared import JobData
from tonewatch.sources import schemas
from tonewatch.sources.keyed import KeyedTable
from tonewatch.sources.scratch import releasing_scratch, staged
from tonewatch.sources.tables import TableStore


def build_vendor_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor row's distinct aliases, both plain and regex-escaped."""
    return escape_aliases(JobData(spark, data_dir).vendors)


def add_extra_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the vendor aliases with manually entered acronyms, brands and owners."""
    data = JobData(spark, data_dir)
    return add_aliases(data.vendors, data.extra_aliases).drop("sid")


@releasing_scratch()
def append_new_vendors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the prepared raw rows to the stored watchlist, assigning IDs above its maximum to avoid collisions."""
    data = JobData(spark, data_dir)
    table = get_or_init_watchlist_table(data, TableStore(spark, out_dir))
    max_id = table.read().agg(F.max("watch_id")).first()[0] or 0
    with staged(drop_blank_names(data.clean_rows)) as valid_df:
        with_ids = assign_ids(valid_df, ["row_no"], "watch_id", start=max_id + 1)
    table.upsert(name_variants(with_ids, data.translations, data.spellings()))
    return table.read().withColumn("is_new", F.col("watch_id") > max_id)


@releasing_scratch()
def merge_corrections_into_watchlist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge corrections into the stored watchlist, rebuild those rows' name variants and mark them for rescreening.

    The stored watchlist and screening log are initialized from the inputs. The merge is idempotent.
    """
    data = JobData(spark, data_dir)
    store = TableStore(spark, out_dir)
    table = get_or_init_watchlist_table(data, store)
    screening = Screening(store)
    screening.adopt_log(data.screened_log)

    changes = compute_watchlist_changes(table.read(), data, store)
    # Mark for rescreening before the upsert: if the job fails in between, a rerun still detects the same changes.
    screening.reopen(changes)
    table.upsert(changes)

    screened = (
        screening.log.read().groupBy("watch_id").agg(F.lit(False).alias("pending"))
    )
    return (
        mark_changed(table.read(), changes)
        .join(screened, "watch_id", "left")
        .fillna(True, "pending")
    )


def get_watchlist_table(store: TableStore) -> KeyedTable:
    return store.keyed_table("watchlist", schemas.WATCHLIST, ["watch_id"])


def get_or_init_watchlist_table(data: JobData, store: TableStore) -> KeyedTable:
    """Return the stored watchlist table, initializing it from the input only if empty so that later changes persist."""
    table = get_watchlist_table(store)
    if table.is_empty():
        require_unique_ids(data.watchlist, "watch_id")
        table.replace(data.watchlist)
    return table


def compute_watchlist_changes(
    watchlist: DataFrame, data: JobData, store: TableStore
) -> DataFrame:
    """Return the updated versions of rows changed by corrections, and report them and any conflicts to ``store``."""
    changes = build_corrected_rows(
        watchlist, data.settled_corrections(store), data.translations, data.spellings()
    )
    return store.report("corrected_vendors", changes)


def mark_changed(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a ``changed`` flag indicating whether the row's ``watch_id`` appears in ``changes``."""
    changed_ids = changes.select("watch_id", F.lit(True).alias("changed"))
    return df.join(changed_ids, "watch_id", "left").fillna(False, "changed")
