"""Reconcile the stored news with a full screening, writing only the differences.

Incremental screening relies on its log, so it misses edits to logged vendors, late-arriving or withdrawn articles, and
rule changes. A full refresh catches those, but rewrites the table and so adds every row to its change feed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.text import fingerprint
from tonewatch.operators.changes import compare_row_counts
from tonewatch.operators.numbering import require_unique_ids
from tonewatch.operators.screening import Screening, ScreeningPass, screen
from tonewatch.operators.skew import skew_join
from tonewatch.sources import schemas
from tonewatch.sources.scratch import materialize

RECONCILIATION_KEY = ["watch_id", "document_identifier"]


def find_drift(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the (vendor row, URL) keys whose stored news has missing (``n_missing``) or extra (``n_stale``) rows.

    Rows are compared by a fingerprint of all columns to avoid shuffling titles and entity lists.
    """
    row_hash = fingerprint(
        F.to_json(F.struct(*schemas.get_column_names(schemas.NEWS)))
    ).alias("content")
    counts = compare_row_counts(
        F.struct(*RECONCILIATION_KEY, row_hash).alias("row"),
        n_stored=stored,
        n_fresh=expected,
    )
    count_diff = F.col("n_stored") - F.col("n_fresh")
    diffs_by_key = counts.filter(count_diff != 0).groupBy(
        [F.col("row")[name].alias(name) for name in RECONCILIATION_KEY]
    )
    return diffs_by_key.agg(
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("n_missing"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("n_stale"),
    )


def reconcile(
    screening: Screening,
    vendors: DataFrame,
    negative_news: DataFrame,
    titles: DataFrame,
    repair: bool = True,
) -> DataFrame:
    """Screen all vendor rows, replace the stored rows for keys that differ, and return the ``find_drift`` result.

    Afterwards the log contains exactly ``vendors``. Log entries are deleted before the news is updated and added after,
    so every logged row has its news even if the run is interrupted. With ``repair=False`` this is a dry run.
    """
    require_unique_ids(vendors, "watch_id")
    expected = materialize(screen(vendors, negative_news, titles))
    drift = materialize(find_drift(screening.news.read(), expected))
    if not repair:
        return drift
    screening.reopen(screening.log.read().join(vendors, "watch_id", "left_anti"))
    with screening.news.edit() as txn:
        if not drift.isEmpty():
            txn.delete_matching(drift.select(RECONCILIATION_KEY))
            txn.add(
                ScreeningPass(0, vendors).mark(
                    skew_join(
                        expected,
                        drift.select(RECONCILIATION_KEY),
                        RECONCILIATION_KEY,
                        "left_semi",
                    )
                )
            )
    if unlogged := screening.next_wave(vendors):
        screening.log_wave(unlogged)
    return drift
