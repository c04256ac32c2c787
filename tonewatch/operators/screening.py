"""Screen vendors and write the matches to a news table, with a progress log that makes runs resumable."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.operators.dismissals import Dismissals
from tonewatch.operators.matching import match_mentions
from tonewatch.operators.metadata import enrich_articles
from tonewatch.operators.numbering import require_unique_ids
from tonewatch.operators.skew import skew_join
from tonewatch.sources import schemas
from tonewatch.sources.tables import TableStore
from tonewatch.sources.versioned import Table

log = logging.getLogger(__name__)

BATCH_SIZE = 100


def find_matches(vendors: DataFrame, negative_news: DataFrame) -> DataFrame:
    """Return one row per vendor row and negative record that mentions it."""
    return match_mentions(
        negative_news.select(*schemas.get_column_names(schemas.NEGATIVE_NEWS)),
        vendors.select(*schemas.get_column_names(schemas.VENDOR_BATCH)),
    )


def screen(
    vendors: DataFrame, negative_news: DataFrame, titles: DataFrame
) -> DataFrame:
    """Match vendors against negative news and enrich the matches with title and language."""
    return enrich_articles(find_matches(vendors, negative_news), titles)


def pending_vendors(vendors: DataFrame, screened_log: DataFrame) -> DataFrame:
    """Return rows whose ``watch_id`` is not in the log. Null, duplicate and unknown log entries have no effect."""
    return vendors.join(
        screened_log.select("watch_id").distinct(), "watch_id", "left_anti"
    )


def next_batch(
    vendors: DataFrame, screened_log: DataFrame, size: int = BATCH_SIZE
) -> DataFrame:
    """Return the ``size`` pending rows with the lowest IDs."""
    return pending_vendors(vendors, screened_log).orderBy("watch_id").limit(size)


def summarize_progress(
    vendors: DataFrame, screened_log: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return one row with counts of screened and pending vendors, and of null, duplicate and unknown log entries."""
    log_counts = screened_log.groupBy("watch_id").agg(F.count("*").alias("entries"))
    ids = vendors.select("watch_id", F.lit(True).alias("listed")).join(
        log_counts, "watch_id", "full"
    )
    is_listed, is_logged, has_id = (
        F.col(column).isNotNull() for column in ("listed", "entries", "watch_id")
    )
    return ids.agg(
        F.count_if(is_listed).alias("n_vendors"),
        F.count_if(is_listed & is_logged).alias("n_screened"),
        F.count_if(is_listed & ~is_logged).alias("n_pending"),
        F.ceil(F.count_if(is_listed & ~is_logged) / batch_size).alias("n_batches"),
        F.coalesce(F.sum(F.when(~has_id, F.col("entries"))), F.lit(0)).alias(
            "n_log_null"
        ),
        F.coalesce(F.sum(F.when(has_id, F.col("entries") - 1)), F.lit(0)).alias(
            "n_log_repeats"
        ),
        F.count_if(has_id & ~is_listed).alias("n_log_unknown"),
    )


def news_counts(news: DataFrame, changed_vendors: DataFrame) -> DataFrame:
    """Count news rows per ``watch_id``, broken down by URL for ``changed_vendors``."""
    flagged = skew_join(
        news,
        changed_vendors.select("watch_id", F.lit(True).alias("changed")),
        "watch_id",
        "left",
    )
    return flagged.groupBy(
        "watch_id", F.when(F.col("changed"), F.col("document_identifier")).alias("url")
    ).count()


def diff_news_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two ``news_counts`` results, returning totals and the number of URLs added and removed per ``watch_id``."""
    combined = before.withColumnRenamed("count", "old").unionByName(
        after.withColumnRenamed("count", "new"), allowMissingColumns=True
    )
    url_counts = combined.groupBy("watch_id", "url").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new")
    )
    return url_counts.groupBy("watch_id").agg(
        F.sum("old").alias("n_before"),
        F.sum("new").alias("n_after"),
        F.count_if(F.col("old").isNull()).alias("n_gained"),
        F.count_if(F.col("new").isNull()).alias("n_lost"),
    )


@dataclass(frozen=True)
class ScreeningPass:
    """Vendor rows screened in a single pass over the news. ``label`` is written to the ``wave`` column."""

    label: int
    vendors: DataFrame

    def mark(self, df: DataFrame) -> DataFrame:
        return df.withColumn("wave", F.lit(self.label).cast("bigint"))


class Screening:
    """Manages a store's ``news`` and ``screened_log`` tables.

    The two tables cannot be written in one transaction, so the log is the source of truth: a vendor's news is
    written first and is valid only once the vendor is logged. News without a log entry comes from an interrupted
    run or a reopened vendor. It is deleted with tombstones in the commit that writes the next pass,
    so rescreening a vendor writes only that vendor's rows.
    """

    def __init__(self, store: TableStore):
        self.store = store
        self.news = store.table("news", f"{schemas.NEWS}, wave bigint")
        self.log = store.table("screened_log", f"{schemas.SCREENED_LOG}, wave bigint")

    def read_news(self) -> DataFrame:
        """Read the stored news, excluding dismissed hits."""
        return Dismissals(self.store).undismissed(self.news.read().drop("wave"))

    def holdings(self, vendors: DataFrame) -> DataFrame:
        """Add the log entry count and stored news statistics to each vendor row."""
        log_counts = (
            self.log.read().groupBy("watch_id").agg(F.count("*").alias("times_logged"))
        )
        grouped_news = self.news.read().groupBy("watch_id")
        news_stats = grouped_news.agg(
            F.count("*").alias("n_news"),
            F.count_if(F.col("title") != "").alias("n_titled"),
            F.min("tone").alias("min_tone"),
        )
        joined = vendors.join(log_counts, "watch_id", "left").join(
            news_stats, "watch_id", "left"
        )
        return joined.fillna(0, ["times_logged", "n_news", "n_titled"])

    def reset(self) -> None:
        """Truncate both tables, starting with the log."""
        self.log.truncate()
        self.news.truncate()

    def adopt_log(self, screened_log: DataFrame) -> None:
        """Seed the log from ``screened_log``, unless the store already has one."""
        if not self.log.exists():
            self.log_wave(ScreeningPass(0, screened_log))

    def reopen(self, vendors: DataFrame) -> None:
        """Mark the vendor rows as pending by deleting their log entries."""
        self.log.delete_matching(vendors.select("watch_id"))

    def keep_only(self, vendors: DataFrame) -> None:
        """Delete the log entries, then the news, for rows not in ``vendors``."""
        for table in filter(Table.exists, (self.log, self.news)):
            table.delete_matching(
                table.read()
                .select("watch_id")
                .distinct()
                .join(vendors, "watch_id", "left_anti")
            )

    def store_wave(
        self,
        screening_pass: ScreeningPass,
        negative_news: DataFrame,
        titles: DataFrame,
        discard_unlogged: bool = False,
    ) -> None:
        with self.news.edit() as txn:
            if discard_unlogged:
                txn.delete_matching(
                    pending_vendors(
                        self.news.read().select("watch_id").distinct(), self.log.read()
                    )
                )
            txn.add(
                screening_pass.mark(
                    screen(screening_pass.vendors, negative_news, titles)
                )
            )

    def log_wave(self, screening_pass: ScreeningPass) -> None:
        self.log.append(screening_pass.mark(screening_pass.vendors))

    def next_wave(
        self, vendors: DataFrame, batches: int | None = None
    ) -> ScreeningPass | None:
        """Count the pending rows and return a pass over all of them or the next ``batches`` by ``batch_no``; None if done."""
        pending = pending_vendors(vendors, self.log.read())
        n_pending, first_id = pending.agg(
            F.count("*"), F.min("batch_no" if batches else "watch_id")
        ).first()
        log.info("%d vendor rows pending", n_pending)
        if not n_pending:
            return None
        return ScreeningPass(
            first_id,
            (
                pending.filter(F.col("batch_no") < first_id + batches)
                if batches
                else pending
            ),
        )

    def refresh(
        self, vendors: DataFrame, negative_news: DataFrame, titles: DataFrame
    ) -> None:
        """Run a full refresh in a single pass. The tables are truncated only after the new results are written."""
        require_unique_ids(vendors, "watch_id")
        screening_pass = ScreeningPass(0, vendors)
        with self.news.edit() as txn:
            txn.clear()
            txn.add(screening_pass.mark(screen(vendors, negative_news, titles)))
            self.log.truncate()
        self.log_wave(screening_pass)

    def resume(
        self,
        vendors: DataFrame,
        negative_news: DataFrame,
        titles: DataFrame,
        batches: int | None = None,
    ) -> int:
        """Screen and log all pending rows, resuming any interrupted run. Returns the number of passes."""
        require_unique_ids(vendors, "watch_id")
        n_passes = 0
        while screening_pass := self.next_wave(vendors, batches):
            self.store_wave(
                screening_pass, negative_news, titles, discard_unlogged=n_passes == 0
            )
            self.log_wave(screening_pass)
            n_passes += 1
        return n_passes
