"""A rolling multi-year news table, stored with load times so it can be synced daily with the negative news window."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.articles import load_month
from tonewatch.operators.articles import loaded_between
from tonewatch.operators.changes import compare_row_counts
from tonewatch.operators.feed import AsOfDayCheckpoint, NegativeWindow
from tonewatch.operators.matching import match_mentions
from tonewatch.operators.metadata import dated_titles, enrich_articles
from tonewatch.operators.screening import pending_vendors
from tonewatch.operators.skew import skew_join
from tonewatch.rules import Rules
from tonewatch.sources import schemas
from tonewatch.sources.keyed import KeyedTable
from tonewatch.sources.scratch import materialize
from tonewatch.sources.tables import TableStore
from tonewatch.sources.versioned import WriteLayout

ROLLING_NEWS_SCHEMA = (
    f"partition_time timestamp, {schemas.NEWS}, title_seen_on date, load_month date"
)


def _rebalance_by_month(news: DataFrame) -> DataFrame:
    return news.withColumn("load_month", load_month()).hint("rebalance", "load_month")


class RollingNews:
    """A table with one row per vendor row and matching negative record, partitioned by load month.

    The table records its checkpoint date and the metadata version its titles came from, and each row records when
    its title was seen. ``advance`` therefore looks up and writes only rows that are new, whose URL has been seen
    again, or whose title has expired.

    A log stores the fully screened vendor rows as they were at screening time. News without a log entry comes from
    a changed vendor row or an interrupted run, and is deleted.
    """

    def __init__(self, store: TableStore):
        self.table = store.table(
            "rolling_news",
            ROLLING_NEWS_SCHEMA,
            "load_month",
            WriteLayout(_rebalance_by_month),
        )
        self.log = store.table("rolling_news_vendors", schemas.VENDOR_BATCH)
        self.reached = AsOfDayCheckpoint(self.table)

    def read(self) -> DataFrame:
        return self.table.read().drop("title_seen_on", "load_month")

    def build(
        self,
        vendors: DataFrame,
        window: NegativeWindow,
        metadata: KeyedTable,
        rules: Rules,
    ) -> None:
        """Screen the full window and set the checkpoint to the earlier of the as-of date and the window's checkpoint."""
        with self.table.edit() as txn:
            txn.properties |= {
                "metadata_version": metadata.version(),
                "log_version": None,
            }
            txn.clear()
            titles = dated_titles(metadata.read(), rules)
            txn.add(
                enrich_articles(match_mentions(window.records.read(), vendors), titles)
            )
            self.reached.set(txn, min(window.reached.get(), rules.as_of))
        self.log.replace(vendors)

    def advance(
        self,
        vendors: DataFrame,
        window: NegativeWindow,
        metadata: KeyedTable,
        rules: Rules,
    ) -> DataFrame:
        """Incrementally update the news for ``vendors`` to the as-of date, which the window must already cover.

        Only new or changed vendor rows are backfilled from the full window; they start with no news.
        Returns ``n_before``, ``n_expired``, ``n_added``, ``n_retitled`` and ``n_after`` per ``watch_id``, each
        counted independently. A reloaded day contributes only its net new rows.
        """
        self._keep_only(vendors.select(*self.log.schema.names))
        before = self.table.read()
        changes = dict.fromkeys(
            ("n_expired", "n_reloaded", "n_arrived", "n_retitled", "n_backfilled"),
            before.limit(0),
        )
        if since := self.reached.due_since(rules.as_of):
            changes |= self._roll(
                window, metadata, rules, max(since, rules.cutoff.date())
            )

        pending = materialize(pending_vendors(vendors, self.log.read()))
        if not pending.isEmpty():
            changes["n_backfilled"] = matches = materialize(
                match_mentions(window.records.read(), pending)
            )
            with self.table.edit() as txn:
                txn.add(
                    enrich_articles(matches, _look_up_titles(matches, metadata, rules))
                )
                txn.properties["log_version"] = None
            self.log.append(pending)

        counts = compare_row_counts(
            "watch_id", n_before=before, n_after=self.table.read(), **changes
        )
        n_added = (
            F.col("n_arrived") - F.col("n_reloaded") + F.col("n_backfilled")
        ).alias("n_added")
        return counts.select(
            "watch_id", "n_before", "n_expired", n_added, "n_retitled", "n_after"
        )

    def rescreen_days(
        self,
        window: NegativeWindow,
        metadata: KeyedTable,
        rules: Rules,
        start: date,
        end: date,
    ) -> DataFrame:
        """Rescreen the logged vendor rows from ``start`` (inclusive) to ``end`` (exclusive) in a single commit.

        Reads only those days of the window and the corresponding monthly news partitions. Returns ``n_before`` and
        ``n_after`` for each ``watch_id`` with news in the date range.
        """

        def read_date_range() -> DataFrame:
            months = map(date.fromisoformat, self.table.partitions())
            partition_rows = self.table.read_partitions(
                month for month in months if start.replace(day=1) <= month < end
            )
            return partition_rows.filter(loaded_between(start, end))

        before = read_date_range()
        matches = materialize(
            match_mentions(window.records.read(start, end), self.log.read())
        )
        with self.table.edit() as txn:
            txn.delete_matching(before.select("partition_time"))
            txn.add(enrich_articles(matches, _look_up_titles(matches, metadata, rules)))
        return compare_row_counts(
            "watch_id", n_before=before, n_after=read_date_range()
        )

    def _keep_only(self, vendors: DataFrame) -> None:
        """Delete stale log entries and orphaned news. The news is scanned only if its recorded log version is outdated."""
        self.log.delete_matching(self.log.read().subtract(vendors).select("watch_id"))
        if self.table.properties()["log_version"] != self.log.version():
            with self.table.edit() as txn:
                txn.delete_matching(
                    pending_vendors(
                        self.table.read().select("watch_id").distinct(), self.log.read()
                    )
                )
                txn.properties["log_version"] = self.log.version()

    def _roll(
        self, window: NegativeWindow, metadata: KeyedTable, rules: Rules, since: date
    ) -> dict[str, DataFrame]:
        """Expire old rows, screen the days from ``since`` onward, and refresh titles in a single commit.

        Returns the affected rows, keyed by metric name.
        """
        cutoff = rules.cutoff.date()
        months = list(map(date.fromisoformat, self.table.partitions()))
        old_rows = self.table.read_partitions(
            month for month in months if month < cutoff
        )
        recent_rows = self.table.read_partitions(
            month for month in months if month >= since.replace(day=1)
        )
        expired = old_rows.filter(loaded_between(None, cutoff))
        reloaded = recent_rows.filter(loaded_between(since, None))

        with self.table.edit() as txn:
            txn.properties["metadata_version"] = metadata.version()
            stale_rows = materialize(
                self._with_doubtful_titles(metadata, rules).filter(
                    loaded_between(cutoff, since)
                )
            )
            new_matches = materialize(
                match_mentions(window.records.read(start=since), self.log.read())
            )
            to_enrich = stale_rows.select(
                *new_matches.columns, F.struct("title", "lang").alias("as_stored")
            )
            to_enrich = to_enrich.unionByName(new_matches, allowMissingColumns=True)
            enriched = materialize(
                enrich_articles(to_enrich, _look_up_titles(to_enrich, metadata, rules))
            )

            txn.drop_partitions(
                month for month in months if month < cutoff.replace(day=1)
            )
            expired_in_cutoff_month = expired.filter(
                F.col("load_month") == cutoff.replace(day=1)
            )
            txn.delete_matching(
                expired_in_cutoff_month.union(reloaded).select("partition_time")
            )
            txn.delete_matching(stale_rows.select("document_identifier"))
            txn.add(enriched)
            self.reached.set(txn, rules.as_of)
        retitled = enriched.filter(F.struct("title", "lang") != F.col("as_stored"))
        return {
            "n_expired": expired,
            "n_reloaded": reloaded,
            "n_arrived": new_matches,
            "n_retitled": retitled,
        }

    def _with_doubtful_titles(self, metadata: KeyedTable, rules: Rules) -> DataFrame:
        """Return rows whose title has expired or whose URL appears in the metadata change feed.

        Scans only those two columns to find the affected partitions, then reads full rows from just those partitions.
        """
        is_expired = F.col("title_seen_on") < rules.cutoff.date()
        changed_urls = metadata.changed_keys(
            since=self.table.properties()["metadata_version"]
        ).toDF("document_identifier")

        def filter_stale_titles(news: DataFrame) -> DataFrame:
            unexpired = news.filter(~is_expired.eqNullSafe(True))
            return news.filter(is_expired).union(
                skew_join(unexpired, changed_urls, "document_identifier", "left_semi")
            )

        months = (
            filter_stale_titles(self.table.read())
            .select("load_month")
            .distinct()
            .collect()
        )
        return filter_stale_titles(
            self.table.read_partitions(month for (month,) in months)
        )


def _look_up_titles(df: DataFrame, metadata: KeyedTable, rules: Rules) -> DataFrame:
    return materialize(
        dated_titles(
            metadata.look_up(df.select(F.col("document_identifier").alias("url"))),
            rules,
        )
    )
