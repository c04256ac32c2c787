"""Article tables partitioned by load date and updated incrementally each day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.articles import load_month, published_at, tone_of, to_utc_date
from tonewatch.operators.articles import filter_loaded, negative_records
from tonewatch.operators.changes import compare_row_counts
from tonewatch.rules import Rules
from tonewatch.session import will_auto_broadcast
from tonewatch.sources import schemas
from tonewatch.sources.tables import TableStore
from tonewatch.sources.versioned import Edit, WriteLayout, Table


def _rebalance_by_day(records: DataFrame) -> DataFrame:
    with_load_day = records.withColumn("load_day", to_utc_date("partition_time"))
    # Rebalancing splits large partitions, but would coalesce a small input into one task that writes every file.
    if will_auto_broadcast(records):
        return with_load_day.repartition(
            records.sparkSession.sparkContext.defaultParallelism, "load_day"
        )
    return with_load_day.hint("rebalance", "load_day")


class LoadTimeTable:
    """A table of records partitioned by UTC load date."""

    def __init__(self, store: TableStore, name: str, schema: str):
        self.table = store.table(
            name, f"{schema}, load_day date", "load_day", WriteLayout(_rebalance_by_day)
        )

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the records loaded in ``[start, end)``, listing and scanning only those partitions."""
        return self.table.read_partitions(self.days(start, end)).drop("load_day")

    def days(self, start: date | None = None, end: date | None = None) -> list[date]:
        days = map(date.fromisoformat, self.table.partitions())
        return [
            day
            for day in days
            if (start or date.min) <= day and (end is None or day < end)
        ]

    def replace_days(
        self, records: DataFrame, start: date | None = None, end: date | None = None
    ) -> None:
        """Overwrite the partitions in ``[start, end)`` (default: all) with the ``records`` loaded in that range."""
        with self.table.edit() as edit:
            edit.drop_partitions(self.days(start, end))
            edit.add(filter_loaded(records, start, end))


class AsOfDayCheckpoint:
    """A table's last processed as-of date, committed atomically with its rows."""

    def __init__(self, table: Table):
        self.table = table

    def get(self) -> date | None:
        day = self.table.properties().get("as_of")
        return day and date.fromisoformat(day)

    def set(self, edit: Edit, day: date) -> None:
        edit.properties["as_of"] = day.isoformat()

    def due_since(self, day: date) -> date | None:
        """Return the checkpoint date if it is before ``day``, or None if it equals ``day``."""
        checkpoint = self.get()
        if checkpoint is None or checkpoint > day:
            raise ValueError(
                f"{self.table.path} cannot advance from {checkpoint} to {day}"
            )
        return checkpoint if checkpoint < day else None


def store_negative_news(records: DataFrame, store: TableStore) -> DataFrame:
    """Atomically overwrite the negative news table, clustered by entities, and return it."""
    projected = records.select(*schemas.get_column_names(schemas.NEGATIVE_NEWS))
    return store.save_clustered(
        "negative_news", projected, by=("persons", "organizations")
    )


class LandedFeed:
    """Landing tables for the raw feed: valid records in ``articles``, invalid ones in ``quarantine`` with a reason."""

    def __init__(self, store: TableStore):
        self.articles = LoadTimeTable(store, "articles", schemas.NEWS_ARTICLES)
        self.quarantine = LoadTimeTable(
            store, "quarantined_articles", f"{schemas.NEWS_ARTICLES}, reason string"
        )

    def load(
        self, feed: DataFrame, start: date | None = None, end: date | None = None
    ) -> None:
        """Add or overwrite the partitions in ``[start, end)`` (default: all) in both tables."""
        for table, records in self._routed(feed):
            table.replace_days(records, start, end)

    def load_day(self, feed: DataFrame, day: date) -> None:
        self.load(feed, day, day + timedelta(days=1))

    def daily_counts(self, start: date | None = None) -> DataFrame:
        """Count valid and quarantined records per load date, plus late arrivals and distinct URLs among valid ones."""
        load_day = to_utc_date("partition_time").alias("load_day")
        is_late = (to_utc_date(published_at()) < to_utc_date("partition_time")).alias(
            "is_late"
        )
        valid = self.articles.read(start).select(
            load_day, is_late, "document_identifier"
        )
        quarantined = self.quarantine.read(start).select(
            load_day, F.lit(True).alias("is_quarantined")
        )
        return (
            valid.unionByName(quarantined, allowMissingColumns=True)
            .groupBy("load_day")
            .agg(
                F.count_if(F.col("is_quarantined").isNull()).alias("n_stored"),
                F.count_if("is_quarantined").alias("n_quarantined"),
                F.count_if("is_late").alias("n_late"),
                F.count_distinct("document_identifier").alias("n_urls"),
            )
        )

    def _routed(self, feed: DataFrame) -> list[tuple[LoadTimeTable, DataFrame]]:
        reason = F.when(tone_of().isNull(), "unreadable_tone").when(
            published_at().isNull(), "invalid_date"
        )
        validated = feed.withColumn("reason", reason)
        is_valid = F.col("reason").isNull()
        return [
            (self.articles, validated.filter(is_valid)),
            (self.quarantine, validated.filter(~is_valid)),
        ]


class NegativeWindow:
    """A rolling window of negative records from recent years, stored with load times so that it can be advanced."""

    def __init__(self, store: TableStore):
        self.records = LoadTimeTable(
            store,
            "negative_window",
            f"partition_time timestamp, {schemas.NEGATIVE_NEWS}",
        )
        self.reached = AsOfDayCheckpoint(self.records.table)

    def build(self, feed: DataFrame, rules: Rules) -> None:
        """Initialize the window from records loaded before the as-of date. Do nothing if it already exists."""
        if self.reached.get() is None:
            with self.records.table.edit() as edit:
                edit.add(
                    negative_records(filter_loaded(feed, None, rules.as_of), rules)
                )
                self.reached.set(edit, rules.as_of)

    def advance(self, feed: DataFrame, rules: Rules) -> None:
        """Advance the window from its checkpoint to the as-of date in a single commit. Rerunning is a no-op.

        Partitions on or after the as-of date may be incomplete and are reloaded by the next advance.
        """
        if since := self.reached.due_since(rules.as_of):
            with self.records.table.edit() as edit:
                edit.drop_partitions(
                    self.records.days(end=rules.cutoff.date())
                    + self.records.days(start=since)
                )
                edit.add(negative_records(filter_loaded(feed, since), rules))
                self.reached.set(edit, rules.as_of)

    def reload(self, feed: DataFrame, rules: Rules, start: date, end: date) -> None:
        """Backfill the partitions in ``[start, end)`` from the feed, excluding those before the cutoff."""
        self.records.replace_days(negative_records(feed, rules), start, end)

    def advance_counting(self, feed: DataFrame, rules: Rules) -> DataFrame:
        """Run ``advance`` and return ``n_before``, ``n_expired``, ``n_added`` and ``n_after`` per ``load_month``.

        Additions are counted from the source feed, so lost rows show up as a mismatch. A reloaded partition
        contributes only its net new rows.
        """
        before = self.records.read()
        cutoff = rules.cutoff.date()
        changes = dict.fromkeys(
            ("n_expired", "n_reloaded", "n_arrived"), before.limit(0)
        )
        if since := self.reached.due_since(rules.as_of):
            changes = {
                "n_expired": self.records.read(end=cutoff),
                "n_reloaded": self.records.read(start=max(since, cutoff)),
                "n_arrived": negative_records(filter_loaded(feed, since), rules),
            }
        self.advance(feed, rules)
        counts = compare_row_counts(
            load_month(), n_before=before, n_after=self.records.read(), **changes
        )
        n_added = (F.col("n_arrived") - F.col("n_reloaded")).alias("n_added")
        return counts.select("load_month", "n_before", "n_expired", n_added, "n_after")
