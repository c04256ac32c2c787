"""Incremental exports that keep a dashboard's copy of the report in sync."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.operators.dashboard import REPORT_SCHEMA, flatten_report
from tonewatch.operators.news_changes import ReportedNews, VersionState
from tonewatch.sources.csv_files import read_csv
from tonewatch.sources.folders import list_entry_names, create_empty_df
from tonewatch.sources.schemas import get_column_names
from tonewatch.sources.tables import TableStore
from tonewatch.sources.versioned import Table

DELIVERY_SCHEMA = f"{REPORT_SCHEMA}, n_change bigint"


class Delivery(NamedTuple):
    """An export that updates a copy of the report to ``state``. ``number`` is its 1-based sequence number."""

    number: int = 0
    state: VersionState = VersionState()

    @classmethod
    def from_name(cls, name: str) -> "Delivery":
        number, *versions = map(int, name.split("-"))
        return cls(number, VersionState(*versions))

    @property
    def name(self) -> str:
        return f"{self.number:06d}-{self.state.news}-{self.state.verdicts}"


class ReportDeliveries:
    """The report's changelog, stored as numbered CSV directories in ``<news table>_changes``.

    Each row has the report columns plus ``n_change``, the number of copies to add (or remove, if negative). The first
    delivery is a full snapshot. Each directory is published by a single rename and named after its target state, so an
    interrupted run neither loses nor duplicates rows. Loaded deliveries may be deleted, except for the latest.
    """

    def __init__(self, store: TableStore, news: Table):
        self.store = store
        self.reported = ReportedNews(store, news)
        self.folder = f"{news.path.rpartition('/')[2]}_changes"

    def made(self) -> list[Delivery]:
        return sorted(
            map(
                Delivery.from_name,
                list_entry_names(self.store.spark, self.store.path(self.folder)),
            )
        )

    def deliver(self) -> DataFrame:
        """Export the changes since the last delivery and return them as read back from CSV.

        Nothing is written if the news and verdicts table versions are both unchanged.
        """
        last = max(self.made(), default=Delivery())
        current_state = self.reported.state()
        if current_state == last.state:
            return create_empty_df(self.store.spark, DELIVERY_SCHEMA)
        if self.reported.can_read(last.state):
            removed, added = self.reported.changes(last.state, current_state)
            changes = _to_change_rows(added, 1).union(_to_change_rows(removed, -1))
        else:
            retractions = self.total().withColumn("n_change", -F.col("n_change"))
            changes = _to_change_rows(self.reported.read(current_state), 1).union(
                retractions
            )
        return self._read(
            self.store.export(
                f"{self.folder}/{Delivery(last.number + 1, current_state).name}",
                _sum_net_changes(changes),
            )
        )

    def total(self) -> DataFrame:
        """Sum all deliveries into the distinct report rows and their counts.

        Used as a fallback for the change feed when the last delivered versions have been vacuumed.
        """
        deliveries = self.made()
        path = self.store.path(self.folder)
        if not deliveries or deliveries[-1].number != len(deliveries):
            raise FileNotFoundError(
                f"{path} lacks earlier deliveries; without that folder they start afresh"
            )
        return _sum_net_changes(self._read(f"{path}/[0-9]*"))

    def _read(self, path: str) -> DataFrame:
        return read_csv(self.store.spark, path, DELIVERY_SCHEMA).fillna(
            "", ["title", "lang"]
        )


def _to_change_rows(news: DataFrame, n_change: int) -> DataFrame:
    """Build change rows normalized to match a CSV round trip, which does not distinguish empty strings from nulls."""
    report = flatten_report(news).replace("", None).fillna("", ["title", "lang"])
    return report.withColumn("n_change", F.lit(n_change).cast("bigint"))


def _sum_net_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(get_column_names(REPORT_SCHEMA))
        .agg(F.sum("n_change").alias("n_change"))
        .filter(F.col("n_change") != 0)
    )
