"""Maintain a risk table incrementally by rescoring only the vendors whose news or verdicts have changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.operators.aliases import vendor_codes
from tonewatch.operators.dismissals import Dismissals
from tonewatch.operators.news_changes import VersionState
from tonewatch.operators.risk import SCORE_DECIMALS, extract_news_hits, vendor_risk
from tonewatch.operators.skew import skew_join
from tonewatch.sources.scratch import materialize
from tonewatch.sources.tables import TableStore
from tonewatch.sources.versioned import Table

RISK_SCHEMA = "vendor_id string, n_articles bigint, avg_tone double, min_tone double, last_seen timestamp, risk_score double"


class RiskLedger:
    """A versioned table of ``vendor_risk`` scores, excluding dismissed hits, stored alongside its source news table.

    Each version records its source news and verdicts versions in the same commit. An interrupted refresh is
    therefore safe to rerun, and earlier versions provide the score history.
    """

    def __init__(self, store: TableStore, news: Table):
        self.news = news
        self.dismissals = Dismissals(store)
        self.scores = Table(store.spark, f"{news.path}_risk", RISK_SCHEMA)

    def refresh(self, vendors: DataFrame) -> None:
        """Score vendor IDs that are new or appear in a change feed, and delete those no longer in ``vendors``.

        Falls back to a full refresh on the first run, or if the last scored news version has been vacuumed.
        """
        with self.scores.edit() as txn:
            last_versions = txn.base.properties
            txn.properties = {
                "news": self.news.version(),
                "verdicts": self.dismissals.verdicts.version(),
            }
            vendor_ids, news = vendor_codes(vendors), self.news.read(
                txn.properties["news"]
            )
            if last_versions.get("news") in self.news.history.versions():
                stale_ids = materialize(self._stale_codes(vendor_ids, last_versions))
                if stale_ids.isEmpty():
                    return
                txn.delete_matching(stale_ids)
                vendor_ids, news = (
                    skew_join(df, stale_ids, "vendor_id", "left_semi")
                    for df in (vendor_ids, news)
                )
            else:
                txn.clear()
            txn.add(
                vendor_risk(
                    extract_news_hits(self.dismissals.undismissed(news)), vendor_ids
                )
            )

    def computed_from(self, version: int) -> VersionState:
        """Return the source table versions that the given scores version was computed from."""
        return VersionState(**self.scores.history.at(version).properties)

    def previous_refresh(self) -> int:
        """Return the latest version computed from a different source state than the current one, or 0 if there is none."""
        versions = self.scores.history.versions()
        current = self.computed_from(self.scores.version())
        return next(
            (
                version
                for version in reversed(versions)
                if self.computed_from(version) != current
            ),
            0,
        )

    def _stale_codes(
        self, vendor_ids: DataFrame, last_versions: dict[str, int]
    ) -> DataFrame:
        scored_ids = self.scores.read().select("vendor_id")
        added_or_removed = (
            vendor_ids.union(scored_ids)
            .groupBy("vendor_id")
            .count()
            .filter(F.col("count") == 1)
            .drop("count")
        )
        news_changes = self.news.touched_rows(since=last_versions["news"]).select(
            "vendor_id"
        )
        verdict_changes = self.dismissals.verdicts.changed_keys(
            since=last_versions["verdicts"]
        ).select("vendor_id")
        return vendor_codes(added_or_removed.union(news_changes).union(verdict_changes))


def score_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return vendors whose score or article count differs between two risk tables, with nulls for a missing side."""

    def select_metrics(df: DataFrame, suffix: str) -> DataFrame:
        return df.select("vendor_id", "n_articles", "risk_score").toDF(
            "vendor_id", f"n_{suffix}", f"score_{suffix}"
        )

    joined = select_metrics(before, "before").join(
        select_metrics(after, "after"), "vendor_id", "full"
    )
    score_changed = (
        F.abs(F.col("score_after") - F.col("score_before")) > 10**-SCORE_DECIMALS
    )
    return joined.filter(~F.equal_null("n_before", "n_after") | score_changed)
