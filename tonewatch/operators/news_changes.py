"""Track changes to the reported news, which is the stored news excluding dismissed hits."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.operators.dismissals import HIT_KEY, Dismissals
from tonewatch.operators.skew import skew_join
from tonewatch.sources.scratch import materialize
from tonewatch.sources.tables import TableStore
from tonewatch.sources.versioned import Table


class VersionState(NamedTuple):
    """The news and verdict table versions that identify a snapshot of the reported news. The default one is empty."""

    news: int = 0
    verdicts: int = 0


class ReportedNews:
    """A view of a news table without dismissed hits, readable at any ``VersionState`` whose versions are retained."""

    def __init__(self, store: TableStore, news: Table):
        self.news = news
        self.dismissals = Dismissals(store)

    def state(self) -> VersionState:
        return VersionState(self.news.version(), self.dismissals.verdicts.version())

    def can_read(self, state: VersionState) -> bool:
        tables = self.news, self.dismissals.verdicts.versions
        return all(
            version in (0, *table.history.versions())
            for table, version in zip(tables, state)
        )

    def read(self, state: VersionState) -> DataFrame:
        return self.dismissals.undismissed(self.news.read(state.news), state.verdicts)

    def changes(
        self, since: VersionState, until: VersionState
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed and the rows added between two states. A row may appear in both.

        News changes are applied first, under the old verdicts, followed by verdict changes. If no dismissal was added
        or reversed, only the change feed of the news table is read.
        """
        stored_changes = self.news.changes(since.news, until.news)
        removed, added = (
            self.dismissals.undismissed(rows, since.verdicts) for rows in stored_changes
        )
        if (
            since.verdicts == until.verdicts
            or (toggled_hits := self._turned_hits(since, until)).isEmpty()
        ):
            return removed, added
        rows = materialize(skew_join(self.news.read(until.news), toggled_hits, HIT_KEY))
        restored, dismissed = (
            rows.filter(F.col("is_back") == is_restored).drop("is_back")
            for is_restored in (True, False)
        )
        return removed.unionByName(dismissed), added.unionByName(restored)

    def moved_hits(self, since: VersionState, until: VersionState) -> DataFrame:
        """Return the hits whose contribution to their vendor's risk score changed, with the ``score_change``.

        The ``cause`` is 'found' or 'gone' if the hit was added to or removed from the stored news, 'dismissed' or
        'restored' if its verdict changed, and otherwise 'worse' or 'milder'. Tone is null where the hit did not count.
        """
        changed_keys = materialize(
            DataFrame.union(*self.changes(since, until))
            .select(HIT_KEY)
            .dropna()
            .distinct()
        )

        def read_hit_snapshot(state: VersionState, suffix: str) -> DataFrame:
            rows = skew_join(
                self.news.read(state.news), changed_keys, HIT_KEY, "left_semi"
            )
            dismissed = self.dismissals.dismissed(state.verdicts).withColumn(
                "is_dismissed", F.lit(True)
            )
            hits = (
                rows.groupBy(HIT_KEY)
                .agg(F.min("tone").alias("tone"))
                .join(dismissed, HIT_KEY, "left")
            )
            effective_tone = F.when(F.isnull("is_dismissed"), F.col("tone"))
            return hits.select(
                *HIT_KEY,
                F.lit(True).alias(f"stored_{suffix}"),
                effective_tone.alias(f"tone_{suffix}"),
            )

        before = F.col("tone_before")
        after = F.col("tone_after")
        cause = (
            F.when(F.isnull("stored_before"), "found")
            .when(F.isnull("stored_after"), "gone")
            .when(after.isNull(), "dismissed")
            .when(before.isNull(), "restored")
            .when(after < before, "worse")
            .otherwise("milder")
        )
        joined = read_hit_snapshot(since, "before").join(
            read_hit_snapshot(until, "after"), HIT_KEY, "full"
        )
        score_change = (F.zeroifnull(before) - F.zeroifnull(after)).alias(
            "score_change"
        )
        return joined.filter(~before.eqNullSafe(after)).select(
            *HIT_KEY, cause.alias("cause"), before, after, score_change
        )

    def _turned_hits(self, since: VersionState, until: VersionState) -> DataFrame:
        """Return the hits dismissed in exactly one of the two states. ``is_back`` marks those that were restored."""
        dismissed_before, dismissed_after = (
            self.dismissals.dismissed(state.verdicts) for state in (since, until)
        )
        combined = dismissed_before.withColumn("is_back", F.lit(True)).union(
            dismissed_after.withColumn("is_back", F.lit(False))
        )
        hits = combined.groupBy(HIT_KEY).agg(
            F.bool_or("is_back").alias("is_back"), F.count("*").alias("n_states")
        )
        return materialize(hits.filter(F.col("n_states") == 1).drop("n_states"))
