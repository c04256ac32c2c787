"""Reversible filtering of false positives from the stored news: articles about another entity with a vendor's name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.operators.risk import risk_score
from tonewatch.operators.skew import skew_join
from tonewatch.sources.tables import TableStore

HIT_KEY = ["vendor_id", "document_identifier"]
VERDICTS_SCHEMA = (
    "vendor_id string, document_identifier string, review_id bigint, is_vendor boolean"
)


def _latest_review_aggs() -> list[Column]:
    return [
        F.max("review_id").alias("review_id"),
        F.max_by("is_vendor", "review_id").alias("is_vendor"),
    ]


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest review with a non-null ``is_vendor`` for each vendor and URL."""
    return (
        reviews.dropna(subset=[*HIT_KEY, "is_vendor"])
        .groupBy(*HIT_KEY)
        .agg(*_latest_review_aggs())
    )


class Dismissals:
    """Review verdicts keyed by vendor and URL, applied to the stored news at read time.

    The verdict is the non-null ``is_vendor`` with the highest ``review_id``, so upserts are idempotent and
    order-independent. Dismissal is a soft delete: it never rewrites the news and also applies to hits found later.
    Reversing a dismissal restores only the rows found by the latest screening.
    """

    def __init__(self, store: TableStore):
        self.verdicts = store.keyed_table(
            "mention_verdicts", VERDICTS_SCHEMA, HIT_KEY, combine=_latest_review_aggs()
        )

    def record(self, reviews: DataFrame) -> None:
        """Upsert a batch of reviews into the verdicts table."""
        self.verdicts.upsert(get_latest_verdicts(reviews))

    def dismissed(self, version: int | None = None) -> DataFrame:
        """Return the dismissed (vendor, URL) pairs as of ``version`` of the verdicts table (default: latest)."""
        return self.verdicts.read(version).filter(~F.col("is_vendor")).select(HIT_KEY)

    def undismissed(self, news: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows of ``news`` that have not been dismissed."""
        if self.verdicts.is_empty():
            return news
        return skew_join(news, self.dismissed(version), HIT_KEY, "left_anti")

    def summary(self, news: DataFrame) -> DataFrame:
        """Return verdict counts, row counts and the risk score excluding dismissals for each vendor with hits."""
        grouped_hits = news.dropna(subset="vendor_id").groupBy(*HIT_KEY)
        hit_stats = grouped_hits.agg(
            F.count("*").alias("n_rows"), F.min("tone").alias("tone")
        )
        is_dismissed = F.col("is_vendor").eqNullSafe(False)
        n_rows = F.col("n_rows")
        return (
            hit_stats.join(self.verdicts.read(), HIT_KEY, "left")
            .groupBy("vendor_id")
            .agg(
                F.count_if("is_vendor").alias("n_confirmed"),
                F.count_if(is_dismissed).alias("n_dismissed"),
                F.count_if(F.isnull("is_vendor")).alias("n_open"),
                F.sum(F.when(is_dismissed, 0).otherwise(n_rows)).alias("n_kept"),
                F.sum(F.when(is_dismissed, n_rows).otherwise(0)).alias("n_set_aside"),
                F.coalesce(
                    risk_score(F.when(~is_dismissed, F.col("tone"))), F.lit(0.0)
                ).alias("risk_score"),
            )
        )
