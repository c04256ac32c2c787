"""Trends in vendors' negative coverage over time. Hits without a valid timestamp are excluded.

Hits are always aggregated per calendar period before any window function runs, so a vendor's window partition
holds one row per period regardless of how many articles mention it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.articles import SECONDS_PER_DAY, to_utc_date
from tonewatch.operators.numbering import assign_ids
from tonewatch.operators.risk import SCORE_DECIMALS, risk_score
from tonewatch.operators.skew import skew_join
from tonewatch.rules import Rules


def _aggregate_by_period(hits: DataFrame, period: Column) -> DataFrame:
    return (
        hits.filter(F.col("published_at").isNotNull())
        .groupBy("vendor_id", period)
        .agg(
            F.min("published_at").alias("started_at"),
            F.max("published_at").alias("ended_at"),
            F.count("*").alias("n_articles"),
            F.min("tone").alias("min_tone"),
            risk_score().alias("risk_score"),
        )
    )


def _sum_over_range(column: str, order_by: Column, start: int, end: int) -> Column:
    """Sum ``column`` per vendor over the range frame ``start`` to ``end`` on ``order_by``; 0 if the frame is empty."""
    window = Window.partitionBy("vendor_id").orderBy(order_by).rangeBetween(start, end)
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def monthly_trend(hits: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Aggregate hits by vendor and month, adding the previous month's article count and a trailing risk score."""
    months = _aggregate_by_period(
        hits, F.trunc(to_utc_date("published_at"), "month").alias("month_start")
    )
    numbered = months.withColumn(
        "month_no", F.year("month_start") * 12 + F.month("month_start")
    )
    return numbered.select(
        "vendor_id",
        "month_start",
        "n_articles",
        "risk_score",
        _sum_over_range("n_articles", F.col("month_no"), -1, -1).alias(
            "previous_articles"
        ),
        _sum_over_range("risk_score", F.col("month_no"), 1 - trailing_months, 0).alias(
            "trailing_score"
        ),
    )


def weekly_spikes(
    hits: DataFrame, lookback_weeks: int = 12, factor: int = 3, min_articles: int = 3
) -> DataFrame:
    """Return each vendor's weeks with at least ``min_articles`` hits and over ``factor`` times the lookback mean."""
    weeks = _aggregate_by_period(
        hits, F.trunc(to_utc_date("published_at"), "week").alias("week_start")
    )
    n_articles = F.col("n_articles")
    return (
        weeks.withColumn(
            "n_before",
            _sum_over_range(
                "n_articles", F.unix_date("week_start"), -7 * lookback_weeks, -1
            ),
        )
        .filter(
            (n_articles >= min_articles)
            & (n_articles * lookback_weeks > F.col("n_before") * factor)
        )
        .select("vendor_id", "week_start", "n_articles", "n_before", "min_tone")
    )


def sessionize_hits(hits: DataFrame, gap_days: int = 7) -> DataFrame:
    """Group each vendor's hits into episodes separated by more than ``gap_days`` of inactivity.

    A gap that long cannot fall within one period of ``gap_days``, so only the gaps between periods are checked.
    """
    max_gap_seconds = gap_days * SECONDS_PER_DAY
    periods = _aggregate_by_period(
        hits, F.floor(F.unix_seconds("published_at") / max_gap_seconds).alias("period")
    )
    window = Window.partitionBy("vendor_id").orderBy("period")
    gap_seconds = F.unix_seconds("started_at") - F.unix_seconds(
        F.lag("ended_at").over(window)
    )
    return (
        periods.withColumn(
            "opens", F.when(gap_seconds <= max_gap_seconds, 0).otherwise(1)
        )
        .withColumn("episode_no", F.sum("opens").over(window))
        .groupBy("vendor_id", "episode_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_articles").alias("n_articles"),
            F.min("min_tone").alias("min_tone"),
            F.sum("risk_score").alias("risk_score"),
        )
    )


def risk_movement(hits: DataFrame, rules: Rules) -> DataFrame:
    """Compare scores and ranks for the last twelve months and the prior twelve, for vendors with a hit in either."""
    published_at = F.col("published_at")
    tone = F.col("tone")
    is_current = published_at >= F.lit(rules.years_back(1))
    scores = (
        hits.filter(
            (published_at >= F.lit(rules.years_back(2)))
            & (published_at < F.lit(rules.years_back(0)))
        )
        .groupBy("vendor_id")
        .agg(
            risk_score(F.when(is_current, tone)).alias("now"),
            risk_score(F.when(~is_current, tone)).alias("before"),
        )
    )
    movement = (
        F.when(F.col("before").isNull(), "new")
        .when(F.col("now").isNull(), "cleared")
        .otherwise("continuing")
    )
    period_scores = scores.withColumn("movement", movement).fillna(0.0)
    ranked = _rank_in_period(
        period_scores.unpivot(
            ["vendor_id", "movement"], ["now", "before"], "period", "score"
        )
    )
    metrics = {
        f"{metric}_{period}": F.max(F.when(F.col("period") == period, F.col(metric)))
        for metric in ("score", "rank")
        for period in ("now", "before")
    }
    pivoted = ranked.groupBy("vendor_id", "movement").agg(
        *(value.alias(name) for name, value in metrics.items())
    )
    return pivoted.select("vendor_id", *metrics, "movement")


def _rank_in_period(scores: DataFrame) -> DataFrame:
    """Add ``rank`` by descending score per period. Ties may dominate a period, so they are range-partitioned too."""
    rounded = scores.withColumn("level", F.round("score", SCORE_DECIMALS))
    numbered = assign_ids(rounded, ["period", F.desc("level"), "vendor_id"], "position")
    level_starts = numbered.groupBy("period", "level").agg(
        F.min("position").alias("level_start")
    )
    period_starts = numbered.groupBy("period").agg(
        F.min("position").alias("period_start")
    )
    with_offsets = skew_join(
        skew_join(numbered, level_starts, ["period", "level"]), period_starts, "period"
    )
    return with_offsets.withColumn(
        "rank", F.col("level_start") - F.col("period_start") + 1
    )
