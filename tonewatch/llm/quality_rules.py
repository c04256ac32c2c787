"""Quality rules: two fixed thresholds, followed by outlier detection within each language and source."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.frames import skew_aware_left_join
from tonewatch.llm.robust_covariance import RobustCovariance, chi_squared_quantile
from tonewatch.llm.words import utf8
from tonewatch.sources.scratch import materialize

REPEAT_WINDOW = 3

_SYMBOLS, _CAPITALS, _SPACES = (
    list(b"#*$%&|<>"),
    list(ascii_uppercase.encode()),
    list(b" \t\n\v\f\r"),
)
_CONTINUATION_BYTES = slice(0x80, 0xC0)


class TextStatistics(NamedTuple):
    """Counts over a full text. Lines are split on ``\\n``, and blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_capitals: int


def measure(text: bytes) -> TextStatistics:
    """Compute text statistics. Duplicate lines match an earlier line; repeat words belong to a repeated trigram."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return TextStatistics(
        n_words=len(words),
        word_chars=len(text)
        - int(byte_counts[_SPACES].sum() + byte_counts[_CONTINUATION_BYTES].sum()),
        n_symbols=int(byte_counts[_SYMBOLS].sum()),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeat_words(words),
        n_lines=len(lines),
        n_capitals=int(byte_counts[_CAPITALS].sum()),
    )


def _count_repeat_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[start:] for start in range(REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(ngram_counts.get, ngrams), np.int64, len(ngrams)) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW))))


def _arcsine_proportion(count_col: str, total_col: str) -> Column:
    """Apply the variance-stabilising arcsine square root transform to a proportion."""
    return F.asin(F.sqrt(F.col(count_col) / F.greatest(total_col, F.lit(1))))


def _transformed_features() -> list[tuple[Column, float]]:
    """Return each feature expression with its standard deviation floor, below which differences are noise.

    Length is deliberately excluded: a long document is unusual, but not lower quality.
    """
    return [
        (F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)), 0.08),
        (_arcsine_proportion("n_symbols", "word_chars"), 0.04),
        (_arcsine_proportion("n_capitals", "word_chars"), 0.06),
        (_arcsine_proportion("n_dup_lines", "n_lines"), 0.2),
        (_arcsine_proportion("n_repeat_words", "n_words"), 0.2),
    ]


@dataclass(frozen=True)
class QualityRules:
    """Rejects documents that are short, repetitive, or far from the robust centre of their group.

    A document fails the base rules with fewer than ``min_words``, or more than ``max_repeat_percent`` repeat words.
    A minimum covariance determinant (MCD) estimate with support fraction ``support`` is fitted to the remaining
    documents of each group. A document is an outlier if its tail probability under a normal distribution is below
    ``significance``.

    Small groups give unreliable estimates, and most sources are small. Each estimate is therefore shrunk towards that
    of its parent group, weighted as ``prior_rows`` documents. The parent group drops the last of the ``group_cols``,
    so by default it is the language.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    significance: float = 1e-4
    prior_rows: float = 50
    group_cols: Sequence[str] = ("lang", "source")
    id_col: str = "doc_id"
    text_col: str = "text"

    def judge(self, docs_df: DataFrame) -> DataFrame:
        """Return the id, ``TextStatistics`` fields, ``base_failed``, ``kept`` and ``distance`` for each input row.

        The Mahalanobis distance is null for rows that fail the base rules. A null language or source is a regular
        grouping value, duplicate rows all count, and the only document in a language has distance 0. Texts are
        scanned once; later stages use only a few numeric columns per row.

        A null or empty text has all counts 0 and fails the base rules. Texts are never truncated. Other columns may
        have any name and are never read. Empty input produces empty output.
        """
        feature_cols, floors = zip(*_transformed_features())
        estimator = RobustCovariance(floors, self.support)
        stats_df = materialize(self._measured(docs_df)).withColumn(
            "vector", F.array(*feature_cols)
        )
        estimates_df = self._estimates(
            estimator, stats_df.filter(~F.col("base_failed"))
        )

        passed_df = skew_aware_left_join(
            stats_df.filter(~F.col("base_failed")), estimates_df, "group", "n_rows"
        )
        scored_df = passed_df.withColumn(
            "distance", F.sqrt(estimator.squared_distance("vector", "whitening"))
        )
        max_distance = chi_squared_quantile(1 - self.significance, len(floors)) ** 0.5
        return scored_df.unionByName(
            stats_df.filter("base_failed"), allowMissingColumns=True
        ).select(
            F.col("id").alias(self.id_col),
            *TextStatistics._fields,
            "base_failed",
            F.coalesce(F.col("distance") <= max_distance, F.lit(False)).alias("kept"),
            "distance",
        )

    def _estimates(self, estimator: RobustCovariance, df: DataFrame) -> DataFrame:
        """Return each group's estimate, shrunk towards its parent's. Parent groups are fitted in the same passes."""
        group_values = F.from_json("group", "array<string>")
        parent_key = _parent_group_key(group_values)
        is_parent = F.size(group_values) < len(self.group_cols)
        fitted_df = estimator.fit(
            df.withColumn("group", F.explode(F.array("group", "wider_group")))
        )
        priors_df = fitted_df.filter(is_parent).toDF("wider_group", "n_wider", "prior")
        joined_df = skew_aware_left_join(
            fitted_df.filter(~is_parent).withColumn("wider_group", parent_key),
            priors_df,
            "wider_group",
            "n_wider",
        )
        group_weight = F.col("n_rows") / (F.col("n_rows") + self.prior_rows)
        whitening = estimator.shrunk(
            F.col("whitening"), F.coalesce("prior", "whitening"), group_weight
        )
        return materialize(
            joined_df.select("group", "n_rows", whitening.alias("whitening"))
        )

    def _measured(self, docs_df: DataFrame) -> DataFrame:
        @F.arrow_udf(", ".join(f"{name} bigint" for name in TextStatistics._fields))
        def compute_statistics(texts: pa.Array) -> pa.Array:
            stats_type = pa.struct(dict.fromkeys(TextStatistics._fields, pa.int64()))
            return pa.array([measure(text.as_py()) for text in texts], stats_type)

        group_values = F.array([F.col(name).cast("string") for name in self.group_cols])
        stats_df = docs_df.select(
            F.col(self.id_col).alias("id"),
            F.to_json(group_values).alias("group"),
            _parent_group_key(group_values).alias("wider_group"),
            compute_statistics(utf8(self.text_col)).alias("counts"),
        )
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        is_short = F.col("n_words") < self.min_words
        return (
            stats_df.select("*", "counts.*")
            .drop("counts")
            .withColumn("base_failed", is_short | is_repetitive)
        )


def _parent_group_key(group_values: Column) -> Column:
    return F.to_json(F.filter(group_values, lambda _, i: i < F.size(group_values) - 1))
