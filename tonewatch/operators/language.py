"""Language detection from character n-grams, without an external service.

The model is multinomial naive Bayes, stored as a table of counts. The counts are kept per cross-validation
fold, so a single pass can compute out-of-fold predictions for every text.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.text import grams, to_padded_words
from tonewatch.operators.skew import skew_join, repartition_evenly
from tonewatch.session import MAX_LANGUAGES, collect_bounded

FOLDS = 5

# N-grams are hashed into this many features, which bounds the model size regardless of corpus size.
NUM_FEATURES = 1 << 18
LANGUAGES_PER_PASS = 64
MAX_BROADCAST_BYTES = 256 << 20

# Log-probabilities are summed as fixed-point integers at this scale, so summation order cannot change a prediction.
WEIGHT_SCALE = 1_000

_WORD = r"\p{L}[\p{L}\p{M}]*+"


def trigram_profiles(examples: DataFrame) -> DataFrame:
    """Count the trigrams in ``text``, returning the frequency (``weight``) of each ``gram`` per ``lang``."""
    trigrams = repartition_evenly(examples).select(
        "lang", F.explode(grams(to_padded_words("text"), 3)).alias("gram")
    )
    return trigrams.groupBy("lang", "gram").agg(F.count("*").alias("weight"))


def with_language_shares(profiles: DataFrame) -> DataFrame:
    """Add ``lang_share``: each n-gram's weight divided by the total weight of its language."""
    totals = profiles.groupBy("lang").agg(F.sum("weight").alias("total"))
    return (
        skew_join(profiles, totals, "lang")
        .withColumn("lang_share", F.col("weight") / F.col("total"))
        .drop("total")
    )


def _fold_id() -> Column:
    return F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int")


@dataclass(frozen=True)
class _LanguageStats:
    """Statistics for one model label: its weight ``column`` name, n-gram count per fold and model row count."""

    label: str
    column: str
    n_grams: Counter[int]
    n_counts: int


def _collect_language_stats(model: DataFrame) -> list[_LanguageStats]:
    fold_totals = (
        F.sum(F.when(F.col("fold") == fold, F.col("count")).otherwise(0))
        for fold in range(FOLDS)
    )
    stats = model.groupBy("label").agg(
        F.array(*fold_totals).alias("n_grams"), F.count("*").alias("n_counts")
    )
    return [
        _LanguageStats(
            row.label,
            f"weight_{index}",
            Counter(dict(enumerate(row.n_grams))),
            row.n_counts,
        )
        for index, row in enumerate(
            collect_bounded(stats.orderBy("label"), MAX_LANGUAGES)
        )
    ]


@dataclass(frozen=True)
class LanguageDetector:
    """A naive Bayes language classifier over character n-grams of the given ``widths``.

    ``smoothing`` is the pseudocount added to every feature in every language (additive smoothing).
    """

    widths: Sequence[int]
    smoothing: float = 0.01

    def fit(self, examples: DataFrame) -> DataFrame:
        """Fit a model on rows of ``text`` and ``label``, returning a count per fold, label and feature."""
        labelled = examples.filter(F.col("label").isNotNull()).select(
            "text", "label", _fold_id().alias("fold")
        )
        return self._features(labelled).groupBy("fold", "label", "feature").count()

    def predict(
        self, model: DataFrame, texts: DataFrame, held_out: bool = False
    ) -> DataFrame:
        """Return the ``predicted`` label for each ``id`` whose ``text`` has at least one n-gram in the model.

        With ``held_out``, each text is scored without its own fold to prevent label leakage.
        """
        languages = _collect_language_stats(model)
        if not languages:
            return texts.select(
                "id", F.lit(None).cast("string").alias("predicted")
            ).filter(F.lit(False))
        # Fold ID FOLDS has no training texts, so holding it out uses the full training set.
        fold, folds = (
            (_fold_id(), range(FOLDS)) if held_out else (F.lit(FOLDS), [FOLDS])
        )
        features = self._features(texts.select("id", "text", fold.alias("fold")))
        n_features = min(NUM_FEATURES, sum(language.n_counts for language in languages))

        def predict_batch(batch: list[_LanguageStats]) -> DataFrame:
            weighted = skew_join(
                features,
                self._weights(model, batch, folds, n_features),
                ["fold", "feature"],
            )
            return weighted.groupBy("id", "fold").agg(
                F.array_max(F.array(*map(self._score, batch))).alias("best")
            )

        offsets = range(0, len(languages), LANGUAGES_PER_PASS)
        candidates = reduce(
            DataFrame.union,
            (predict_batch(languages[i : i + LANGUAGES_PER_PASS]) for i in offsets),
        )
        return (
            candidates.groupBy("id", "fold")
            .agg(F.max("best")["label"].alias("predicted"))
            .drop("fold")
        )

    def _features(self, texts: DataFrame) -> DataFrame:
        """Explode ``text`` into one hashed ``feature`` per n-gram of each word. Texts without letters yield no rows."""
        whole_word = F.array("word")
        by_width = [
            F.when(F.length("word") > width, grams("word", width)).otherwise(whole_word)
            for width in self.widths
        ]
        ngrams = (
            repartition_evenly(texts)
            .withColumn(
                "word",
                F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)),
            )
            .withColumn("word", F.concat(F.lit(" "), "word", F.lit(" ")))
            .withColumn("gram", F.explode(F.concat(*by_width)))
            .filter(F.col("gram") != " ")
        )
        feature = F.pmod(F.hash("gram"), F.lit(NUM_FEATURES)).alias("feature")
        return ngrams.select(*texts.drop("text").columns, feature)

    def _weights(
        self,
        model: DataFrame,
        languages: list[_LanguageStats],
        folds: Sequence[int],
        n_features: int,
    ) -> DataFrame:
        """Compute per-language feature weights for each fold, using only the counts from the other folds."""

        def weight_expr(language: _LanguageStats) -> Column:
            count = F.sum(
                F.when(F.col("label") == language.label, F.col("count")).otherwise(0)
            )
            return (
                (F.log1p(count / self.smoothing) * WEIGHT_SCALE)
                .cast("int")
                .alias(language.column)
            )

        out_of_fold = model.withColumn(
            "fold", F.explode(F.array_except(F.lit(list(folds)), F.array("fold")))
        )
        weights = out_of_fold.groupBy("fold", "feature").agg(
            *map(weight_expr, languages)
        )
        can_broadcast = (
            len(folds) * n_features * 8 * (len(languages) + 3) <= MAX_BROADCAST_BYTES
        )
        return F.broadcast(weights) if can_broadcast else weights.hint("merge")

    def _score(self, language: _LanguageStats) -> Column:
        """Return a text's log-likelihood in a language, with the label. It is null if no other fold has the label."""
        out_of_fold_totals = (
            language.n_grams.total() - language.n_grams[fold]
            for fold in range(FOLDS + 1)
        )
        log_normalizers = [
            (
                int(math.log(total / self.smoothing + NUM_FEATURES) * WEIGHT_SCALE)
                if total
                else None
            )
            for total in out_of_fold_totals
        ]
        score = (
            F.sum(language.column)
            - F.count("*") * F.lit(log_normalizers)[F.col("fold")]
        )
        return F.struct(score.alias("score"), F.lit(language.label).alias("label"))


# Shorter texts need more n-gram widths to yield enough features.
NAME_DETECTOR = LanguageDetector(widths=(1, 2, 3, 4))
TITLE_DETECTOR = LanguageDetector(widths=(1, 3))
PROSE_DETECTOR = LanguageDetector(widths=(3,))


def confusion_matrix(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Count the labelled rows (``n_texts``) for each pair of true and predicted label."""
    labelled = predictions.filter(F.col(label_col).isNotNull())
    return labelled.groupBy(
        F.col(label_col).alias("known"), F.col(prediction_col).alias("predicted")
    ).agg(F.count("*").alias("n_texts"))


def accuracy(matrix: DataFrame) -> DataFrame:
    """Return one row with the total text count and accuracy of a confusion matrix."""
    n_correct = F.sum(
        F.when(F.col("known") == F.col("predicted"), F.col("n_texts")).otherwise(0)
    )
    return matrix.agg(
        F.sum("n_texts").alias("n_texts"),
        (n_correct / F.sum("n_texts")).alias("accuracy"),
    )
