"""A quality classifier: a linear SVM over n-gram indicators scaled by naive Bayes log-count ratios (NB-SVM).

Based on Wang and Manning, "Baselines and Bigrams" (2012), and trained as in Hsieh et al., "A Dual Coordinate Descent
Method for Large-scale Linear SVM" (2008).

There are two families of hashed n-gram features: words and word shapes. Word shapes, such as ``Aa,`` or ``A!``, are
flagged when a word repeats the previous one, and generalise to out-of-vocabulary words. Each family is L2-normalised
so that scores do not drift with text length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tonewatch.llm.words import utf8
from tonewatch.sources.scratch import staged

WORD_BITS, SHAPE_BITS = 20, 16
WORD_ORDER, SHAPE_ORDER = 2, 3
N_FEATURES = (1 << WORD_BITS) + (1 << SHAPE_BITS)
CALIBRATION_FOLDS = 3

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_SHAPE_TABLE = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * 154,
)


def features(text: bytes) -> np.ndarray:
    """Return the sorted, distinct feature indices of the n-grams in a text."""
    word_hashes = _hash_tokens(text.lower())
    char_classes = np.frombuffer(text.translate(_WORD_SHAPE_TABLE), np.uint8)
    shape_hashes = _hash_tokens(_deduplicate(char_classes).tobytes())
    shape_hashes[1:] += word_hashes[1:] == word_hashes[:-1]
    ngrams = [
        *_grams(word_hashes, WORD_ORDER, WORD_BITS, 0),
        *_grams(shape_hashes, SHAPE_ORDER, SHAPE_BITS, 1 << WORD_BITS),
    ]
    return _deduplicate(np.sort(np.concatenate(ngrams).astype(np.int32)))


def _hash_tokens(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)


def _deduplicate(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return values[is_run_start]


def _grams(
    token_hashes: np.ndarray, max_order: int, hash_bits: int, index_offset: int
) -> Iterator[np.ndarray]:
    ngram_hashes = np.zeros(len(token_hashes) + 1, np.uint64)
    for token_offset in range(max_order):
        ngram_hashes = (
            ngram_hashes[:-1] + token_hashes[token_offset:]
        ) * _HASH_MULTIPLIER
        yield (ngram_hashes >> np.uint64(64 - hash_bits)) + np.uint64(index_offset)


def _compute_feature_values(indices: np.ndarray) -> np.ndarray:
    """Return the value of each active feature, L2-normalised within its feature family."""
    n_word_grams = int(indices.searchsorted(1 << WORD_BITS))
    counts = (n_word_grams, len(indices) - n_word_grams)
    return np.repeat([max(count, 1) ** -0.5 for count in counts], counts)


@dataclass(frozen=True)
class QualityModel:
    """A linear model: the log-odds of label 1 are the dot product of ``weights`` and features, plus ``intercept``."""

    weights: np.ndarray
    intercept: float

    def score(self, text_col: str = "text") -> Column:
        """Return the probability of label 1. A text that is null or has no words scores 0.

        Texts are never truncated, identical texts get identical scores, and no other column is read.
        """
        weights, intercept = self.weights, self.intercept

        def compute_log_odds(text: pa.Scalar) -> float:
            indices = features(text.as_py())
            return (
                weights[indices] @ _compute_feature_values(indices) + intercept
                if len(indices)
                else -np.inf
            )

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(np.fromiter(map(compute_log_odds, texts), np.float64))
            )

        return predict_quality(utf8(text_col))


@dataclass(frozen=True)
class QualityTrainer:
    """Fits a model to a bounded sample of the labelled documents.

    The sample is the ``max_rows`` documents with the lowest id hashes, skipping any that would push the total n-gram
    count over ``max_features``. This bounds the memory of the single training task, at 8 bytes per n-gram.
    ``penalty`` is the SVM's C, and ``smoothing`` is added to the feature counts of both classes.
    """

    max_rows: int = 20_000
    max_features: int = 16_000_000
    penalty: float = 1.0
    smoothing: float = 1.0
    id_col: str = "doc_id"
    text_col: str = "text"

    def fit(
        self, docs_df: DataFrame, labels_df: DataFrame, label_col: str = "label"
    ) -> QualityModel:
        """Train a model on text features only; ids are the join key for the labels, not a feature.

        Labels are ignored if they are not 0 or 1, have a null or unmatched id, or conflict for the same id. Duplicate
        documents count once. If only one class remains, every text with words scores the smoothed class prior; if
        none remains, it scores 0.5.
        """
        label = F.col(label_col).cast("double")
        id_hash = F.xxhash64("id").alias("draw")
        texts_df = docs_df.select(
            F.col(self.id_col).alias("id"), utf8(self.text_col).alias("text")
        )
        avg_labels_df = (
            labels_df.filter(label.isin(0, 1))
            .groupBy(F.col(self.id_col).alias("id"))
            .agg(F.avg(label).alias("label"))
        )
        valid_df = avg_labels_df.filter(F.col("label").isin(0, 1)).join(
            texts_df.select("id").distinct(), "id", "left_semi"
        )

        @F.arrow_udf("binary")
        def featurize(texts: pa.Array) -> pa.Array:
            return pa.array(
                [features(text.as_py()).tobytes() for text in texts], pa.binary()
            )

        with staged(valid_df.orderBy(id_hash, "id").limit(self.max_rows)) as sample_df:
            examples_df = texts_df.join(F.broadcast(sample_df), "id").select(
                id_hash, "label", featurize("text").alias("found")
            )
            deduplicated_df = examples_df.groupBy("draw", "label").agg(
                F.min("found").alias("found")
            )
            sorted_df = deduplicated_df.repartition(1).sortWithinPartitions("draw")
            model_row = sorted_df.mapInArrow(
                self._fitter(), "weights binary, intercept double"
            ).first()
        if model_row is None:
            return QualityModel(np.zeros(N_FEATURES, np.float32), 0.0)
        return QualityModel(
            np.frombuffer(model_row.weights, np.float32), model_row.intercept
        )

    def _fitter(self):
        max_features = self.max_features
        penalty = self.penalty
        smoothing = self.smoothing

        def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            examples = []
            labels = []
            feature_budget = max_features
            for batch in batches:
                for feature_bytes, label in zip(
                    batch["found"], batch["label"].to_pylist()
                ):
                    indices = np.frombuffer(feature_bytes.as_py(), np.int32)
                    if len(indices) <= feature_budget:
                        feature_budget -= len(indices)
                        examples.append(indices)
                        labels.append(label == 1)
            weights, intercept = _fit_calibrated_model(
                examples, np.array(labels, bool), penalty, smoothing
            )
            yield pa.record_batch(
                {
                    "weights": [weights.astype(np.float32).tobytes()],
                    "intercept": [intercept],
                }
            )

        return fit_sample


def _fit_calibrated_model(
    examples: list[np.ndarray], labels: np.ndarray, penalty: float, smoothing: float
) -> tuple[np.ndarray, float]:
    """Fit on all examples, then calibrate margins to log-odds using out-of-fold predictions."""
    if labels.all() or not labels.any():
        return np.zeros(N_FEATURES), float(
            np.log((labels.sum() + 1) / ((~labels).sum() + 1))
        )
    weights, bias = _train_nb_svm(examples, labels, penalty, smoothing)
    margins = _compute_margins(examples, weights, bias)
    if min(labels.sum(), (~labels).sum()) >= CALIBRATION_FOLDS:
        folds = (
            np.where(labels, labels.cumsum(), (~labels).cumsum()) % CALIBRATION_FOLDS
        )
        for fold in range(CALIBRATION_FOLDS):
            train_rows, holdout_rows = np.flatnonzero(folds != fold), np.flatnonzero(
                folds == fold
            )
            model = _train_nb_svm(
                [examples[row] for row in train_rows],
                labels[train_rows],
                penalty,
                smoothing,
            )
            margins[holdout_rows] = _compute_margins(
                [examples[row] for row in holdout_rows], *model
            )
    slope, offset = platt_scaling(margins, labels)
    return slope * weights, slope * bias + offset


def _compute_margins(
    examples: list[np.ndarray], weights: np.ndarray, bias: float
) -> np.ndarray:
    return np.array(
        [
            weights[indices] @ _compute_feature_values(indices) + bias
            for indices in examples
        ]
    )


def _train_nb_svm(
    examples: list[np.ndarray], labels: np.ndarray, penalty: float, smoothing: float
) -> tuple[np.ndarray, float]:
    ratios = log_count_ratios(examples, labels, smoothing)
    rows = [
        (
            indices,
            (ratios[indices] * _compute_feature_values(indices)).astype(np.float32),
        )
        for indices in examples
    ]
    weights, bias = dual_coordinate_descent(rows, labels, N_FEATURES, penalty)
    return weights * ratios, bias


def log_count_ratios(
    examples: Sequence[np.ndarray], labels: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return each feature's log-likelihood ratio of label 1 to label 0, or 0 for unseen features."""
    counts = np.zeros((2, N_FEATURES))
    for indices, label in zip(examples, labels):
        counts[int(label), indices] += 1
    is_observed = counts.any(axis=0)
    smoothed = counts[:, is_observed] + smoothing
    likelihoods = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(N_FEATURES)
    ratios[is_observed] = np.log(likelihoods[1] / likelihoods[0])
    return ratios


def dual_coordinate_descent(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_features: int,
    penalty: float,
    tolerance: float = 0.05,
    max_passes: int = 200,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise L2-regularised hinge loss over sparse (indices, values) rows.

    Uses the shrinking heuristic: rows whose dual variable stays at a bound are dropped from the active set, and
    rechecked before declaring convergence.
    """
    signs = np.where(labels, 1.0, -1.0).tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    alphas = [0.0] * len(rows)
    weights = np.zeros(n_features)
    bias = 0.0
    rng = np.random.default_rng(0)
    active_rows = range(len(rows))
    for _ in range(max_passes):
        updated_rows, max_violation = [], 0.0
        for row in rng.permutation(active_rows).tolist():
            (indices, values), old_alpha = rows[row], alphas[row]
            gradient = signs[row] * (float(weights.take(indices) @ values) + bias) - 1
            new_alpha = alphas[row] = min(
                max(old_alpha - gradient / hessian_diag[row], 0.0), penalty
            )
            if new_alpha != old_alpha:
                weights[indices] += (new_alpha - old_alpha) * signs[row] * values
                bias += (new_alpha - old_alpha) * signs[row]
                max_violation = max(max_violation, abs(gradient))
                updated_rows.append(row)
        if max_violation <= tolerance and len(active_rows) == len(rows):
            break
        active_rows = updated_rows if max_violation > tolerance else range(len(rows))
    return weights, bias


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and offset that map margins to log-odds, using Newton's method with Platt's smoothed targets."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = _sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-3 * np.eye(2)
        coefficients -= np.clip(
            np.linalg.solve(hessian, inputs.T @ (probabilities - targets)), -1, 1
        )
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
