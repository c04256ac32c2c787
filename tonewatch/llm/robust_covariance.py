"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

The estimate is the mean and covariance of the subset of a group with the smallest covariance determinant. A
concentration step, or C-step (Rousseeuw and Van Driessen, 1999), refits an estimate to its nearest rows and never
increases the determinant. Here each C-step is one aggregation: moments are summed in narrow distance buckets
("shells"), and the nearest buckets form the subset. Only a few hundred partial aggregates per group are combined,
regardless of group size.

C-steps run from two deterministic initialisations, the quartiles and the empirical covariance, and the result with
the lower determinant is selected. A floor is added to the variances, as in regularised MCD (Boudt et al., 2020), so
that distances stay finite for a feature that is constant across most rows, or for a single-row group.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tonewatch.llm.frames import skew_aware_left_join
from tonewatch.sources.scratch import IterationCheckpointer, materialize

SHELLS_PER_DOUBLING = 32
QUARTILE_STEPS_PER_FLOOR = 8
REWEIGHTING_QUANTILE = 0.975
NORMAL_QUARTILE_RANGE = 1.349

# ``raw`` and ``reweighted`` are whitening matrices: multiplying one by (1, vector) gives the standardised vector.
_ESTIMATE_SCHEMA = "raw array<double>, reweighted array<double>, log_determinant double"


def chi_squared_cdf(value: float, dof: int) -> float:
    shape, x = dof / 2, value / 2
    term_indices = range(int(2 * x) + 100)
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in term_indices
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 4.0 * dof + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def consistency_factor(support: float, dof: int) -> float:
    """Return the correction for a covariance computed on the central ``support`` fraction of a normal distribution."""
    return support / chi_squared_cdf(chi_squared_quantile(support, dof), dof + 2)


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator for rows with a non-null ``group`` and a ``vector``; up to 1 - ``support`` may be outliers.

    ``floors`` is the minimum standard deviation of each feature. Each initialisation is iterated until a C-step
    reduces its log-determinant by less than ``tolerance``. Convergence is guaranteed because the floors bound the
    determinant from below.
    """

    floors: Sequence[float]
    support: float = 0.75
    tolerance: float = 0.01

    def fit(self, df: DataFrame) -> DataFrame:
        """Return each ``group``, its ``n_rows`` and ``whitening`` for ``squared_distance``. Scans ``df`` repeatedly."""
        checkpointer = IterationCheckpointer()
        estimates_df = checkpointer.take(self._starts(df))
        vectors_df = df.select(
            "group", "vector", F.explode(F.array(F.lit(0), F.lit(1))).alias("start")
        )
        while not estimates_df.where(~F.col("settled")).isEmpty():
            estimates_df = checkpointer.take(
                self._step(vectors_df, estimates_df).unionByName(
                    estimates_df.where("settled")
                )
            )
        best_estimate = F.min_by(
            "reweighted", F.struct(F.round("log_determinant", 6), "start")
        )
        return materialize(
            estimates_df.groupBy("group", "n_rows").agg(
                best_estimate.alias("whitening")
            )
        )

    def shrunk(
        self, whitening: Column, prior_whitening: Column, group_weight: Column
    ) -> Column:
        """Return the whitening matrix for a weighted average of the group and prior means and covariances."""
        n_features = len(self.floors)

        def recover_params(whitenings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            matrices = (
                whitenings.flatten().to_numpy().reshape(-1, n_features, n_features + 1)
            )
            cholesky_factors = np.linalg.inv(matrices[:, :, 1:])
            return (
                -cholesky_factors @ matrices[:, :, :1],
                cholesky_factors @ cholesky_factors.mT,
            )

        @F.arrow_udf("array<double>")
        def apply_shrinkage(
            estimates: pa.Array, priors: pa.Array, weights: pa.Array
        ) -> pa.Array:
            weight = weights.to_numpy()[:, None, None]
            means, covariances = (
                weight * a + (1 - weight) * b
                for a, b in zip(recover_params(estimates), recover_params(priors))
            )
            inverses = np.linalg.inv(np.linalg.cholesky(covariances))
            matrices = np.concatenate([-inverses @ means, inverses], axis=2)
            return pa.array(
                [matrix.ravel() for matrix in matrices], pa.list_(pa.float64())
            )

        return apply_shrinkage(whitening, prior_whitening, group_weight)

    def squared_distance(self, vector_col: str, whitening_col: str) -> Column:
        """Return the squared Mahalanobis distance of a vector from an estimate."""
        n_cols = len(self.floors) + 1
        terms = ["1", *(f"{vector_col}[{i}]" for i in range(n_cols - 1))]
        standardised = (
            " + ".join(
                f"{whitening_col}[{row * n_cols + i}] * {terms[i]}"
                for i in range(row + 2)
            )
            for row in range(n_cols - 1)
        )
        return F.expr(
            " + ".join(f"pow({coordinate}, 2)" for coordinate in standardised)
        )

    def _moments(self) -> Column:
        """Build an aggregate that sums the upper triangle of the outer product of (1, vector) with itself."""
        terms = ["1d", *(f"vector[{i}]" for i in range(len(self.floors)))]
        return F.expr(
            f"array({', '.join(f'sum({a} * {b})' for a, b in combinations_with_replacement(terms, 2))})"
        )

    def _starts(self, df: DataFrame) -> DataFrame:
        # Round to a grid so that exact quartiles need one count per grid value rather than one per row.
        grid_steps = [floor / QUARTILE_STEPS_PER_FLOOR for floor in self.floors]
        rounded = (
            F.rint(F.col("vector")[i] / step) * step
            for i, step in enumerate(grid_steps)
        )
        quartiles = F.array(
            [F.percentile(value, [0.25, 0.5, 0.75]) for value in rounded]
        )
        summary_df = df.groupBy("group").agg(
            F.count("*").alias("n_rows"),
            quartiles.alias("quartiles"),
            self._moments().alias("moments"),
        )
        matrix_ops = _GroupMatrixOps(self.floors, self.support)

        @F.arrow_udf("array<array<double>>")
        def compute_initial_estimates(
            quartiles: pa.Array, moments: pa.Array
        ) -> pa.Array:
            estimates = map(
                matrix_ops.starts, quartiles.to_pylist(), moments.to_pylist()
            )
            return pa.array(list(estimates), pa.list_(pa.list_(pa.float64())))

        indexed_estimates = F.posexplode(
            compute_initial_estimates("quartiles", "moments")
        ).alias("start", "raw")
        return summary_df.select("group", "n_rows", indexed_estimates).withColumns(
            {
                "reweighted": F.col("raw"),
                "log_determinant": F.lit(math.inf),
                "settled": F.lit(False),
            }
        )

    def _step(self, vectors_df: DataFrame, estimates_df: DataFrame) -> DataFrame:
        """Run one C-step for each initialisation that has not converged."""
        estimates_df = estimates_df.drop("reweighted").withColumnRenamed(
            "log_determinant", "before"
        )
        keys = ["group", "start", "n_rows", "before"]
        bucket = F.floor(
            SHELLS_PER_DOUBLING * F.log2(1 + self.squared_distance("vector", "raw"))
        )
        buckets_df = (
            skew_aware_left_join(vectors_df, estimates_df, ["group", "start"], "n_rows")
            .where(~F.col("settled"))
            .groupBy(*keys, bucket.alias("shell"))
            .agg(self._moments().alias("moments"))
            .groupBy(*keys)
            .agg(
                F.flatten(
                    F.collect_list(
                        F.array_prepend("moments", F.col("shell").cast("double"))
                    )
                ).alias("shells")
            )
        )
        matrix_ops = _GroupMatrixOps(self.floors, self.support)
        estimate_type = to_arrow_type(StructType.fromDDL(_ESTIMATE_SCHEMA))

        @F.arrow_udf(_ESTIMATE_SCHEMA)
        def run_c_step(buckets: pa.Array) -> pa.Array:
            return pa.array(
                [matrix_ops.concentrated(row.values.to_numpy()) for row in buckets],
                estimate_type,
            )

        refitted_df = buckets_df.select(
            *keys, run_c_step("shells").alias("estimate")
        ).select(*keys, "estimate.*")
        improvement = F.col("before") - F.col("log_determinant")
        return refitted_df.withColumn("settled", improvement < self.tolerance).drop(
            "before"
        )


class _GroupMatrixOps:
    """Local matrix operations for a single group."""

    def __init__(self, floors: Sequence[float], support: float):
        self.floor = np.diag(np.square(floors))
        self.support = support
        self.upper = np.triu_indices(len(floors) + 1)
        self.raw_factor = consistency_factor(support, len(floors))
        self.reweighted_factor = consistency_factor(REWEIGHTING_QUANTILE, len(floors))
        self.last_shell = SHELLS_PER_DOUBLING * math.log2(
            1 + chi_squared_quantile(REWEIGHTING_QUANTILE, len(floors))
        )

    def starts(
        self, quartiles: list[list[float]], moments: list[float]
    ) -> list[np.ndarray]:
        q1, median, q3 = np.array(quartiles).T
        iqr_covariance = np.diag(np.square((q3 - q1) / NORMAL_QUARTILE_RANGE))
        return [
            self._whitening(median, iqr_covariance)[0],
            self._from_moments(np.array(moments), 1.0)[0],
        ]

    def concentrated(
        self, flat_buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Refit to the nearest rows. Rows in the bucket at the subset boundary get a fractional weight."""
        table = flat_buckets.reshape(-1, 1 + len(self.upper[0]))
        table = table[table[:, 0].argsort()]
        buckets = table[:, 0]
        moments = table[:, 1:]
        counts = table[:, 1]
        subset_size = math.ceil(self.support * counts.sum())
        subset_weights = np.clip((subset_size - counts.cumsum()) / counts + 1, 0, 1)
        raw, log_determinant = self._from_moments(
            subset_weights @ moments, self.raw_factor
        )
        inlier_weights = np.maximum(subset_weights, buckets <= self.last_shell)
        return (
            raw,
            self._from_moments(inlier_weights @ moments, self.reweighted_factor)[0],
            log_determinant,
        )

    def _from_moments(
        self, moments: np.ndarray, correction: float
    ) -> tuple[np.ndarray, float]:
        moment_matrix = np.zeros((len(self.floor) + 1,) * 2)
        moment_matrix[self.upper] = moment_matrix.T[self.upper] = moments / moments[0]
        mean = moment_matrix[0, 1:]
        return self._whitening(
            mean, correction * (moment_matrix[1:, 1:] - np.outer(mean, mean))
        )

    def _whitening(
        self, centre: np.ndarray, covariance: np.ndarray
    ) -> tuple[np.ndarray, float]:
        cholesky = np.linalg.cholesky(covariance + self.floor)
        inverse = np.linalg.inv(cholesky)
        return np.column_stack([-inverse @ centre, inverse]).ravel(), float(
            2 * np.log(cholesky.diagonal()).sum()
        )
