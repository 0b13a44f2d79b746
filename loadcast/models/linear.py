"""The 24 hourly least-squares models.

All hours share the same features, so one pass computing the Gram matrix of features and labels
fits all 24. Only that matrix is collected, and its size depends only on the number of features.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.functions.matrices import to_matrix
from loadcast.layout import N_HOURS

# A linear combination of scaled features with variance below this threshold is treated as constant.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModels:
    """An intercept and a row of coefficients for each hour."""

    intercepts: np.ndarray
    coefficients: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict the next day's 24 hourly loads for each row of features."""
        return features @ self.coefficients.T + self.intercepts

    def predict_days(self, features: np.ndarray, n_days: int) -> np.ndarray:
        """Forecast ``n_days`` recursively and concatenate the daily curves column-wise.

        Each forecast is fed back as the current day's load for the next step.
        """
        static_features = features[:, : -2 * N_HOURS]
        current_load = features[:, -N_HOURS:]
        daily_curves = [current_load, self.predict(features)]
        for _ in range(n_days - 1):
            daily_curves.append(
                self.predict(np.hstack([static_features, *daily_curves[-2:]]))
            )
        return np.hstack(daily_curves[1:])


def fit_linear(train_df: DataFrame) -> LinearModels:
    """Regress ``tload_curve`` on ``features`` with an intercept and no regularisation.

    A full one-hot encoding is collinear with the intercept, so the solution may not be unique. This
    returns the minimum-norm solution in scaled coefficients, so unseen categories have no effect.
    """
    gram = _compute_gram_matrix(
        train_df.selectExpr("concat(array(1D), features, tload_curve) AS terms")
    )
    means = gram[0, 1:] / gram[0, 0]
    second_moments = gram[1:, 1:] / gram[0, 0]
    covariance = second_moments - np.outer(means, means)
    x = slice(None, -N_HOURS)
    y = slice(-N_HOURS, None)

    scale = np.sqrt(second_moments.diagonal()[x, None])
    scale[scale == 0] = 1
    eigenvalues, eigenvectors = np.linalg.eigh(covariance[x, x] / scale / scale.T)
    has_variance = eigenvalues > _COLLINEARITY_TOLERANCE
    basis = eigenvectors[:, has_variance] / scale
    coefficients = (basis / eigenvalues[has_variance] @ basis.T @ covariance[x, y]).T
    return LinearModels(means[y] - coefficients @ means[x], coefficients)


def _compute_gram_matrix(vectors_df: DataFrame) -> np.ndarray:
    """Compute the Gram matrix by summing each row vector's outer product with itself."""

    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (to_matrix(batch.column(0)) for batch in batches if len(batch))
        gram = sum(matrix.T @ matrix for matrix in matrices)
        if np.ndim(gram):
            yield pa.record_batch(
                [np.arange(gram.size), gram.ravel()], ["cell", "total"]
            )

    partial_sums_df = vectors_df.mapInArrow(
        compute_partition_gram, "cell long, total double"
    )
    totals = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    if not len(totals):
        raise ValueError("linear models need at least one training row")
    return totals["total"].to_numpy().reshape(round(len(totals) ** 0.5), -1)
