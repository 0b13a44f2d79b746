"""Principal component analysis (PCA) of a few columns, using a single covariance aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.values import double_literal_sql
from loadcast.runtime import create_local_df
from loadcast.sources.fitted import FittedParams


@dataclass(frozen=True)
class PrincipalAxes(FittedParams):
    """Unit-length axes by descending variance, each with its largest-magnitude loading positive."""

    columns: list[str]
    n_rows: int
    centre: list[float]
    loadings: list[list[float]]
    variances: list[float]
    total_variance: float

    def scores(self) -> list[Column]:
        """Project centred values onto the axes as ``pca_1``, ``pca_2``, ..., without whitening."""
        centred = [
            f"({name} - {double_literal_sql(mean)})"
            for name, mean in zip(self.columns, self.centre)
        ]
        projections = [
            " + ".join(
                f"{value} * {double_literal_sql(weight)}"
                for value, weight in zip(centred, axis)
            )
            for axis in self.loadings
        ]
        return [
            F.expr(expr).alias(f"pca_{component}")
            for component, expr in enumerate(projections, start=1)
        ]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per axis with its explained variance ratio; empty if variance is zero."""
        axes = zip(self.variances, self.loadings) if self.total_variance > 0 else []
        return create_local_df(
            spark,
            [
                (component, self.n_rows, variance / self.total_variance, *loadings)
                for component, (variance, loadings) in enumerate(axes, start=1)
            ],
            "component int, n_rows bigint, explained_variance_ratio double, "
            + ", ".join(f"{name} double" for name in self.columns),
        )


def fit_principal_axes(
    df: DataFrame, columns: Sequence[str], n_components: int
) -> PrincipalAxes:
    """Fit the top ``n_components`` principal axes on rows with no missing values in ``columns``."""
    upper_indices = np.triu_indices(len(columns))
    n_rows, means, has_variance, covariances = (
        df.dropna(subset=list(columns))
        .agg(
            F.count("*"),
            F.array(*map(F.avg, columns)),
            F.array(*(F.min(name) < F.max(name) for name in columns)),
            F.array(
                *(F.covar_pop(columns[i], columns[j]) for i, j in zip(*upper_indices))
            ),
        )
        .first()
    )
    cov_matrix = np.zeros((len(columns), len(columns)))
    if n_rows:
        # Mask constant columns, since rounding errors can give them a tiny nonzero variance.
        cov_matrix[upper_indices] = (
            covariances * np.outer(has_variance, has_variance)[upper_indices]
        )
    variances, eigenvectors = np.linalg.eigh(cov_matrix, UPLO="U")
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in eigenvectors.T[::-1][:n_components]
    ]
    return PrincipalAxes(
        columns=list(columns),
        n_rows=n_rows,
        centre=means if n_rows else [0.0] * len(columns),
        loadings=[axis.tolist() for axis in axes],
        variances=variances[::-1][:n_components].clip(min=0).tolist(),
        total_variance=float(cov_matrix.trace()),
    )
