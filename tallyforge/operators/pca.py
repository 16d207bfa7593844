"""Principal component analysis. Spark computes the covariance matrix and scores; NumPy does the eigendecomposition."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions import arrays
from tallyforge.operators.moments import compute_moments
from tallyforge.runtime import create_df_from_columns


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model, with all eigenvalues in descending order and their unit eigenvectors as rows.

    The sign of each eigenvector is chosen so that its largest-magnitude entry is positive.
    """

    mean: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "PrincipalComponents":
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        components = eigenvectors.T[::-1]
        signs = np.sign(
            np.take_along_axis(
                components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
            )
        )
        return cls(mean, np.maximum(eigenvalues[::-1], 0.0), components * signs)

    def explained(self) -> list[float | None]:
        """Return the cumulative explained variance ratio per component; all entries are None if the variance is zero."""
        cumulative = np.cumsum(self.eigenvalues)
        return (
            (cumulative / cumulative[-1]).tolist()
            if cumulative[-1]
            else [None] * len(cumulative)
        )

    def scores(self, vector_col: Column | str, k: int) -> Column:
        """Project a vector onto the first ``k`` components without centring it."""
        return arrays.matrix_product(self.components[:k], vector_col)

    def reconstruct(self, vector_col: Column | str, k: int = 1) -> Column:
        """Project a vector onto the affine subspace through the mean spanned by the first ``k`` components."""
        projection = self.components[:k].T @ self.components[:k]
        return arrays.matrix_product(
            projection, vector_col, offset=self.mean - projection @ self.mean
        )


def fit_pca(df: DataFrame, vector_col: Column | str) -> PrincipalComponents | None:
    """Fit PCA on a vector column, or return None if ``df`` is empty."""
    moments = compute_moments(df, vector_col)
    return PrincipalComponents.of(moments.mean, moments.covariance) if moments else None


def covariance(df: DataFrame, vector_col: Column | str) -> DataFrame:
    """Return the population covariance matrix of a vector column as ``(i, j, covariance)`` rows."""
    moments = compute_moments(df, vector_col)
    matrix = moments.covariance if moments else np.empty((0, 0))
    i, j = np.indices(matrix.shape, dtype=np.int32)
    columns = [i.ravel(), j.ravel(), matrix.ravel()]
    return create_df_from_columns(
        df.sparkSession, columns, "i int, j int, covariance double"
    )


def reconstruct(df: DataFrame, vector_col: str, k: int = 1) -> DataFrame:
    """Fit PCA and add each vector's reconstruction from ``k`` components as ``rebuilt``, with its ``squared_error``."""
    model = fit_pca(df, vector_col)
    reconstructed = df.withColumn(
        "rebuilt", model.reconstruct(vector_col, k) if model else F.col(vector_col)
    )
    return reconstructed.withColumn(
        "squared_error", arrays.squared_distance(vector_col, "rebuilt")
    )
