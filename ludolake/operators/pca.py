"""Principal component analysis. Spark aggregates the covariance matrix; the driver decomposes only that small matrix.

Spark ML's PCA is not used because it does not support row weights, so it would need one row per stream observation.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Loadings whose magnitudes differ by less than this are treated as tied when choosing a component's sign.
_TIE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Component:
    """A unit eigenvector of a covariance matrix and its explained variance ratio."""

    loadings: dict[str, float]
    variance_ratio: float

    def score(self, features: Iterable[str] | None = None) -> Column:
        """Project mean-centred columns onto this component. If `features` is given, sum only their contribution."""
        terms = (
            f"`{name}` * ({self.loadings[name]!r}D)"
            for name in (self.loadings if features is None else features)
        )
        return F.expr(" + ".join(["0D", *terms]))


def covariance(
    centred_df: DataFrame, features: Sequence[str], weight_col: str | None = None
) -> np.ndarray:
    """Compute the population covariance matrix of mean-centred columns in one pass. Empty input gives all zeros.

    Each matrix row is a separate aggregation group, which keeps the generated code small enough to compile.
    """
    vectors = centred_df.select(
        F.array(*features).alias("vector"),
        (F.col(weight_col) if weight_col else F.lit(1)).alias("weight"),
    )
    covariance_sql = ", ".join(
        f"sum(weight * col * vector[{index}]) / sum(weight)"
        for index in range(len(features))
    )
    matrix_rows = (
        vectors.select("*", F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.expr(f"array({covariance_sql})"))
    )
    matrix = np.zeros((len(features), len(features)))
    for index, matrix_row in matrix_rows.collect():
        matrix[index] = matrix_row
    return matrix


def principal_components(
    matrix: np.ndarray, features: Sequence[str], num_components: int
) -> list[Component]:
    """Return the top principal components of a covariance matrix, or an empty list if there is no variance.

    An eigenvector's sign is arbitrary, so its largest absolute loading is made positive. Ties are broken by the
    lowest feature name.
    """
    total_variance = float(np.trace(matrix))
    if total_variance <= 0:
        return []
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    components = []
    for index in np.argsort(-eigenvalues, kind="stable")[:num_components]:
        vector = eigenvectors[:, index]
        max_indices = np.flatnonzero(
            np.abs(vector) >= np.abs(vector).max() - _TIE_TOLERANCE
        )
        sign = np.sign(vector[min(max_indices, key=features.__getitem__)])
        variance_ratio = max(float(eigenvalues[index]), 0.0) / total_variance
        components.append(
            Component(
                dict(zip(features, (sign * vector).tolist())), min(variance_ratio, 1.0)
            )
        )
    return components
