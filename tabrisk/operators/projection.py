"""Principal component analysis (PCA) and Fisher's linear discriminant analysis (LDA).

Spark aggregates the means and scatter matrices, whose size depends only on the number of columns and classes. The small
eigenproblem is solved on the driver with NumPy, and the projection is applied as a column expression.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tabrisk.functions.literals import sql_double, sql_name
from tabrisk.operators.cleaning import drop_incomplete_rows
from tabrisk.runtime import collect_bounded

MAX_CLASSES = 10_000
_ZERO_TOLERANCE = 1e-12


class _Moments(NamedTuple):
    size: int
    mean: np.ndarray
    scatter: np.ndarray


def _compute_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> list[_Moments]:
    """Return the size, mean and scatter matrix of each group. The scatter of a constant column is exactly 0."""
    names = [sql_name(name) for name in columns]
    agg_exprs = {
        "mean": [f"avg(double({name}))" for name in names],
        "varies": [f"min({name}) < max({name})" for name in names],
        "covariances": [
            f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(names, 2)
        ],
    }
    array_aggs = [
        F.expr(f"array({', '.join(exprs)}) AS {name}")
        for name, exprs in agg_exprs.items()
    ]
    group_stats = (
        df.groupBy(*by).agg(count("*").alias("size"), *array_aggs).filter("size > 0")
    )
    moments = []
    for group in collect_bounded(group_stats, MAX_CLASSES, "The list of classes"):
        upper = np.zeros((len(names), len(names)))
        upper[np.triu_indices(len(names))] = group.covariances
        covariance = (upper + np.triu(upper, 1).T) * np.outer(
            group.varies, group.varies
        )
        moments.append(
            _Moments(group.size, np.array(group.mean), group.size * covariance)
        )
    return moments


def project_pca(
    df: DataFrame, columns: Sequence[str], n_components: int = 2
) -> DataFrame:
    """Project the complete rows onto the principal components of the standardised ``columns``.

    Adds ``pc1``, ``pc2``, ... and their explained variance ratios. The result is empty if all columns are constant.
    """
    complete_df = drop_incomplete_rows(df, columns)
    moments = _compute_moments(complete_df, columns)
    if not moments or not moments[0].scatter.any():
        return _empty_projection(complete_df, "pc", n_components)
    row_count, mean, scatter = moments[0]
    std = np.sqrt(np.diag(scatter) / row_count)
    std[std == 0] = 1
    variance_ratios, eigenvectors = _compute_top_eigenpairs(
        scatter / row_count / np.outer(std, std), n_components
    )
    return _project(
        complete_df,
        columns,
        mean,
        _normalise_signs(eigenvectors) / std[:, None],
        variance_ratios,
        "pc",
    )


def project_lda(
    df: DataFrame, columns: Sequence[str], label_col: str, n_components: int = 2
) -> DataFrame:
    """Project the complete rows onto the linear discriminants that best separate the classes in ``label_col``.

    Adds ``ld1``, ``ld2``, ..., each with pooled within-class variance 1. The result is empty if there are too few
    classes or the within-class scatter is singular.
    """
    complete_df = drop_incomplete_rows(df, [*columns, label_col])
    class_moments = _compute_moments(complete_df, columns, [label_col])
    row_count = sum(m.size for m in class_moments)
    if len(class_moments) <= n_components or row_count == len(class_moments):
        return _empty_projection(complete_df, "ld", n_components)
    whitening = _compute_whitening_matrix(
        sum(m.scatter for m in class_moments) / (row_count - len(class_moments))
    )
    if whitening is None:
        return _empty_projection(complete_df, "ld", n_components)
    mean = sum(m.size * m.mean for m in class_moments) / row_count
    between_scatter = sum(
        m.size * np.outer(m.mean - mean, m.mean - mean) for m in class_moments
    )
    variance_ratios, eigenvectors = _compute_top_eigenpairs(
        whitening.T @ between_scatter @ whitening, n_components
    )
    return _project(
        complete_df,
        columns,
        mean,
        _normalise_signs(whitening @ eigenvectors),
        variance_ratios,
        "ld",
    )


def _compute_whitening_matrix(covariance: np.ndarray) -> np.ndarray | None:
    """Return a matrix W such that ``W.T @ covariance @ W = I``, or None if the covariance is singular."""
    std = np.sqrt(np.diag(covariance))
    if not std.all():
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(std, std))
    return (
        eigenvectors / np.sqrt(eigenvalues) / std[:, None]
        if eigenvalues[0] > _ZERO_TOLERANCE
        else None
    )


def _compute_top_eigenpairs(
    matrix: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues as fractions of the eigenvalue sum, and their eigenvectors as columns."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    eigenvalues = eigenvalues.clip(min=0)[::-1]
    return (
        eigenvalues[:n_components] / (eigenvalues.sum() or 1),
        eigenvectors[:, ::-1][:, :n_components],
    )


def _normalise_signs(components: np.ndarray) -> np.ndarray:
    """Flip column signs so that each column's largest-magnitude weight (the first on ties) is positive."""
    magnitudes = np.abs(components)
    max_indices = (magnitudes >= magnitudes.max(axis=0) * (1 - _ZERO_TOLERANCE)).argmax(
        axis=0
    )
    return components * np.sign(components[max_indices, range(components.shape[1])])


def _project(
    df: DataFrame,
    columns: Sequence[str],
    mean: np.ndarray,
    weights: np.ndarray,
    variance_ratios: np.ndarray,
    prefix: str,
) -> DataFrame:
    centred = [
        f"({sql_name(name)} - {sql_double(centre)})"
        for name, centre in zip(columns, mean, strict=True)
    ]
    score_exprs = [
        " + ".join(f"{x} * {sql_double(w)}" for x, w in zip(centred, axis, strict=True))
        for axis in weights.T
    ]
    return df.selectExpr(
        "*",
        *[f"{expr} AS {prefix}{index}" for index, expr in enumerate(score_exprs, 1)],
        *[
            f"{sql_double(ratio)} AS variance_ratio_{index}"
            for index, ratio in enumerate(variance_ratios, 1)
        ],
    )


def _empty_projection(df: DataFrame, prefix: str, n_components: int) -> DataFrame:
    names = [
        f"{stem}{index}"
        for stem in (prefix, "variance_ratio_")
        for index in range(1, n_components + 1)
    ]
    return df.limit(0).selectExpr("*", *[f"double(NULL) AS {name}" for name in names])
