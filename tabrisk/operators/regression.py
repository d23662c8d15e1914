"""Ordinary least squares regression over a table with one observation per row."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tabrisk.functions.literals import sql_double, sql_name
from tabrisk.operators.cleaning import drop_incomplete_rows
from tabrisk.runtime import get_parallelism

MAX_MERGE_TASKS = 64

# Unit-norm columns are treated as linearly dependent when their smallest singular value is below this.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. All values except ``equations`` (the row count) are None without a unique solution."""

    equations: int
    weights: dict[str, float | None]
    intercept: float | None = None
    residual_norm: float | None = None

    def prediction(self) -> Column:
        if self.intercept is None:
            return F.expr("double(NULL)")
        terms = [
            f"{sql_double(weight)} * {sql_name(name)}"
            for name, weight in self.weights.items()
        ]
        return F.expr(" + ".join([sql_double(self.intercept), *terms]))


def fit_simple_regression(df: DataFrame, target: str, predictor: str) -> LinearFit:
    """Regress ``target`` on a single predictor over the complete rows, in one aggregation."""
    points = drop_incomplete_rows(df, [predictor, target]).select(
        col(predictor).alias("x"), col(target).alias("y")
    )
    residual_norm_sql = (
        "sqrt(greatest(regr_syy(y, x) - regr_slope(y, x) * regr_sxy(y, x), 0))"
    )
    stats = points.selectExpr(
        "count(*)",
        "min(x) < max(x)",
        "regr_slope(y, x)",
        "regr_intercept(y, x)",
        residual_norm_sql,
    )
    row_count, has_variance, slope, intercept, residual_norm = stats.first()
    if not has_variance:
        return LinearFit(row_count, {predictor: None})
    return LinearFit(row_count, {predictor: slope}, intercept, residual_norm)


def fit_least_squares(
    df: DataFrame, target: str, predictors: Sequence[str], intercept: bool = True
) -> LinearFit:
    """Regress ``target`` on ``predictors`` over the complete rows using tall-skinny QR (Demmel et al., 2012).

    Each task reduces its partition to a small triangular R factor, and the factors are merged the same way. Unlike the
    normal equations, this does not square the condition number, so it stays accurate for strongly correlated columns.
    """
    columns = [*predictors, target]
    complete_df = drop_incomplete_rows(df, columns)
    row_count, *min_values = complete_df.agg(
        count("*"), *[F.min(sql_name(name)) for name in columns]
    ).first()
    null_fit = LinearFit(row_count, dict.fromkeys(predictors))
    num_params = len(predictors) + intercept
    if row_count < num_params:
        return null_fit

    # Subtracting the minimum avoids precision loss from large offsets and makes constant columns exactly 0.
    shifts = np.array(min_values, dtype=float) * intercept
    exprs = ["1D"] * intercept + [
        f"{sql_name(name)} - {sql_double(shift)}"
        for name, shift in zip(columns, shifts, strict=True)
    ]
    r_factor = _compute_r_factor(
        complete_df.selectExpr(
            *[f"{expr} AS c{index}" for index, expr in enumerate(exprs)]
        )
    )
    lhs = r_factor[:num_params, :num_params]
    rhs = r_factor[:, num_params]
    column_norms = np.linalg.norm(lhs, axis=0)
    if (
        not column_norms.all()
        or np.linalg.matrix_rank(lhs / column_norms, tol=_RANK_TOLERANCE) < num_params
    ):
        return null_fit
    solution = np.linalg.solve(lhs, rhs[:num_params])
    weights = solution[intercept:]
    fitted_intercept = (
        solution[0] + shifts[-1] - weights @ shifts[:-1] if intercept else 0.0
    )
    residual_norm = np.linalg.norm(rhs[num_params:])
    return LinearFit(
        row_count,
        dict(zip(predictors, weights.tolist(), strict=True)),
        float(fitted_intercept),
        float(residual_norm),
    )


def _compute_r_factor(matrix: DataFrame) -> np.ndarray:
    """Return the QR decomposition's R factor for a table of doubles, collecting at most one factor per merge task."""
    num_tasks = min(get_parallelism(matrix.sparkSession), MAX_MERGE_TASKS)
    merged = (
        matrix.mapInArrow(_reduce_to_r_factor, matrix.schema)
        .repartition(num_tasks)
        .mapInArrow(_reduce_to_r_factor, matrix.schema)
    )
    return np.linalg.qr(np.array(merged.collect()), mode="r")


def _reduce_to_r_factor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    r_factors, schema = [], None
    for batch in batches:
        block = np.column_stack([column.to_numpy() for column in batch.columns])
        r_factors = [np.linalg.qr(np.vstack([*r_factors, block]), mode="r")]
        schema = batch.schema
    for r_factor in r_factors:
        yield pa.RecordBatch.from_arrays(list(r_factor.T), schema=schema)
