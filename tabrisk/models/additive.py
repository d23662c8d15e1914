"""Additive models, whose output decomposes into a base value plus one contribution per input.

The model's terms are broadcast after a size check. Scoring and explanation are column expressions that need no
shuffle, so they also work on streaming DataFrames.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from tabrisk.credit import PROBABILITY_COLUMN, require_columns
from tabrisk.functions.literals import sql_double, sql_name, sql_text
from tabrisk.functions.vectors import to_list_array, to_matrix
from tabrisk.models.shapley import sigmoid
from tabrisk.runtime import broadcast_object

# Units of a model's margin and of the contributions to it.
LOG_ODDS, SHARE = "log-odds", "probability"
DIRECTION = "positive raises the risk"

# Contributions with an absolute value at or below this tolerance are not reported as factors.
CONTRIBUTION_TOLERANCE = 1e-8

_FACTORS_TYPE = "array<struct<input:int, contribution:double, is_set:boolean>>"


class ModelInput(NamedTuple):
    """A numeric feature or, if ``code`` is set, the one-hot indicator for that category of a categorical feature."""

    feature: str
    code: str | None = None

    @property
    def name(self) -> str:
        return self.feature if self.code is None else f"{self.feature}_{self.code}"


class AdditiveTerms(Protocol):
    """Executor-side model evaluation. Batches have one row per model input and one column per applicant."""

    base_value: float

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Return the margin for each applicant."""

    def explain(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the margins and each input's contribution to them."""


def _margins_to_probabilities(margins: np.ndarray, unit: str) -> np.ndarray:
    return sigmoid(margins) if unit == LOG_ODDS else margins.clip(0, 1)


def _compute_contributions(
    terms: AdditiveTerms, inputs: np.ndarray, unit: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-row probabilities and contributions; raise unless the contributions reproduce margin and probability."""
    margins, contributions = terms.explain(inputs)
    reconstructed = terms.base_value + contributions.sum(axis=0)
    probabilities = _margins_to_probabilities(margins, unit)
    if not np.allclose(
        [reconstructed, _margins_to_probabilities(reconstructed, unit)],
        [margins, probabilities],
        rtol=1e-9,
        atol=1e-7,
    ):
        raise ArithmeticError("Contributions do not add up to the model's margin")
    return probabilities, contributions.T


class AdditiveModel(ABC):
    """Base class for additive models. ``inputs`` are sorted by name, and ``fill_values`` impute missing predictors."""

    inputs: Sequence[ModelInput]
    fill_values: Mapping[str, str]
    base_value: float
    unit: str

    @abstractmethod
    def terms(self, explaining: bool) -> AdditiveTerms:
        """Return the terms that tasks need for scoring and, if ``explaining`` is set, for explanations."""

    @property
    def columns(self) -> list[str]:
        return list(self.fill_values)

    def explainer(self) -> "AdditiveModel":
        """Return this model, which is already additive."""
        return self

    def score(self, df: DataFrame) -> DataFrame:
        """Add a column with the probability of bad risk."""
        unit = self.unit

        def predict_probability(terms: AdditiveTerms, inputs: np.ndarray) -> pa.Array:
            return pa.array(_margins_to_probabilities(terms.margins(inputs), unit))

        return df.withColumn(
            PROBABILITY_COLUMN,
            self._per_row(df, predict_probability, "double", explaining=False),
        )

    def with_contributions(self, df: DataFrame) -> DataFrame:
        """Add a ``contributions`` column with the exact Shapley value of each of :attr:`inputs`."""
        unit = self.unit
        contributions_col = self._per_row(
            df,
            lambda terms, inputs: _matrix_to_list_array(
                _compute_contributions(terms, inputs, unit)[1]
            ),
            "array<double>",
        )
        return df.withColumn("contributions", contributions_col)

    def with_factors(
        self, df: DataFrame, top_n: int, include_contributions: bool = False
    ) -> DataFrame:
        """Add the probability and the ``top_n`` risk factors and protective factors, breaking ties by name.

        Each factor holds the ``input`` index, its ``contribution`` and ``is_set``, which is true for a non-zero input.
        If ``include_contributions`` is set, the full ``contributions`` array is added as well.
        """
        unit, output_types = self.unit, {
            PROBABILITY_COLUMN: "double",
            "risk_factors": _FACTORS_TYPE,
            "protective_factors": _FACTORS_TYPE,
        }
        output_types |= (
            {"contributions": "array<double>"} if include_contributions else {}
        )

        def explain_batch(terms: AdditiveTerms, inputs: np.ndarray) -> pa.Array:
            probabilities, contributions = _compute_contributions(terms, inputs, unit)
            fields = [
                probabilities,
                *(
                    _top_contributors(contributions, inputs.T, sign, top_n)
                    for sign in (1, -1)
                ),
            ]
            return pa.StructArray.from_arrays(
                (
                    [*fields, _matrix_to_list_array(contributions)]
                    if include_contributions
                    else fields
                ),
                list(output_types),
            )

        schema = ", ".join(map(" ".join, output_types.items()))
        explained_df = df.withColumn(
            "_explanation", self._per_row(df, explain_batch, schema)
        )
        return explained_df.withColumns(
            {name: col("_explanation")[name] for name in output_types}
        ).drop("_explanation")

    def mean_absolute_contributions(self, df: DataFrame) -> dict[ModelInput, float]:
        """Return each input's mean absolute contribution, aggregated from per-batch sums; empty if ``df`` has no rows."""
        unit = self.unit
        encoded_col, explain = self._on_numbers(
            df,
            lambda terms, inputs: _compute_contributions(terms, inputs, unit)[1],
            True,
        )

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums = np.abs(explain(batch.column(0))).sum(axis=0)
                yield pa.record_batch(
                    {
                        "at": np.arange(len(sums)),
                        "total": sums,
                        "n": np.full(len(sums), len(batch)),
                    }
                )

        partial_sums_df = df.select(encoded_col.alias("numbers")).mapInArrow(
            compute_partial_sums, "at bigint, total double, n bigint"
        )
        return {
            self.inputs[index]: mean
            for index, mean in partial_sums_df.groupBy("at")
            .agg(F.sum("total") / F.sum("n"))
            .collect()
        }

    def _per_row(
        self,
        df: DataFrame,
        batch_fn: Callable,
        result_type: str,
        explaining: bool = True,
    ) -> Column:
        encoded_col, apply_model = self._on_numbers(df, batch_fn, explaining)
        return arrow_udf(apply_model, result_type)(encoded_col)

    def _on_numbers(
        self, df: DataFrame, batch_fn: Callable, explaining: bool
    ) -> tuple[Column, Callable]:
        """Return the encoded predictor column and a function that calls ``batch_fn(terms, inputs)`` on a batch of it.

        Categories are encoded as their position among the model's codes, which transfers far less data than strings
        or one-hot indicators.
        """
        require_columns(df, self.columns)
        codes_by_column = {
            name: [
                model_input.code
                for model_input in self.inputs
                if model_input.feature == name
            ]
            for name in self.columns
        }
        position_by_code = {
            (name, code): position
            for name, codes in codes_by_column.items()
            for position, code in enumerate(codes, 1)
        }
        column_indices = [
            self.columns.index(model_input.feature) for model_input in self.inputs
        ]
        positions = np.array(
            [
                0 if model_input.code is None else position_by_code[model_input]
                for model_input in self.inputs
            ]
        )
        broadcast_terms = broadcast_object(df.sparkSession, self.terms(explaining))

        def apply_model(batch: pa.Array) -> pa.Array:
            values = np.ascontiguousarray(to_matrix(batch).T)[column_indices]
            return batch_fn(
                broadcast_terms.value,
                np.where(positions[:, None] > 0, values == positions[:, None], values),
            )

        encoded_exprs = [
            _encode_predictor_sql(name, fill_value, codes_by_column[name])
            for name, fill_value in self.fill_values.items()
        ]
        return expr(f"array({', '.join(encoded_exprs)})"), apply_model


def _encode_predictor_sql(
    name: str, fill_value: str, codes: Sequence[str | None]
) -> str:
    """Build SQL that imputes and encodes a predictor as its numeric value or 1-based position in ``codes``, else 0."""
    if not codes:
        return "0D"
    if codes == [None]:
        return f"coalesce(nanvl(double({sql_name(name)}), NULL), {sql_double(float(fill_value))})"
    imputed_expr = f"coalesce({sql_name(name)}, {sql_text(fill_value)})"
    return f"double(array_position(array({', '.join(map(sql_text, codes))}), {imputed_expr}))"


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _top_contributors(
    contributions: np.ndarray, inputs: np.ndarray, sign: int, top_n: int
) -> pa.ListArray:
    """Return each row's ``top_n`` contributors with the given ``sign``. Inputs are sorted by name, which breaks ties."""
    top_indices = np.argsort(-sign * contributions, axis=1, kind="stable")[:, :top_n]
    top_values = np.take_along_axis(contributions, top_indices, axis=1)
    above_tolerance = sign * top_values > CONTRIBUTION_TOLERANCE
    fields = [
        top_indices[above_tolerance].astype(np.int32),
        top_values[above_tolerance],
        np.take_along_axis(inputs, top_indices, axis=1)[above_tolerance] != 0,
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["input", "contribution", "is_set"]),
        above_tolerance.sum(axis=1),
    )
