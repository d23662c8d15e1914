"""L2-regularised logistic regression on standardised numeric and one-hot encoded features, fitted with Spark ML.

A categorical feature's indicators sum to 1 on every row, so they are collinear with the intercept and only the penalty
identifies their common offset. The objective flattens in that direction as rows are added, which costs the optimiser
hundreds of iterations. At the optimum each categorical feature's weights sum to 0, so the model is fitted on
orthonormal contrasts, which span exactly that subspace and leave the penalty unchanged.
"""

import math
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabrisk.credit import LABEL_COLUMN, PROBABILITY_COLUMN
from tabrisk.functions.literals import sql_double, sql_map
from tabrisk.models.additive import LOG_ODDS, AdditiveModel, ModelInput
from tabrisk.models.preprocessing import CategoricalFeature, Preprocessor
from tabrisk.models.training_set import CLASS_WEIGHT_COL, FEATURES_COL, TrainingSet


class _LinearTerms(NamedTuple):
    """Linear model terms. Each input contributes its slope times its deviation from the training mean."""

    base_value: float
    slopes: np.ndarray
    means: np.ndarray

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        return (
            self.base_value
            - self.slopes @ self.means
            + (self.slopes[:, None] * inputs).cumsum(axis=0)[-1]
        )

    def explain(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.margins(inputs), self.slopes[:, None] * (
            inputs - self.means[:, None]
        )


@dataclass(frozen=True)
class LinearModel(AdditiveModel):
    """A fitted intercept and weights by feature name. Scoring uses a column expression rather than feature vectors."""

    preprocessor: Preprocessor
    intercept: float
    weights: dict[str, float]

    importance_type = "absolute_coefficient"
    unit = LOG_ODDS

    @property
    def fill_values(self) -> dict[str, str]:
        return self.preprocessor.fill_values

    @cached_property
    def _lines(self) -> dict[ModelInput, tuple[float, float]]:
        """Each input's coefficient in its original units, and its training mean."""
        slopes_and_means = {}
        for numeric in self.preprocessor.measures:
            slopes_and_means[ModelInput(numeric.name)] = (
                self.weights[numeric.name] / numeric.scale.unit,
                numeric.scale.origin,
            )
        for categorical in self.preprocessor.coded:
            for category, frequency in zip(
                categorical.by_frequency, categorical.shares, strict=True
            ):
                slopes_and_means[ModelInput(categorical.name, category)] = (
                    self.weights[f"{categorical.name}_{category}"],
                    frequency,
                )
        return slopes_and_means

    @cached_property
    def inputs(self) -> list[ModelInput]:
        return sorted(self._lines, key=lambda model_input: model_input.name)

    @property
    def base_value(self) -> float:
        """The log-odds at the training means, where every standardised numeric feature is 0."""
        indicator_terms = (
            term
            for model_input, term in self._lines.items()
            if model_input.code is not None
        )
        return self.intercept + sum(
            weight * frequency for weight, frequency in indicator_terms
        )

    def terms(self, explaining: bool) -> _LinearTerms:
        return _LinearTerms(
            self.base_value,
            *np.array([self._lines[model_input] for model_input in self.inputs]).T,
        )

    @property
    def importances(self) -> dict[str, float]:
        return {name: abs(weight) for name, weight in self.weights.items()}

    def score(self, df: DataFrame) -> DataFrame:
        """Add a column with the predicted probability of bad credit risk."""
        terms = [sql_double(self.intercept)]
        terms += [
            f"{sql_double(self.weights[numeric.name])} * {numeric.sql}"
            for numeric in self.preprocessor.measures
        ]
        for categorical in self.preprocessor.coded:
            weights = {
                category: self.weights[f"{categorical.name}_{category}"]
                for category in categorical.by_frequency
            }
            terms.append(
                f"coalesce(try_element_at({sql_map(weights, 'double')}, {categorical.sql}), 0)"
            )
        return self.preprocessor.inputs(df).withColumn(
            PROBABILITY_COLUMN, expr(f"1 / (1 + exp(-({' + '.join(terms)})))")
        )


@dataclass(frozen=True)
class LogisticRegressionLearner:
    """Fits a logistic regression by minimising half the squared L2 norm of the weights plus ``C`` times the total log loss."""

    C: float = 1.0
    class_weight: str = "none"

    name = "logistic_regression"

    @property
    def settings(self) -> dict:
        return asdict(self)

    def fit(self, training_set: TrainingSet) -> LinearModel:
        reg_param = 1 / (self.C * training_set.size)
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, tol=1e-15, maxIter=2000
        )
        if self.class_weight == "balanced":
            estimator.setWeightCol(CLASS_WEIGHT_COL)
        spark_model = (
            estimator.setFeaturesCol(FEATURES_COL)
            .setLabelCol(LABEL_COLUMN)
            .fit(training_set.vectors(True, _build_contrasts))
        )

        preprocessor = training_set.preprocessor
        coefficients = iter(spark_model.coefficients.toArray().tolist())
        weights = {
            numeric.name: next(coefficients) for numeric in preprocessor.measures
        }
        for categorical in preprocessor.coded:
            contrast_weights = [
                next(coefficients) for _ in categorical.by_frequency[1:]
            ]
            for category, entries in zip(
                categorical.by_frequency, _build_contrasts(categorical), strict=True
            ):
                weights[f"{categorical.name}_{category}"] = math.fsum(
                    contrast_weights[index] * value for index, value in entries
                )
        return LinearModel(preprocessor, spark_model.intercept, weights)


def _build_contrasts(field: CategoricalFeature) -> list[list[tuple[int, float]]]:
    """Build sparse orthonormal contrasts, each comparing two adjacent ranges of the frequency-ranked categories.

    Categories are bucketed into tiers of similar frequency. Each tier is contrasted with all more frequent tiers, then
    recursively bisected. This keeps frequent categories from masking rare ones, which would slow convergence.
    """
    tiers = [math.frexp(frequency)[1] for frequency in field.shares]
    boundaries = [
        rank for rank in range(1, len(tiers)) if tiers[rank] != tiers[rank - 1]
    ] + [len(tiers)]
    splits = [(0, *tier) for tier in pairwise(boundaries)]
    pending_ranges = list(pairwise([0, *boundaries]))
    while pending_ranges:
        start, stop = pending_ranges.pop()
        if (middle := (start + stop) // 2) > start:
            splits.append((start, middle, stop))
            pending_ranges += [(start, middle), (middle, stop)]
    entries = [[] for _ in tiers]
    for index, (start, middle, stop) in enumerate(splits):
        norm = math.sqrt(1 / (middle - start) + 1 / (stop - middle))
        for rank in range(start, stop):
            entries[rank].append(
                (index, 1 / (middle - (start if rank < middle else stop)) / norm)
            )
    return entries
