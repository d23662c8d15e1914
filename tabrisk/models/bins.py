"""Split candidates for all tree learners: quantile bins for numeric features and one bin per category."""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tabrisk.models.additive import ModelInput
from tabrisk.models.preprocessing import Preprocessor
from tabrisk.models.training_set import TrainingSet
from tabrisk.operators.statistics import compute_quantile_bin_edges

DEFAULT_NUM_BINS = 64

# Sentinel bin index for categories not seen in training. Every split routes it to the left child.
UNSEEN_BIN = -1


class FeatureBins:
    """The bins of all predictors, indexed consecutively across predictors.

    Each bin also defines a split that routes the bins from itself through its ``last`` to the right child. ``tests``
    expresses that split as a model input and a threshold; ``predictor`` and ``feature`` map each bin to the index of
    its source column and of its encoded feature.
    """

    def __init__(self, preprocessor: Preprocessor, edges: dict[str, list[float]]):
        self.columns = preprocessor.columns
        self.fill_values = preprocessor.fill_values
        self.edges = edges
        self.codes = {
            categorical.name: categorical.codes for categorical in preprocessor.coded
        }
        numeric_columns = [numeric.name for numeric in preprocessor.measures]
        self.tests = [
            (ModelInput(name), edge)
            for name in numeric_columns
            for edge in (-math.inf, *edges[name])
        ]
        self.tests += [
            (ModelInput(name, code), 0.5)
            for name, codes in self.codes.items()
            for code in codes
        ]
        self.features = list(
            dict.fromkeys(model_input for model_input, _ in self.tests)
        )
        feature_indices = {
            model_input: index for index, model_input in enumerate(self.features)
        }
        self.feature = np.array(
            [feature_indices[model_input] for model_input, _ in self.tests], int
        )
        self.predictor = np.array(
            [self.columns.index(model_input.feature) for model_input, _ in self.tests],
            int,
        )
        self.last = np.searchsorted(self.feature, self.feature, "right") - 1

    def of_column(self, name: str, values: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the bin index of each value of one predictor, imputing nulls with its fill value."""
        offset = np.searchsorted(self.predictor, self.columns.index(name))
        fill_value = self.fill_values[name]
        if name in self.edges:
            numeric_values = (
                pc.cast(values, pa.float64(), safe=False)
                .fill_null(float(fill_value))
                .to_numpy()
            )
            return offset + np.searchsorted(self.edges[name], numeric_values)
        code_indices = pc.index_in(
            values.cast(pa.string()).fill_null(fill_value), pa.array(self.codes[name])
        )
        return pc.add(code_indices, offset).fill_null(UNSEEN_BIN).to_numpy()

    def of(self, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return a rows-by-predictors matrix of bin indices, downcast to a small dtype for CPU cache efficiency."""
        binned = np.array(
            [self.of_column(name, batch[name]) for name in self.columns], np.int32
        ).T
        dtype_bound = (
            -len(self.tests) if (binned == UNSEEN_BIN).any() else len(self.tests)
        )
        return binned.astype(np.min_scalar_type(dtype_bound), order="C")


def fit_bins(
    training_sets: Sequence[TrainingSet], num_bins: int = DEFAULT_NUM_BINS
) -> list[FeatureBins]:
    """Fit bins for each training set from its own rows only, with at most ``num_bins`` per numeric feature."""
    edges_by_set = [
        {numeric.name: [] for numeric in training_set.preprocessor.measures}
        for training_set in training_sets
    ]
    if numeric_columns := sorted(set().union(*edges_by_set)):
        tagged_dfs = [
            training_set.examples.select(lit(index).alias("sample"), *numeric_columns)
            for index, training_set in enumerate(training_sets)
        ]
        for row in compute_quantile_bin_edges(
            reduce(DataFrame.union, tagged_dfs), numeric_columns, num_bins, ["sample"]
        ).collect():
            edges_by_set[row.sample][row.feature] = row.edges
    return [
        FeatureBins(training_set.preprocessor, edges)
        for training_set, edges in zip(training_sets, edges_by_set, strict=True)
    ]
