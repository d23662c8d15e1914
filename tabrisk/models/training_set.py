"""Labelled training data and the preprocessor fitted on it."""

import math
import threading
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct, when

from tabrisk.credit import LABEL_COLUMN, class_sizes
from tabrisk.functions.vectors import to_list_array
from tabrisk.models.preprocessing import (
    ALL_ROWS,
    CREDIT_PREDICTORS,
    CategoricalFeature,
    Predictors,
    Preprocessor,
)
from tabrisk.runtime import materialize, repartition_deterministically

FEATURES_COL = "_features"
CLASS_WEIGHT_COL = "_balancing_weight"

# Returns each category's non-zero (index, value) pairs, sorted by index. Categories are in descending frequency order.
CategoryEncoder = Callable[[CategoricalFeature], list[list[tuple[int, float]]]]


def one_hot(field: CategoricalFeature) -> list[list[tuple[int, float]]]:
    """Encode each category as a single indicator, indexed in sorted category order."""
    category_indices = {category: index for index, category in enumerate(field.codes)}
    return [[(category_indices[category], 1.0)] for category in field.by_frequency]


def add_feature_vector(
    df: DataFrame, preprocessor: Preprocessor, encoder: CategoryEncoder = one_hot
) -> DataFrame:
    """Add the features as a sparse Spark ML vector, so that row size does not grow with the number of rare categories."""
    num_numeric = vector_size = len(preprocessor.measures)
    # Vectors are concatenated from precomputed segments, one per category. Segment 0 is empty, for unseen categories.
    indices, values, vocabularies = [[]], [[]], []
    for categorical in preprocessor.coded:
        encodings = encoder(categorical)
        vocabularies.append((len(indices), pa.array(categorical.by_frequency)))
        indices += [
            [vector_size + index for index, _ in entries] for entries in encodings
        ]
        values += [[value for _, value in entries] for entries in encodings]
        vector_size += max(
            (index + 1 for entries in encodings for index, _ in entries), default=0
        )
    category_segments = pa.array(indices, pa.list_(pa.int32())), pa.array(
        values, pa.list_(pa.float64())
    )

    @arrow_udf(VectorUDT())
    def encode(rows: pa.Array) -> pa.Array:
        columns, num_rows = rows.flatten(), len(rows)
        numeric_values = np.array(
            [column.to_numpy() for column in columns[:num_numeric]], float
        ).ravel()
        segment_ids = [
            *len(category_segments[0])
            + np.arange(len(numeric_values)).reshape(num_numeric, num_rows)
        ]
        for (offset, categories), column in zip(
            vocabularies, columns[num_numeric:], strict=True
        ):
            segment_ids.append(
                pc.add(pc.index_in(column.cast(pa.string()), categories), offset)
                .fill_null(0)
                .to_numpy()
            )
        vector_fields = [
            np.zeros(num_rows, np.int8),
            np.full(num_rows, vector_size, np.int32),
        ]
        for categorical_part, numeric_part in zip(
            category_segments,
            (np.arange(num_numeric, dtype=np.int32).repeat(num_rows), numeric_values),
        ):
            segments = pa.concat_arrays(
                [
                    categorical_part,
                    to_list_array(numeric_part, np.ones(len(numeric_values), int)),
                ]
            )
            segments = segments.take(np.array(segment_ids, int).T.ravel())
            vector_fields.append(
                to_list_array(
                    segments.flatten(),
                    segments.value_lengths()
                    .to_numpy()
                    .reshape(num_rows, -1)
                    .sum(axis=1),
                )
            )
        return pa.StructArray.from_arrays(
            vector_fields, ["type", "size", "indices", "values"]
        )

    imputed_cols = [
        expr(feature.sql) for feature in (*preprocessor.measures, *preprocessor.coded)
    ]
    return preprocessor.inputs(df).withColumn(
        FEATURES_COL, encode(struct(*imputed_cols))
    )


class TrainingSet:
    """Training data shared across model fits. ``pool`` holds all ``rows``; ``examples`` excludes any held-out fold.

    Both classes must be present.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        preprocessor: Preprocessor,
        held_out: int | None = None,
    ):
        self.keys = list(keys)
        self.preprocessor = preprocessor
        self.held_out = held_out or ALL_ROWS
        self.pool = rows.withColumn("fold", lit(1)) if held_out is None else rows
        self.examples = (
            rows if held_out is None else rows.filter(col("fold") != held_out)
        )
        self.class_sizes = class_sizes(self.examples)
        self.size = sum(self.class_sizes.values())
        self.balancing_weights = tuple(
            self.size / (2 * self.class_sizes[label]) for label in (0, 1)
        )
        self.log_odds = math.log(self.class_sizes[1] / self.class_sizes[0])
        self._vectors: dict[tuple[bool, CategoryEncoder], DataFrame] = {}
        self._lock = threading.Lock()

    @classmethod
    def of(
        cls,
        examples_df: DataFrame,
        keys: Sequence[str],
        predictors: Predictors = CREDIT_PREDICTORS,
    ) -> "TrainingSet":
        """Create a training set with a preprocessor fitted on all of ``examples_df``."""
        return cls(examples_df, keys, Preprocessor.fit(examples_df, predictors))

    def vectors(self, scaled: bool, encoder: CategoryEncoder = one_hot) -> DataFrame:
        """Return the feature vectors, labels and class weights for Spark ML, materialised on first use."""
        with self._lock:
            if (scaled, encoder) not in self._vectors:
                preprocessor = (
                    self.preprocessor if scaled else self.preprocessor.unscaled()
                )
                good_weight, bad_weight = self.balancing_weights
                encoded_df = add_feature_vector(
                    repartition_deterministically(self.examples, self.keys, self.size),
                    preprocessor,
                    encoder,
                )
                weight_col = (
                    when(col(LABEL_COLUMN) == 1, bad_weight)
                    .otherwise(good_weight)
                    .alias(CLASS_WEIGHT_COL)
                )
                self._vectors[scaled, encoder] = materialize(
                    encoded_df.select(FEATURES_COL, LABEL_COLUMN, weight_col)
                )
        return self._vectors[scaled, encoder]
