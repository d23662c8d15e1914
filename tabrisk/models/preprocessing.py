"""Feature preprocessing, fitted on training rows only.

Numeric features are imputed with the exact median and optionally standardised; categorical features are imputed with
the mode and one-hot encoded. All statistics are derived from value counts computed in a single pass over the
predictors. Grouping the counts by fold lets the same pass serve every cross-validation fold.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit

from tabrisk.credit import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    check_target_leakage,
    require_columns,
)
from tabrisk.functions.literals import sql_double, sql_name, sql_text
from tabrisk.operators.profiling import count_column_values
from tabrisk.operators.reshape import replace_non_finite_with_null
from tabrisk.operators.scaling import MAX_VOCABULARY_SIZE, Scale, one_hot_encode
from tabrisk.operators.statistics import summarize
from tabrisk.runtime import collect_bounded, materialize

# Sentinel fold number meaning that no fold is held out.
ALL_ROWS = 0


@dataclass(frozen=True)
class Predictors:
    """The numeric and categorical columns that a model may use."""

    measures: Sequence[str] = NUMERIC_COLUMNS
    coded: Sequence[str] = CATEGORICAL_COLUMNS

    def __post_init__(self):
        check_target_leakage(self.names)

    @property
    def names(self) -> list[str]:
        return [*self.measures, *self.coded]


CREDIT_PREDICTORS = Predictors()


@dataclass(frozen=True)
class NumericFeature:
    name: str
    fill: float
    scale: Scale

    @property
    def sql(self) -> str:
        """The SQL expression for the imputed and scaled value."""
        return self.scale.sql(
            f"coalesce({sql_name(self.name)}, {sql_double(self.fill)})"
        )


@dataclass(frozen=True)
class CategoricalFeature:
    """A categorical predictor and its training categories by descending frequency. Nulls are imputed with the mode.

    ``shares`` holds each category's relative frequency in the training rows after imputation.
    """

    name: str
    by_frequency: list[str]
    shares: list[float]

    @property
    def fill(self) -> str:
        return self.by_frequency[0]

    @property
    def codes(self) -> list[str]:
        return sorted(self.by_frequency)

    @property
    def sql(self) -> str:
        """The SQL expression for the imputed category."""
        return f"coalesce({sql_name(self.name)}, {sql_text(self.fill)})"


@dataclass(frozen=True)
class Preprocessor:
    """A fitted preprocessor. Predictors with no training values are dropped, and unseen categories encode as zeros."""

    measures: list[NumericFeature]
    coded: list[CategoricalFeature]

    @classmethod
    def fit(
        cls, train_df: DataFrame, predictors: Predictors = CREDIT_PREDICTORS
    ) -> "Preprocessor":
        counts_df = count_column_values(train_df, predictors.coded, predictors.measures)
        return _fit_from_counts(
            counts_df.withColumn("held_out", lit(ALL_ROWS)), predictors, [ALL_ROWS]
        )[ALL_ROWS]

    @classmethod
    def fit_folds(
        cls, df: DataFrame, num_folds: int, predictors: Predictors = CREDIT_PREDICTORS
    ) -> dict[int, "Preprocessor"]:
        """Fit one preprocessor per ``fold`` on the other folds, plus one on every row, keyed by :data:`ALL_ROWS`."""
        counts_df = count_column_values(
            df, predictors.coded, predictors.measures, by=["fold"]
        )
        exploded_df = counts_df.selectExpr(
            "*", f"explode(sequence({ALL_ROWS}, {num_folds})) AS held_out"
        ).filter("held_out != fold")
        train_counts_df = exploded_df.groupBy(
            "held_out", "feature", "code", "value"
        ).agg(F.sum("n").alias("n"))
        return _fit_from_counts(
            materialize(train_counts_df), predictors, range(ALL_ROWS, num_folds + 1)
        )

    @classmethod
    def from_document(cls, document: dict) -> "Preprocessor":
        numeric_features = [
            NumericFeature(**{**spec, "scale": Scale(**spec["scale"])})
            for spec in document["measures"]
        ]
        return cls(
            numeric_features, [CategoricalFeature(**spec) for spec in document["coded"]]
        )

    def as_document(self) -> dict:
        return {"feature_names": self.feature_names, **asdict(self)}

    def unscaled(self) -> "Preprocessor":
        """Return a copy that leaves numeric features in their original units."""
        return replace(
            self,
            measures=[replace(numeric, scale=Scale()) for numeric in self.measures],
        )

    @property
    def columns(self) -> list[str]:
        """The names of the predictor columns in use."""
        return [feature.name for feature in (*self.measures, *self.coded)]

    @property
    def fill_values(self) -> dict[str, str]:
        """The imputation value of each predictor, as a string."""
        numeric_fills = {
            numeric.name: repr(numeric.fill).removesuffix(".0")
            for numeric in self.measures
        }
        return numeric_fills | {
            categorical.name: categorical.fill for categorical in self.coded
        }

    @property
    def feature_names(self) -> list[str]:
        """The name of each feature, such as ``age_years`` or ``purpose_A43``."""
        indicator_names = [
            f"{categorical.name}_{category}"
            for categorical in self.coded
            for category in categorical.codes
        ]
        return [numeric.name for numeric in self.measures] + indicator_names

    def inputs(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with non-finite values replaced by null. Raise if a predictor column is missing."""
        require_columns(df, self.columns)
        return replace_non_finite_with_null(df)

    def transform(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add the features as an array of doubles."""
        numeric_array = expr(
            f"array({', '.join(numeric.sql for numeric in self.measures)})"
        )
        one_hot_arrays = [
            one_hot_encode(categorical.sql, categorical.codes, "double")
            for categorical in self.coded
        ]
        return self.inputs(df).withColumn(
            output_col, concat(numeric_array, *one_hot_arrays)
        )


def _fit_from_counts(
    counts_df: DataFrame, predictors: Predictors, held_out_folds: Sequence[int]
) -> dict[int, Preprocessor]:
    """Fit one preprocessor for each ``held_out`` fold from materialised value counts."""
    keys = ["held_out", "feature"]
    numeric_stats_df = summarize(counts_df.filter("value IS NOT NULL"), keys).select(
        *keys, "n", "mean", "median", "variance"
    )
    numeric_stats = {
        (row.held_out, row.feature): row for row in numeric_stats_df.collect()
    }
    null_counts, category_counts = {}, {}
    for row in collect_bounded(
        counts_df.filter("value IS NULL"),
        MAX_VOCABULARY_SIZE * len(held_out_folds),
        "The vocabulary",
    ):
        if row.code is None:
            null_counts[row.held_out, row.feature] = row.n
        else:
            category_counts.setdefault((row.held_out, row.feature), {})[
                row.code
            ] = row.n
    return {
        fold: Preprocessor(
            [
                _fit_numeric_feature(
                    numeric_stats[fold, name], null_counts.get((fold, name), 0)
                )
                for name in predictors.measures
                if (fold, name) in numeric_stats
            ],
            [
                _fit_categorical_feature(
                    name, category_counts[fold, name], null_counts.get((fold, name), 0)
                )
                for name in predictors.coded
                if (fold, name) in category_counts
            ],
        )
        for fold in held_out_folds
    }


def _fit_numeric_feature(stats: Row, null_count: int) -> NumericFeature:
    """Fit a numeric feature, scaled by its mean and population standard deviation after median imputation."""
    row_count = stats.n + null_count
    shift = stats.median - stats.mean
    sum_squares = (stats.variance or 0.0) * (
        stats.n - 1
    ) + shift * shift * stats.n * null_count / row_count
    return NumericFeature(
        stats.feature,
        stats.median,
        Scale(
            stats.mean + shift * null_count / row_count,
            math.sqrt(sum_squares / row_count) or 1.0,
        ),
    )


def _fit_categorical_feature(
    name: str, counts: dict[str, int], null_count: int
) -> CategoricalFeature:
    categories = sorted(counts, key=lambda category: (-counts[category], category))
    row_count = sum(counts.values()) + null_count
    return CategoricalFeature(
        name,
        categories,
        [
            (counts[category] + null_count * (category == categories[0])) / row_count
            for category in categories
        ],
    )
