"""Common interfaces for learners and models, and an adapter for Spark ML classifiers."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Protocol

from pyspark.ml import Estimator
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabrisk.credit import LABEL_COLUMN, PROBABILITY_COLUMN
from tabrisk.errors import ModelError
from tabrisk.models.additive import AdditiveModel
from tabrisk.models.preprocessing import Preprocessor
from tabrisk.models.training_set import FEATURES_COL, TrainingSet, add_feature_vector


class RiskModel(Protocol):
    """A fitted model that exposes its predictor ``columns`` and the importance of each encoded feature."""

    columns: list[str]
    importances: Mapping[str, float]
    importance_type: str

    def score(self, df: DataFrame) -> DataFrame:
        """Add a column with the probability of bad risk."""

    def explainer(self) -> AdditiveModel:
        """Return an equivalent additive model, or raise ``ModelError`` with the reason if there is none."""


class Learner(Protocol):
    """A model family configured with one set of hyperparameters."""

    name: str
    settings: Mapping[str, object]

    def fit(self, training_set: TrainingSet) -> RiskModel:
        """Fit a model on the training set."""


def get_hyperparameters(learner: Learner, unless_default: Sequence[str] = ()) -> dict:
    """Return the learner's fields, omitting those in ``unless_default`` that have their default value."""
    defaults = {name: getattr(type(learner), name) for name in unless_default}
    return {
        name: value
        for name, value in asdict(learner).items()
        if name not in defaults or value != defaults[name]
    }


@dataclass(frozen=True)
class SparkModel:
    """Wrapper for a fitted Spark ML model that predicts the probability of class 1."""

    preprocessor: Preprocessor
    fitted: ProbabilisticClassificationModel

    importance_type = "impurity_importance"

    @property
    def columns(self) -> list[str]:
        return self.preprocessor.columns

    @property
    def importances(self) -> dict[str, float]:
        feature_importances = getattr(self.fitted, "featureImportances", None)
        if feature_importances is None:
            return {}
        return dict(
            zip(
                self.preprocessor.feature_names,
                feature_importances.toArray().tolist(),
                strict=True,
            )
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a column with the probability of bad risk."""
        output_columns = {
            "predictionCol": "",
            "rawPredictionCol": "",
            "probabilityCol": "_output",
        }
        param_map = {
            self.fitted.getParam(name): column
            for name, column in output_columns.items()
        }
        scored_df = self.fitted.transform(
            add_feature_vector(df, self.preprocessor), param_map
        )
        return scored_df.withColumn(
            PROBABILITY_COLUMN, vector_to_array(col("_output"))[1]
        ).drop(FEATURES_COL, "_output")

    def explainer(self) -> AdditiveModel:
        raise ModelError(f"A {type(self.fitted).__name__} cannot be explained")


@dataclass(frozen=True)
class SparkClassifier:
    """Learner that wraps any probabilistic Spark ML classifier."""

    estimator: Estimator
    scaled: bool = True

    @property
    def name(self) -> str:
        return type(self.estimator).__name__

    @property
    def settings(self) -> dict:
        return {
            param.name: value
            for param, value in self.estimator.extractParamMap().items()
        }

    def fit(self, training_set: TrainingSet) -> SparkModel:
        fitted = (
            self.estimator.copy()
            .setFeaturesCol(FEATURES_COL)
            .setLabelCol(LABEL_COLUMN)
            .fit(training_set.vectors(self.scaled))
        )
        return SparkModel(
            (
                training_set.preprocessor
                if self.scaled
                else training_set.preprocessor.unscaled()
            ),
            fitted,
        )


def top_features(model: RiskModel, top_n: int = 20) -> list[dict]:
    """Return the ``top_n`` features ranked by importance rounded to six decimals, breaking ties by name."""
    ranked = sorted(
        (-round(importance, 6), name) for name, importance in model.importances.items()
    )
    return [
        {
            "place": rank,
            "feature": name,
            "importance": abs(negated_importance),
            "importance_type": model.importance_type,
        }
        for rank, (negated_importance, name) in enumerate(ranked[:top_n], 1)
    ]
