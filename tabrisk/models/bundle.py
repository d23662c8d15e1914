"""Model persistence.

Training publishes a *bundle*; a model may also be deployed as the tables ``saved_model`` and ``tree_nodes``. Both load
as a :class:`ModelBundle`, and both are rejected if incomplete, unsafe, inconsistent with their metadata or stale.
"""

import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession

from tabrisk.credit import BAD, GOOD, check_target_leakage, require_columns
from tabrisk.errors import InputError, ModelError
from tabrisk.models.classifiers import RiskModel, SparkModel
from tabrisk.models.ensemble import MAX_NODES, Node, TreeEnsemble
from tabrisk.models.forest import StoredForest
from tabrisk.models.logistic import LinearModel
from tabrisk.models.preprocessing import Preprocessor
from tabrisk.runtime import collect_bounded
from tabrisk.sources.storage import (
    child,
    resolve_current_version,
    exists,
    is_superseded,
    publishing,
    read_json_document,
    write_json_document,
)
from tabrisk.sources.tables import read_table

BUNDLE_FILE = "bundle.json"
METADATA_FILE = "metadata.json"
CLASSIFIER_FOLDER = "classifier"

TARGET_MAPPING = {
    "good": {"credit_risk": GOOD, "class": 0},
    "bad": {"credit_risk": BAD, "class": 1},
}

_REQUIRED_KEYS = ("model", "model_name", "threshold", "features")


@dataclass(frozen=True)
class ModelBundle:
    """A fitted model, including its preprocessing, packaged with its threshold, features and metadata."""

    model: RiskModel
    name: str
    threshold: float
    features: list[str]
    metadata: Mapping[str, object] = field(default_factory=dict)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a column with the probability of bad risk. Predictors are resolved by name, and nothing is refitted."""
        require_columns(df, self.features)
        return self.model.score(df)

    def save(self, spark: SparkSession, destination: str) -> None:
        """Atomically replace the model and its metadata at ``destination``."""
        with publishing(spark, destination) as folder:
            self.write(spark, folder)

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the model files to a staging folder, which may be published together with other artifacts."""
        common_fields = {"features": self.features, "target_mapping": TARGET_MAPPING}
        common_fields["input_checksum"] = self.metadata.get("input_checksum")
        bundle = {
            "model_name": self.name,
            "threshold": self.threshold,
            "classes": [0, 1],
            **common_fields,
        }
        metadata = {
            "trained_at_utc": datetime.now(UTC).isoformat(timespec="seconds"),
            **self.metadata,
        }
        metadata |= {
            "final_model_name": self.name,
            "selected_threshold": self.threshold,
            **common_fields,
        }
        write_json_document(
            spark,
            child(folder, BUNDLE_FILE),
            {**bundle, "model": _serialize_model(self.model, folder)},
        )
        write_json_document(spark, child(folder, METADATA_FILE), metadata)


def resolve_model_folder(spark: SparkSession, location: str) -> str:
    """Return the folder containing the model at ``location``, rejecting a superseded version."""
    folder = resolve_current_version(spark, location, "The model")
    if is_superseded(spark, folder):
        raise ModelError(
            f"The model in {folder} is stale: its location publishes another"
        )
    return folder


def load_model(spark: SparkSession, location: str) -> ModelBundle:
    """Load and validate the model at ``location``, using only its stored files."""
    folder = resolve_model_folder(spark, location)
    reader = (
        _read_bundle
        if exists(spark, child(folder, BUNDLE_FILE))
        else _read_bundle_from_tables
    )
    return _validate_bundle(*reader(spark, folder))


def load_metadata(spark: SparkSession, location: str) -> dict:
    """Load only the metadata of the model at ``location``."""
    folder = resolve_model_folder(spark, location)
    if exists(spark, child(folder, BUNDLE_FILE)):
        return read_json_document(
            spark, child(folder, METADATA_FILE), "The model metadata"
        )
    return _read_model_row(spark, folder)[1]


def _validate_bundle(bundle: ModelBundle, classes: Iterable[int]) -> ModelBundle:
    check_target_leakage([*bundle.features, *bundle.model.columns])
    if 1 not in classes:
        raise ModelError("The model lacks the bad class")
    for key, actual in (
        ("final_model_name", bundle.name),
        ("selected_threshold", bundle.threshold),
    ):
        metadata_value = bundle.metadata.get(key)
        if metadata_value != actual:
            raise ModelError(
                f"The metadata disagrees with the model: {key} is {metadata_value!r}, not {actual!r}"
            )
    return bundle


def _serialize_model(model: RiskModel, folder: str) -> dict:
    """Serialize the model to a JSON document. Forest trees and Spark ML models are written to a subfolder."""
    if isinstance(model, TreeEnsemble):
        return {"kind": "trees", **asdict(model)}
    preprocessor = model.preprocessor.as_document()
    if isinstance(model, LinearModel):
        return {
            "kind": "linear",
            "intercept": model.intercept,
            "weights": model.weights,
            "preprocessor": preprocessor,
        }
    if isinstance(model, StoredForest):
        model.copy_to(child(folder, CLASSIFIER_FOLDER))
        return {
            "kind": "forest",
            "edges": model.edges,
            "trees": model.trees,
            "preprocessor": preprocessor,
        }
    PipelineModel([model.fitted]).save(child(folder, CLASSIFIER_FOLDER))
    return {"kind": "spark_ml", "preprocessor": preprocessor}


def _deserialize_model(spark: SparkSession, document: dict, folder: str) -> RiskModel:
    if document["kind"] == "trees":
        ensemble_kwargs = {
            name: document[name]
            for name in ("base_margin", "fill_values", "importances", "unit")
        }
        return TreeEnsemble(
            nodes=[Node(*node) for node in document["nodes"]], **ensemble_kwargs
        )
    preprocessor = Preprocessor.from_document(document["preprocessor"])
    if document["kind"] == "linear":
        return LinearModel(preprocessor, document["intercept"], document["weights"])
    if not exists(spark, child(folder, CLASSIFIER_FOLDER)):
        raise ModelError(f"The model bundle lacks: {CLASSIFIER_FOLDER}")
    if document["kind"] == "forest":
        return StoredForest(
            preprocessor,
            document["edges"],
            document["trees"],
            child(folder, CLASSIFIER_FOLDER),
        )
    return SparkModel(
        preprocessor, PipelineModel.load(child(folder, CLASSIFIER_FOLDER)).stages[0]
    )


def _read_bundle(spark: SparkSession, folder: str) -> tuple[ModelBundle, list[int]]:
    document = read_json_document(spark, child(folder, BUNDLE_FILE), "The model bundle")
    missing_keys = [
        key for key in _REQUIRED_KEYS if document.get(key) in (None, "", [], {})
    ]
    if missing_keys:
        raise ModelError(f"The model bundle lacks: {', '.join(missing_keys)}")
    try:
        model = _deserialize_model(spark, document["model"], folder)
    except KeyError as error:
        raise ModelError(f"The model bundle lacks: {error.args[0]}") from error
    bundle = ModelBundle(
        model,
        document["model_name"],
        document["threshold"],
        document["features"],
        load_metadata(spark, folder),
    )
    return bundle, document.get("classes", [])


def _read_model_row(spark: SparkSession, folder: str) -> tuple[Row, dict]:
    rows = collect_bounded(
        read_table(spark, folder, "saved_model"), 1, "The saved model"
    )
    try:
        return rows[0], dict(json.loads(rows[0].metadata_json))
    except (IndexError, TypeError, ValueError) as error:
        raise InputError(
            f"The model metadata in {folder} is missing or malformed"
        ) from error


def _read_bundle_from_tables(
    spark: SparkSession, folder: str
) -> tuple[ModelBundle, list[int]]:
    model_row, metadata = _read_model_row(spark, folder)
    nodes = [
        Node(
            row.tree_id,
            row.node_no,
            row.cover,
            None if row.is_leaf else row.feature,
            row.code or None,
            row.cut,
            row.leaf_value,
        )
        for row in collect_bounded(
            read_table(spark, folder, "tree_nodes"), MAX_NODES, "The tree table"
        )
    ]
    ensemble = TreeEnsemble(model_row.base_margin, dict(model_row.features), nodes)
    return (
        ModelBundle(
            ensemble,
            model_row.model_name,
            model_row.threshold,
            ensemble.columns,
            metadata,
        ),
        model_row.classes,
    )
