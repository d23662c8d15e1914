"""Feature engineering plans: targets, train/test splits, scaling, encoding and dimensionality reduction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabrisk.credit import (
    ID_COLUMN,
    LABEL_COLUMN,
    NUMERIC_COLUMNS,
    class_sizes,
    select_training_examples,
)
from tabrisk.models.preprocessing import Preprocessor
from tabrisk.operators import sampling
from tabrisk.operators.projection import project_lda, project_pca
from tabrisk.operators.sampling import SEED, TEST_SHARE
from tabrisk.operators.scaling import (
    Vocabulary,
    apply_scales,
    range_scales,
    standard_scales,
)
from tabrisk.plans.cleaning import BILL_NUMERIC_COLUMNS, ORDER_COL
from tabrisk.runtime import new_run_dir, repartition_if_needed
from tabrisk.sources.codebook import read_codebook
from tabrisk.sources.storage import (
    child,
    resolve_current_version,
    publishing,
    read_json_document,
    read_parquet,
    write_json_document,
    write_table,
)
from tabrisk.sources.tables import read_table, table_path

BILL_CATEGORICAL_COLUMNS = ("sex", "smoker", "day_name", "meal")

_PREPROCESSING_FILE = "preprocessing.json"
_VARIANCE_RATIO_COLUMNS = ("variance_ratio_1", "variance_ratio_2")


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ID, predictors and binary label of all labelled applicants."""
    return select_training_examples(read_table(spark, data_dir, "applicants"))


def prepare_features(
    spark: SparkSession,
    source: str,
    destination: str,
    *,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    scale: bool = True,
) -> DataFrame:
    """Split the labelled applicants and publish their feature matrix, with preprocessing fitted on training rows."""
    split_df = sampling.stratified_split(
        select_training_examples(read_parquet(spark, source)),
        [ID_COLUMN],
        test_share,
        seed,
    )
    fitted_preprocessor = Preprocessor.fit(split_df.filter("data_split = 'train'"))
    preprocessor = fitted_preprocessor if scale else fitted_preprocessor.unscaled()
    with publishing(spark, destination) as output_dir:
        write_json_document(
            spark, child(output_dir, _PREPROCESSING_FILE), preprocessor.as_document()
        )
        features_df = preprocessor.transform(repartition_if_needed(split_df)).select(
            ID_COLUMN, "data_split", LABEL_COLUMN, "features"
        )
        return write_table(features_df, child(output_dir, "features"))


def load_preprocessor(spark: SparkSession, path: str) -> Preprocessor:
    """Load the preprocessor published by :func:`prepare_features`, for transforming new rows."""
    return Preprocessor.from_document(
        read_json_document(
            spark, child(resolve_current_version(spark, path), _PREPROCESSING_FILE)
        )
    )


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the scaled feature matrix for the training and test sets."""
    return prepare_features(
        spark, table_path(data_dir, "applicants"), new_run_dir(spark, "features")
    )


def features_target(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the predictors and binary label. Both classes must be present; ``strict`` rejects any other target value."""
    examples_df = select_training_examples(
        read_table(spark, data_dir, "applicants"), strict=strict
    )
    class_sizes(examples_df)
    return examples_df


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled applicant to the training or test set, stratified by label."""
    return sampling.stratified_split(
        read_examples(spark, data_dir).select(ID_COLUMN, LABEL_COLUMN), [ID_COLUMN]
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled applicant to a cross-validation fold, stratified by label."""
    return sampling.stratified_folds(
        read_examples(spark, data_dir).select(ID_COLUMN, LABEL_COLUMN), [ID_COLUMN]
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the numeric bill columns to mean 0 and standard deviation 1."""
    bills_df = read_table(spark, data_dir, "bills")
    scaled_df = apply_scales(bills_df, standard_scales(bills_df, BILL_NUMERIC_COLUMNS))
    return scaled_df.select(
        ORDER_COL, *[col(name).alias(f"{name}_z") for name in BILL_NUMERIC_COLUMNS]
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the numeric bill columns to the range [0, 1]."""
    bills_df = read_table(spark, data_dir, "bills")
    scaled_df = apply_scales(bills_df, range_scales(bills_df, BILL_NUMERIC_COLUMNS))
    return scaled_df.select(
        ORDER_COL, *[col(name).alias(f"{name}_scaled") for name in BILL_NUMERIC_COLUMNS]
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical bill columns, saving the vocabulary so new bills can be encoded consistently."""
    bills_df = read_table(spark, data_dir, "bills")
    vocabulary = Vocabulary.fit(bills_df, BILL_CATEGORICAL_COLUMNS)
    write_json_document(
        spark,
        child(new_run_dir(spark, "one-hot"), "vocabulary.json"),
        vocabulary.values,
    )
    return bills_df.select(
        ORDER_COL,
        vocabulary.indicators().alias("indicators"),
        vocabulary.active_names().alias("active_names"),
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project bills with no missing numeric values onto the first two principal components."""
    bills_df = read_table(spark, data_dir, "bills")
    return project_pca(bills_df, BILL_NUMERIC_COLUMNS).select(
        ORDER_COL, "pc1", "pc2", *_VARIANCE_RATIO_COLUMNS
    )


def lda_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project applicants onto the two linear discriminants that best separate the loan purposes in the codebook."""
    known_purpose_df = read_table(spark, data_dir, "applicants").filter(
        read_codebook(spark, data_dir).documents("purpose")
    )
    return project_lda(known_purpose_df, NUMERIC_COLUMNS, "purpose").select(
        ID_COLUMN, "purpose", "ld1", "ld2", *_VARIANCE_RATIO_COLUMNS
    )
