"""Schema, target codes and target leakage checks for the credit table."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tabrisk.errors import InputError, ModelError, ValidationError

# Credit record columns, in source file order.
CREDIT_COLUMNS = (
    "checking_account_status",
    "duration_months",
    "credit_history",
    "purpose",
    "credit_amount",
    "savings_status",
    "employment_duration",
    "installment_rate",
    "personal_status_sex",
    "other_debtors",
    "residence_duration",
    "property",
    "age_years",
    "other_installment_plans",
    "housing",
    "existing_credits",
    "job",
    "dependents",
    "telephone",
    "foreign_worker",
    "credit_risk",
)
NUMERIC_COLUMNS = (
    "duration_months",
    "credit_amount",
    "installment_rate",
    "residence_duration",
    "age_years",
    "existing_credits",
    "dependents",
)
ID_COLUMN = "applicant_id"
TARGET_COLUMN = "credit_risk"
LABEL_COLUMN = "is_bad_risk"
PROBABILITY_COLUMN = "bad_risk_probability"
PREDICTORS = tuple(name for name in CREDIT_COLUMNS if name != TARGET_COLUMN)
CATEGORICAL_COLUMNS = tuple(name for name in PREDICTORS if name not in NUMERIC_COLUMNS)

# Target codes used in the source data. Bad is the positive class.
GOOD, BAD = 1, 2

# Identifier and target-derived columns, which must never be used as model features.
FORBIDDEN_PREDICTORS = (ID_COLUMN, TARGET_COLUMN, "credit_risk_label", LABEL_COLUMN)


def build_column_ddl(columns: Iterable[str]) -> str:
    """Build the DDL for credit columns: ``string`` for categorical columns and ``bigint`` for the rest."""
    return ", ".join(
        f"{name} {'string' if name in CATEGORICAL_COLUMNS else 'bigint'}"
        for name in columns
    )


ANALYTICS_SCHEMA = f"{ID_COLUMN} bigint, {build_column_ddl(CREDIT_COLUMNS)}, credit_risk_label string, {LABEL_COLUMN} bigint"


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``InputError`` if any of ``columns`` are missing from ``df``, listing all of them."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise InputError(f"The input lacks required columns: {', '.join(missing)}")


def check_target_leakage(predictors: Iterable[str]) -> None:
    """Raise ``ModelError`` if ``predictors`` includes an identifier or a target-derived column."""
    leaked = sorted(set(predictors) & set(FORBIDDEN_PREDICTORS))
    if leaked:
        raise ModelError(f"Forbidden predictors: {', '.join(leaked)}")


def require_both_classes(classes: Iterable[int]) -> None:
    """Raise ``ValidationError`` unless the distinct labels are exactly good (0) and bad (1)."""
    if set(classes) != {0, 1}:
        raise ValidationError("Both classes, good and bad, must occur, and no other")


def class_sizes(df: DataFrame) -> dict[int, int]:
    """Return the row count per binary label. Raise ``ValidationError`` if either class is missing."""
    counts = df.agg(*[count_if(col(LABEL_COLUMN) == label) for label in (0, 1)]).first()
    sizes = {label: size for label, size in enumerate(counts) if size}
    require_both_classes(sizes)
    return sizes


def add_label_columns(df: DataFrame) -> DataFrame:
    """Add the string and binary label columns. Both are null when the target is null or unknown."""
    return df.selectExpr(
        "*",
        f"CASE {TARGET_COLUMN} WHEN {GOOD} THEN 'good' WHEN {BAD} THEN 'bad' END AS credit_risk_label",
        f"CASE {TARGET_COLUMN} WHEN {GOOD} THEN 0 WHEN {BAD} THEN 1 END AS {LABEL_COLUMN}",
    )


def labelled(df: DataFrame) -> DataFrame:
    """Filter to rows with a valid target and apply :func:`add_label_columns`."""
    return add_label_columns(df.filter(col(TARGET_COLUMN).isin(GOOD, BAD)))


def select_analytics_columns(df: DataFrame) -> DataFrame:
    """Select the 24 reporting columns from a DataFrame with label columns. Never use the result as model input."""
    return df.select(
        ID_COLUMN,
        *CREDIT_COLUMNS,
        "credit_risk_label",
        col(LABEL_COLUMN).cast("bigint"),
    )


def select_training_examples(
    df: DataFrame,
    keys: Sequence[str] = (ID_COLUMN,),
    predictors: Sequence[str] = PREDICTORS,
    strict: bool = False,
) -> DataFrame:
    """Select the keys, predictors and binary label of labelled rows. If ``strict``, raise on any unlabelled row."""
    check_target_leakage(predictors)
    require_columns(df, [*keys, *CREDIT_COLUMNS, *predictors])
    if strict:
        unlabelled_count = df.filter(
            col(TARGET_COLUMN).isNull() | ~col(TARGET_COLUMN).isin(GOOD, BAD)
        ).count()
        if unlabelled_count:
            raise ValidationError(
                f"{unlabelled_count} rows have a null or unknown outcome"
            )
    return labelled(df.select(*keys, *predictors, TARGET_COLUMN)).select(
        *keys, *predictors, LABEL_COLUMN
    )
