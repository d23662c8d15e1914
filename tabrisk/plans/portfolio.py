"""Standard portfolio queries and dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    try_divide,
)
from pyspark.sql.types import NumericType

from tabrisk.credit import (
    ANALYTICS_SCHEMA,
    BAD,
    CATEGORICAL_COLUMNS,
    ID_COLUMN,
    LABEL_COLUMN,
    TARGET_COLUMN,
    select_analytics_columns,
    labelled,
)
from tabrisk.errors import InputError
from tabrisk.models.bundle import load_metadata
from tabrisk.operators.ordering import add_row_numbers, get_top_n
from tabrisk.operators.portfolio import (
    compute_bad_rates,
    compute_bad_rates_per_value,
    decode,
    rank_by_rate,
)
from tabrisk.operators.profiling import compute_value_frequencies
from tabrisk.operators.reshape import select_columns
from tabrisk.runtime import new_run_dir
from tabrisk.sources.catalog import validate_registration, register_csv_table
from tabrisk.sources.codebook import read_codebook
from tabrisk.sources.delimited import publish_csv, read_csv
from tabrisk.sources.tables import read_table

# Analytics table columns required by the dashboard.
DASHBOARD_COLUMNS = (
    "credit_risk_label",
    LABEL_COLUMN,
    "credit_amount",
    "duration_months",
)


def _read_labelled_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(read_table(spark, data_dir, "applicants"))


def register_analytics(
    spark: SparkSession,
    data_dir: str,
    location: str,
    *,
    database: str = "credit_analytics",
    table: str = "applicants",
) -> DataFrame:
    """Publish the labelled applicants as CSV, register them as an external table and return the portfolio summary."""
    validate_registration(database, table, location)
    publish_csv(
        select_analytics_columns(_read_labelled_applicants(spark, data_dir)), location
    )
    return compute_portfolio_summary(
        register_csv_table(spark, database, table, location, ANALYTICS_SCHEMA)
    )


def compute_portfolio_summary(analytics_df: DataFrame) -> DataFrame:
    """Compute per-class counts and the overall count, mean credit amount and mean duration in a single scan."""
    mean_cols = ("credit_amount", "duration_months")
    partial_aggs = [
        struct(
            F.sum(col(name).cast("double")).alias("sum"), count(name).alias("n")
        ).alias(name)
        for name in mean_cols
    ]
    class_stats_df = analytics_df.groupBy(TARGET_COLUMN, "credit_risk_label").agg(
        count("*").alias("applicants"), *partial_aggs
    )
    global_window = Window.partitionBy(lit(0))
    mean_exprs = [
        try_divide(
            F.sum(f"{name}.sum").over(global_window),
            F.sum(f"{name}.n").over(global_window),
        ).alias(f"average_{name}")
        for name in mean_cols
    ]
    return class_stats_df.select(
        TARGET_COLUMN,
        "credit_risk_label",
        "applicants",
        F.sum("applicants").over(global_window).alias("applicant_count"),
        *mean_exprs,
    ).orderBy(TARGET_COLUMN)


def front_page(spark: SparkSession, analytics_csv: str, model_dir: str) -> DataFrame:
    """Return total and per-class counts from the analytics CSV, with the saved model's title and holdout metrics."""
    analytics_df = read_csv(spark, analytics_csv, required=DASHBOARD_COLUMNS)
    metadata = load_metadata(spark, model_dir)
    try:
        model_title = metadata["final_model_name"].replace("_", " ").title()
        holdout_metrics = {
            name: float(metadata["holdout_metrics"][name])
            for name in ("roc_auc", "recall")
        }
    except (AttributeError, KeyError, TypeError, ValueError) as error:
        raise InputError(
            f"The model metadata in {model_dir} lacks the model's name or holdout metrics"
        ) from error
    return analytics_df.agg(
        count("*").alias("applicants"),
        *[
            count_if(col("credit_risk_label") == label).alias(f"{label}_count")
            for label in ("good", "bad")
        ],
        lit(model_title).alias("model_title"),
        *[lit(value).alias(name) for name, value in holdout_metrics.items()],
    )


def grouped_credit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the applicant count and bad rate by savings status and employment duration, largest group first."""
    bad_rates_df = compute_bad_rates(
        _read_labelled_applicants(spark, data_dir),
        ["savings_status", "employment_duration"],
        digits=2,
    )
    return bad_rates_df.orderBy(desc("applicants"))


def catalog_portfolio_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the analytics table in the catalog and compute the portfolio summary from it."""
    return register_analytics(spark, data_dir, new_run_dir(spark, "analytics"))


def portfolio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the analytics CSV and return the dashboard overview metrics."""
    analytics_df = select_analytics_columns(_read_labelled_applicants(spark, data_dir))
    return front_page(
        spark, publish_csv(analytics_df, new_run_dir(spark, "analytics")), data_dir
    )


def portfolio_bad_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bad rates in ascending order by savings status and by employment duration, using codebook labels."""
    feature_cols = ["savings_status", "employment_duration"]
    decoded_df = decode(
        _read_labelled_applicants(spark, data_dir),
        read_codebook(spark, data_dir),
        feature_cols,
    )
    ranked_df = rank_by_rate(compute_bad_rates_per_value(decoded_df, feature_cols))
    return ranked_df.selectExpr(
        "feature", "value AS label", "applicants", "bad_risk_percent", "rate_rank"
    )


def category_bad_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the applicant count and bad rate for each code of each categorical column."""
    bad_rates_df = compute_bad_rates_per_value(
        _read_labelled_applicants(spark, data_dir), CATEGORICAL_COLUMNS, digits=2
    )
    return bad_rates_df.withColumnRenamed("value", "code")


def applicant_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled applicants."""
    return _read_labelled_applicants(spark, data_dir).agg(
        count("*").alias("applicant_count")
    )


def risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applicants in each risk class (good and bad)."""
    grouped_by_class = _read_labelled_applicants(spark, data_dir).groupBy(
        TARGET_COLUMN, "credit_risk_label"
    )
    return grouped_by_class.agg(count("*").alias("applicants")).orderBy(TARGET_COLUMN)


def average_credit_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean credit amount across labelled applicants."""
    return _read_labelled_applicants(spark, data_dir).agg(
        avg("credit_amount").alias("average_credit_amount")
    )


def average_loan_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean loan duration in months across labelled applicants."""
    return _read_labelled_applicants(spark, data_dir).agg(
        avg("duration_months").alias("average_duration_months")
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each value in the categorical and target columns, for bar and pie charts."""
    return compute_value_frequencies(
        read_table(spark, data_dir, "applicants"), [*CATEGORICAL_COLUMNS, TARGET_COLUMN]
    )


def filter_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric predictors of bad-risk loans with a large amount or a long duration."""
    is_large_or_long = (col("credit_amount") > 10_000) | col("duration_months").between(
        48, 120
    )
    loans_df = read_table(spark, data_dir, "applicants").filter(
        (col(TARGET_COLUMN) == BAD) & is_large_or_long
    )
    return select_columns(
        loans_df, types=[NumericType], without=["branch_id", TARGET_COLUMN]
    )


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each applicant's categorical codes with their codebook labels."""
    codes_df = read_table(spark, data_dir, "applicants").select(
        ID_COLUMN, *CATEGORICAL_COLUMNS
    )
    return decode(codes_df, read_codebook(spark, data_dir), CATEGORICAL_COLUMNS)


def top_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 loans by credit amount."""
    loans_df = read_table(spark, data_dir, "applicants").filter(
        "credit_amount IS NOT NULL"
    )
    projected_df = loans_df.select(
        ID_COLUMN,
        "branch_id",
        "credit_amount",
        "duration_months",
        "purpose",
        TARGET_COLUMN,
    )
    return get_top_n(projected_df, [desc("credit_amount"), ID_COLUMN], 100)


def arrival_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers, starting at 1, in order of arrival (applicant ID)."""
    return add_row_numbers(
        read_table(spark, data_dir, "applicants").select(ID_COLUMN),
        ID_COLUMN,
        "arrival_no",
    )
