"""Data quality checks: rule validation, column profiling, the data dictionary and CSV schema inference."""

from pyspark.sql import DataFrame, SparkSession

from tabrisk.credit import CREDIT_COLUMNS
from tabrisk.operators import profiling
from tabrisk.operators.portfolio import build_code_dictionary
from tabrisk.operators.reshape import replace_non_finite_with_null
from tabrisk.operators.validation import check_table, undocumented_codes
from tabrisk.runtime import materialize, new_run_dir
from tabrisk.sources.codebook import read_codebook
from tabrisk.sources.delimited import publish_csv, read_csv
from tabrisk.sources.json_lines import publish_json
from tabrisk.sources.storage import child
from tabrisk.sources.tables import read_table


def _read_credit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicants").select(*CREDIT_COLUMNS)


def publish_dictionary(
    spark: SparkSession, data_dir: str, reports_dir: str
) -> DataFrame:
    """Publish ``data_dictionary``, which compares the documented codes with those observed in the portfolio."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("applicants", "codebook", "field_specs")
    ]
    dictionary_df = materialize(build_code_dictionary(*tables))
    publish_json(
        dictionary_df.sortWithinPartitions("field_no", "code"),
        child(reports_dir, "data_dictionary"),
    )
    return dictionary_df


def read_csv_with_inferred_schema(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Read a CSV table, infer column types from all rows, and return the typed data and its column profile."""
    raw_df = read_csv(spark, path)
    profile_df = materialize(profiling.infer_column_types(raw_df))
    return profiling.cast_to_inferred_types(raw_df, profile_df), profile_df


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code with its row count, status, meaning and display label."""
    return publish_dictionary(spark, data_dir, new_run_dir(spark, "reports"))


def inspect_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bills to CSV, read them back without a schema, and return each column's inferred type and counts."""
    bills_df = replace_non_finite_with_null(
        read_table(spark, data_dir, "bills")
    ).replace("", None)
    return read_csv_with_inferred_schema(
        spark, publish_csv(bills_df, new_run_dir(spark, "bills-csv"))
    )[1]


def validate_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the typed portfolio and return the violation count for each failed rule and column."""
    return check_table(
        _read_credit_columns(spark, data_dir), read_codebook(spark, data_dir)
    )


def quality_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, completeness and duplicate row count of the portfolio's credit columns."""
    return profiling.summarize_quality(_read_credit_columns(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and distinct count of each portfolio column."""
    return profiling.profile_columns(read_table(spark, data_dir, "applicants"))


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio codes that have no codebook entry for their field."""
    return undocumented_codes(
        read_table(spark, data_dir, "applicants"), read_codebook(spark, data_dir)
    )
