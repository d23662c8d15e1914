"""Cleaning plans for the restaurant bills: text and date normalisation, missing values and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, nullif, translate, trim

from tabrisk.functions import text
from tabrisk.functions.dates import iso_date
from tabrisk.operators import cleaning
from tabrisk.operators.reshape import replace_non_finite_with_null
from tabrisk.runtime import local_frame, materialize, new_run_dir
from tabrisk.sources.storage import (
    publish_table,
    read_parquet,
    validate_destination_outside_source,
)
from tabrisk.sources.tables import read_table, table_path

ORDER_COL = "row_id"
BILL_NUMERIC_COLUMNS = ("total_bill", "tip", "guests")

_FILL_COLUMNS = ("total_bill", "tip", "smoker")


def publish_clean_bills(
    spark: SparkSession, source: str, destination: str
) -> DataFrame:
    """Drop bills missing a payment ID or total, deduplicate by payment ID, normalise text, impute and publish."""
    validate_destination_outside_source(spark, destination, source)
    bills_df = read_parquet(spark, source).select(
        ORDER_COL, "payment_id", "payer_name", "smoker", "total_bill", "tip"
    )
    deduplicated_df = cleaning.deduplicate_by_key(
        cleaning.drop_incomplete_rows(bills_df, ["payment_id", "total_bill"]),
        ["payment_id"],
        ORDER_COL,
    )
    normalized_cols = {
        name: nullif(lower(trim(name)), lit("")) for name in ("payer_name", "smoker")
    }
    normalized_df = materialize(
        deduplicated_df.withColumns(
            {**normalized_cols, "tip_filled": col("tip").isNull()}
        )
    )
    return publish_table(
        cleaning.impute(normalized_df, mean=["tip"], mode=["smoker"]), destination
    )


def publish_complete_columns(
    spark: SparkSession, source: str, destination: str
) -> DataFrame:
    """Publish only the columns with no missing values and return a missing-value report for all source columns."""
    validate_destination_outside_source(spark, destination, source)
    complete_df, missing_counts = cleaning.drop_incomplete_columns(
        read_parquet(spark, source)
    )
    publish_table(complete_df, destination)
    report_rows = [
        (name, column_no, count, count == 0)
        for column_no, (name, count) in enumerate(missing_counts.items(), 1)
    ]
    return local_frame(
        spark,
        report_rows,
        "column_name string, column_no int, missing_values bigint, kept boolean",
    )


def clean_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bills, publish them to a new run directory and return the published table."""
    return publish_clean_bills(
        spark, table_path(data_dir, "bills"), new_run_dir(spark, "clean-bills")
    )


def drop_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bill columns with no missing values and return the per-column missing-value report."""
    return publish_complete_columns(
        spark, table_path(data_dir, "bills"), new_run_dir(spark, "complete-columns")
    )


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bills that have no missing values."""
    return cleaning.drop_incomplete_rows(read_table(spark, data_dir, "bills"))


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical bills, keeping the first row of each group and its occurrence count."""
    return cleaning.deduplicate_with_counts(
        read_table(spark, data_dir, "bills"), ORDER_COL
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bills by payment ID, keeping the first row for each key."""
    return cleaning.deduplicate_by_key(
        replace_non_finite_with_null(read_table(spark, data_dir, "bills")),
        ["payment_id"],
        ORDER_COL,
    )


def impute_mean_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with the mean and missing categorical values with the mode."""
    bills_df = read_table(spark, data_dir, "bills").select(
        ORDER_COL, *BILL_NUMERIC_COLUMNS, "sex", "smoker"
    )
    return cleaning.impute(bills_df, mean=BILL_NUMERIC_COLUMNS, mode=["sex", "smoker"])


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with the exact median."""
    return cleaning.impute(
        read_table(spark, data_dir, "bills").select(ORDER_COL, *BILL_NUMERIC_COLUMNS),
        median=BILL_NUMERIC_COLUMNS,
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each missing value with the previous non-missing value in row order."""
    return cleaning.forward_fill(
        read_table(spark, data_dir, "bills").select(ORDER_COL, *_FILL_COLUMNS),
        ORDER_COL,
        _FILL_COLUMNS,
    )


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each missing value with the next non-missing value in row order."""
    return cleaning.backward_fill(
        read_table(spark, data_dir, "bills").select(ORDER_COL, *_FILL_COLUMNS),
        ORDER_COL,
        _FILL_COLUMNS,
    )


def normalize_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard case conversions of each payer name, with lowercase and uppercase flags."""
    names_df = read_table(spark, data_dir, "bills").select(
        ORDER_COL, text.letter_cases(col("payer_name")).alias("name")
    )
    return names_df.selectExpr(
        ORDER_COL,
        "name.lower AS name_lower",
        "name.upper AS name_upper",
        "name.casefold AS name_folded",
        "name.capitalize AS name_capitalized",
        "name.title AS name_title",
        "name.swapcase AS name_swapped",
        "name.islower AS is_lower",
        "name.isupper AS is_upper",
    )


def reshape_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply string slicing, searching and padding to payer names, card tokens and payment IDs."""
    payer_name = col("payer_name")
    return read_table(spark, data_dir, "bills").select(
        ORDER_COL,
        text.text_slice(payer_name, 0, 5).alias("name_head"),
        text.text_slice(payer_name, 2, 5).alias("name_middle"),
        text.text_slice(payer_name, -10, -4).alias("name_tail"),
        text.count_occurrences(payer_name, "A").alias("a_count"),
        text.position(payer_name, " ").alias("first_space"),
        translate(payer_name, " ", "_").alias("underscored"),
        text.center(payer_name, 60, "*").alias("centered"),
        text.interleave(col("card_ref"), "-").alias("dashed"),
        text.zero_fill(col("payment_id"), 50).alias("zero_filled"),
    )


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bill's date as an ISO 8601 string, or null if it cannot be parsed."""
    return read_table(spark, data_dir, "bills").select(
        ORDER_COL, iso_date(col("paid_on")).alias("iso_date")
    )
