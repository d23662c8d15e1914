"""Read and write UTF-8 CSV with a header row, preserving commas, quotes, whitespace and line breaks in values."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tabrisk.credit import require_columns
from tabrisk.errors import InputError
from tabrisk.sources.storage import resolve_current_version, publishing

_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
}

# An empty field is always read as null. Setting nullValue to a sentinel preserves quoted empty strings.
READ_OPTIONS = {**_CSV_DIALECT, "multiLine": "true", "nullValue": "\uffff"}

# Multiline CSV files are not splittable and are read by a single task each, so limit their size.
ROWS_PER_FILE = 2_000_000


def publish_csv(df: DataFrame, destination: str) -> str:
    """Replace the CSV table at ``destination`` and return its version directory. Nulls are written as empty fields."""
    writer = df.write.options(
        **_CSV_DIALECT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    with publishing(df.sparkSession, destination) as version_dir:
        writer.csv(version_dir)
    return version_dir


def read_csv(
    spark: SparkSession,
    location: str,
    schema: str | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV table. If ``schema`` is given, the header must match it.

    Otherwise column names come from the header, all columns are strings, and a value is null if and only if it is empty.
    """
    options = READ_OPTIONS if schema else {**READ_OPTIONS, "nullValue": ""}
    reader = spark.read.options(**options, enforceSchema=False, mode="FAILFAST")
    try:
        df = reader.csv(
            resolve_current_version(spark, location, "The CSV data"), schema=schema
        )
    except AnalysisException as error:
        raise InputError(
            f"The CSV data at {location} cannot be read: {error.getMessage()}"
        ) from error
    require_columns(df, required)
    return df
