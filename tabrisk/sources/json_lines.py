"""Read and write reports and metrics as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, from_json, json_object_keys, size
from pyspark.sql.types import StructType

from tabrisk.errors import InputError
from tabrisk.functions.literals import array_literal
from tabrisk.sources.storage import resolve_current_version, publishing

_CORRUPT_RECORD_COL = "_damaged"


def write_json(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` as JSON Lines to the new directory ``output_dir``, including null fields."""
    df.write.json(output_dir, ignoreNullFields=False)


def publish_json(df: DataFrame, destination: str) -> None:
    """Replace the JSON table at ``destination``."""
    with publishing(df.sparkSession, destination) as version_dir:
        write_json(df, version_dir)


def read_json(
    spark: SparkSession, location: str, schema: str, description: str = "The JSON data"
) -> DataFrame:
    """Read a JSON table, raising ``InputError`` if it is missing or a record is corrupt, mistyped or lacks a field."""
    field_names = StructType.fromDDL(schema).names
    lines_df = spark.read.text(
        resolve_current_version(spark, location, description)
    ).filter("trim(value) != ''")
    record_col = from_json(
        "value",
        f"{schema}, {_CORRUPT_RECORD_COL} string",
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COL},
    )
    parsed_df = lines_df.withColumn("record", record_col)
    missing_fields = array_except(
        array_literal(field_names, "array<string>"), json_object_keys("value")
    )
    is_valid = col(f"record.{_CORRUPT_RECORD_COL}").isNull() & (
        size(missing_fields) == 0
    )
    malformed_row = parsed_df.filter(~is_valid.eqNullSafe(True)).select("value").first()
    if malformed_row:
        raise InputError(
            f"{description} at {location} is malformed: {malformed_row.value}"
        )
    return parsed_df.select(*[col("record")[name].alias(name) for name in field_names])
