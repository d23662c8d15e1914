"""Access tables in a data directory by name. Each is stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tabrisk.sources.storage import child, read_parquet


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return child(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name``, raising ``InputError`` if it is missing."""
    return read_parquet(spark, table_path(data_dir, name))
