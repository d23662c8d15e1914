"""Register CSV directories as external tables in the Spark catalog."""

import re

from pyspark.sql import DataFrame, SparkSession

from tabrisk.errors import DestinationError
from tabrisk.functions.literals import sql_text
from tabrisk.sources.delimited import READ_OPTIONS
from tabrisk.sources.storage import child, resolve_current_version, qualify_path

_IDENTIFIER_PATTERN = "[a-z][a-z0-9_]*"


def validate_registration(database: str, table: str, location: str) -> None:
    """Reject identifiers and locations that could allow SQL injection."""
    for name in (database, table):
        if not re.fullmatch(_IDENTIFIER_PATTERN, name):
            raise DestinationError(
                f"The name {name!r} does not match {_IDENTIFIER_PATTERN}"
            )
    if not location or re.search(r"""['"`;\s]""", location):
        raise DestinationError(
            f"The location {location!r} is empty or has quotes, semicolons or white space"
        )


def register_csv_table(
    spark: SparkSession, database: str, table: str, location: str, schema: str
) -> DataFrame:
    """Register the CSV data at ``location`` as the external table ``database.table``.

    Safe to call repeatedly: each call points the table at the currently published version.
    """
    validate_registration(database, table, location)
    qualified_name = f"`{database}`.`{table}`"
    table_location = sql_text(
        qualify_path(spark, resolve_current_version(spark, location, "The CSV data"))
    )
    database_location = sql_text(qualify_path(spark, child(location, "_database")))
    options = ", ".join(
        f"{option} {sql_text(value)}" for option, value in READ_OPTIONS.items()
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {database_location}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schema}) USING csv OPTIONS ({options}) LOCATION {table_location}"
    )
    spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {table_location}")
    return spark.table(qualified_name)
