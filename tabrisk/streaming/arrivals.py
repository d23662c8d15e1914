"""Streaming sources that read Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from tabrisk.credit import CREDIT_COLUMNS, PREDICTORS, build_column_ddl
from tabrisk.sources.storage import resolve_current_version, require_input

SUBMISSION_SCHEMA = (
    "submission_id bigint, session_id bigint, submitted_at timestamp_ntz, "
    + "".join(f"{name} string, " for name in PREDICTORS)
    + "extra_fields array<string>"
)
APPLICATION_SCHEMA = f"applicant_id bigint, branch_id bigint, applied_at timestamp_ntz, {build_column_ddl(CREDIT_COLUMNS)}"

FILES_PER_BATCH = 1_000


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving in ``input_dir`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(require_input(spark, input_dir, "The inbox"))


def replay_table_as_stream(
    spark: SparkSession, table: str, schema: str, staging_dir: str, min_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of at least ``min_batches`` micro-batches, to backfill a job's tables.

    A table with enough files is streamed in place; otherwise it is first repartitioned and written to ``staging_dir``.
    """
    location = resolve_current_version(spark, table, "The table")
    source_df = spark.read.schema(schema).parquet(location)
    num_files = len(source_df.inputFiles())
    if num_files < min_batches:
        num_partitions = max(source_df.rdd.getNumPartitions(), 1)
        source_df.repartition(min_batches * num_partitions).write.parquet(staging_dir)
        return read_file_stream(
            spark, staging_dir, schema, files_per_batch=num_partitions
        )
    return read_file_stream(
        spark, location, schema, min(num_files // min_batches, FILES_PER_BATCH)
    )
