"""Entry points that run the streaming jobs on an input directory or on a stored table replayed in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.credit import BAD, TARGET_COLUMN
from tabrisk.errors import InputError
from tabrisk.models.bundle import load_model
from tabrisk.operators.forms import FormRules
from tabrisk.runtime import new_run_dir
from tabrisk.sources.codebook import read_codebook
from tabrisk.sources.raw_text import LINE_SCHEMA
from tabrisk.sources.tables import table_path
from tabrisk.streaming import jobs
from tabrisk.streaming.arrivals import (
    APPLICATION_SCHEMA,
    SUBMISSION_SCHEMA,
    read_file_stream,
    replay_table_as_stream,
)
from tabrisk.streaming.sinks import StreamOutput, await_all

_FORM_JOBS = {
    "answers": jobs.answer_forms,
    "sessions": jobs.track_sessions,
    "daily-bands": jobs.count_daily_bands,
}


def _read_stream_outputs(
    spark: SparkSession, outputs: list[StreamOutput]
) -> list[DataFrame]:
    await_all(outputs)
    return [output.read(spark) for output in outputs]


def _replay_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return replay_table_as_stream(
        spark, table_path(data_dir, table_name), schema, new_run_dir(spark, "arrivals")
    )


def watch_lines(
    spark: SparkSession, inbox: str, data_dir: str, output_dir: str, *, every: str = ""
) -> DataFrame:
    """Ingest raw lines from ``inbox`` until caught up, or indefinitely if the trigger interval ``every`` is set."""
    lines_df = read_file_stream(spark, inbox, LINE_SCHEMA)
    return compute_ingest_totals(
        *_read_stream_outputs(
            spark,
            jobs.ingest_lines(
                lines_df, read_codebook(spark, data_dir), output_dir, every
            ),
        )
    )


def watch_forms(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    model_dir: str,
    output_dir: str,
    *,
    job: str = "answers",
    every: str = "",
) -> DataFrame:
    """Run the ``answers``, ``sessions`` or ``daily-bands`` job on the form submissions in ``inbox``."""
    if job not in _FORM_JOBS:
        raise InputError(f"The job must be one of: {', '.join(_FORM_JOBS)}")
    rules = FormRules.read(spark, data_dir)
    model = load_model(spark, model_dir)
    return _read_stream_outputs(
        spark,
        _FORM_JOBS[job](
            read_file_stream(spark, inbox, SUBMISSION_SCHEMA),
            rules,
            model,
            output_dir,
            every,
        ),
    )[0]


def watch_applications(
    spark: SparkSession, inbox: str, output_dir: str, *, every: str = ""
) -> DataFrame:
    """Incrementally update monthly branch metrics from the applications in ``inbox``."""
    return _read_stream_outputs(
        spark,
        jobs.track_branch_metrics(
            read_file_stream(spark, inbox, APPLICATION_SCHEMA), output_dir, every
        ),
    )[0]


def compute_ingest_totals(credit_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Return per-file loaded and quarantined row counts, plus the bad-risk count and total amount of loaded rows."""
    loaded_df = credit_df.selectExpr(
        "file_id",
        "1 AS loaded_rows",
        "0 AS quarantined_rows",
        f"int({TARGET_COLUMN} = {BAD}) AS bad_risk_rows",
        "credit_amount AS total_amount",
    )
    combined_df = loaded_df.union(
        quarantine_df.selectExpr("file_id", "0", "1", "0", "0")
    )
    return combined_df.groupBy("file_id").agg(
        *[F.sum(name).alias(name) for name in loaded_df.columns[1:]]
    )


def _replay_forms(
    spark: SparkSession, data_dir: str, job: Callable[..., list[StreamOutput]]
) -> DataFrame:
    rules = FormRules.read(spark, data_dir)
    model = load_model(spark, data_dir)
    submissions_df = _replay_table(spark, data_dir, "submissions", SUBMISSION_SCHEMA)
    return _read_stream_outputs(
        spark, job(submissions_df, rules, model, new_run_dir(spark, "stream"))
    )[0]


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw lines through the ingest job and return the loaded and quarantined totals per file."""
    lines_df = _replay_table(spark, data_dir, "raw_lines", LINE_SCHEMA)
    outputs = jobs.ingest_lines(
        lines_df, read_codebook(spark, data_dir), new_run_dir(spark, "stream")
    )
    return compute_ingest_totals(*_read_stream_outputs(spark, outputs))


def stream_score_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all submissions and return one scoring response per submission."""
    return _replay_forms(spark, data_dir, jobs.answer_forms).select(
        *jobs.RESPONSE_COLUMNS
    )


def stream_last_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all submissions and return the latest successful assessment for each session."""
    return _replay_forms(spark, data_dir, jobs.track_sessions)


def stream_daily_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all submissions and return their counts by day and outcome."""
    return _replay_forms(spark, data_dir, jobs.count_daily_bands)


def stream_branch_bad_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all applications and return the monthly metrics for each branch."""
    applications_df = _replay_table(spark, data_dir, "applicants", APPLICATION_SCHEMA)
    return _read_stream_outputs(
        spark, jobs.track_branch_metrics(applications_df, new_run_dir(spark, "stream"))
    )[0]
