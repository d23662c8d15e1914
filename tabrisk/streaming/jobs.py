"""Streaming jobs. Each takes a streaming DataFrame and an output directory, starts its queries and returns them.

Late data must never be dropped, so no job sets a watermark. The submission jobs retain one state entry per submission
or session indefinitely, so they use the RocksDB state store instead of the JVM heap.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    expr,
    struct,
    when,
)

from tabrisk.credit import LABEL_COLUMN, PROBABILITY_COLUMN, add_label_columns
from tabrisk.functions.numbers import percent
from tabrisk.models.assessment import with_band, with_verdict
from tabrisk.models.bundle import ModelBundle
from tabrisk.operators.forms import FormRules, first_deliveries
from tabrisk.sources import raw_text
from tabrisk.sources.codebook import Codebook
from tabrisk.sources.storage import child
from tabrisk.streaming.sinks import (
    StreamOutput,
    append_stream,
    state_on_disk,
    upsert_stream,
)

RESPONSE_COLUMNS = (
    "submission_id",
    "accepted",
    PROBABILITY_COLUMN,
    "predicted_class",
    "risk_score",
    "risk_band",
)


def ingest_lines(
    lines_df: DataFrame, codebook: Codebook, output_dir: str, every: str | None = None
) -> list[StreamOutput]:
    """Append valid lines to the typed ``credit`` table and invalid non-blank lines to ``quarantine``."""
    return [
        append_stream(
            raw_text.sound_records(lines_df, codebook),
            child(output_dir, "credit"),
            every,
        ),
        append_stream(
            raw_text.unsound_lines(lines_df, codebook),
            child(output_dir, "quarantine"),
            every,
        ),
    ]


def _deduplicate_submissions(df: DataFrame) -> DataFrame:
    """Deduplicate by submission ID, first within each Arrow batch and then across the stream.

    Streaming deduplication shuffles its input, so the first pass keeps bursts of duplicates out of the shuffle. Its
    UDF depends only on the IDs, so Spark runs it in the same Python worker as the scoring.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        first_indices = pc.index_in(ids.unique(), ids).to_numpy()
        return pa.array(np.bincount(first_indices, minlength=len(ids)) > 0)

    flagged_df = df.withColumn(
        "_is_first", is_first_in_batch.asNondeterministic()("submission_id")
    )
    return first_deliveries(flagged_df.filter("_is_first").drop("_is_first"))


def _score_submissions(
    validated_df: DataFrame, rules: FormRules, model: ModelBundle, *extra_cols: str
) -> DataFrame:
    """Return one row per submission with its ``accepted`` flag, probability (null if rejected) and ``extra_cols``.

    Scoring runs before any stateful operator so that only these columns are shuffled.
    """
    probability_expr = (
        f"IF(accepted, {PROBABILITY_COLUMN}, NULL) AS {PROBABILITY_COLUMN}"
    )
    return _deduplicate_submissions(
        model.score(rules.typed(validated_df)).selectExpr(
            "submission_id", "accepted", probability_expr, *extra_cols
        )
    )


def answer_forms(
    submissions: DataFrame,
    rules: FormRules,
    model: ModelBundle,
    output_dir: str,
    every: str | None = None,
) -> list[StreamOutput]:
    """Append one row per submission to ``answers``, reading and validating each input record once.

    The ``accepted=false`` partition serves as the quarantine: its rows contain the validation ``errors`` and the raw
    ``form``.
    """
    validated_df = submissions.withColumn("errors", rules.errors()).withColumn(
        "accepted", col("errors").isNull()
    )
    with_raw_form_df = validated_df.withColumn(
        "form", when(~col("accepted"), struct(*submissions.columns))
    )
    predictions_df = with_verdict(
        _score_submissions(with_raw_form_df, rules, model, "errors", "form"),
        model.threshold,
    )
    responses_df = predictions_df.select(*RESPONSE_COLUMNS, "errors", "form")
    with state_on_disk(submissions.sparkSession):
        return [
            append_stream(
                responses_df, child(output_dir, "answers"), every, ["accepted"]
            )
        ]


def track_sessions(
    submissions: DataFrame,
    rules: FormRules,
    model: ModelBundle,
    output_dir: str,
    every: str | None = None,
) -> list[StreamOutput]:
    """Upsert each session's latest valid form into ``last_assessments``. ``max`` ignores duplicates and arrival order."""
    scored_df = model.score(
        rules.accepted(submissions.filter("session_id IS NOT NULL"))
    )
    latest_df = scored_df.groupBy("session_id").agg(
        F.max(struct("submitted_at", "submission_id", PROBABILITY_COLUMN)).alias("form")
    )
    assessments_df = with_band(latest_df.select("session_id", "form.*"))
    output_df = assessments_df.select(
        "session_id", "submission_id", "submitted_at", PROBABILITY_COLUMN, "risk_band"
    )
    with state_on_disk(submissions.sparkSession):
        return [
            upsert_stream(
                output_df, child(output_dir, "last_assessments"), ["session_id"], every
            )
        ]


def count_daily_bands(
    submissions: DataFrame,
    rules: FormRules,
    model: ModelBundle,
    output_dir: str,
    every: str | None = None,
) -> list[StreamOutput]:
    """Upsert daily submission counts by outcome (risk band or rejected) into ``daily_bands``."""
    validated_df = submissions.withColumn("accepted", rules.is_valid())
    outcomes_df = with_band(
        _score_submissions(validated_df, rules, model, "submitted_at")
    ).selectExpr(
        "date(submitted_at) AS submitted_on",
        "IF(accepted, risk_band, 'REJECTED') AS outcome",
        PROBABILITY_COLUMN,
    )
    keys = ["submitted_on", "outcome"]
    metrics_df = outcomes_df.groupBy(*keys).agg(
        count("*").alias("forms"), avg(PROBABILITY_COLUMN).alias("mean_probability")
    )
    with state_on_disk(submissions.sparkSession):
        return [
            upsert_stream(metrics_df, child(output_dir, "daily_bands"), keys, every)
        ]


def track_branch_metrics(
    applications_df: DataFrame, output_dir: str, every: str | None = None
) -> list[StreamOutput]:
    """Upsert each branch's monthly application count, bad rate and mean credit amount into ``branch_months``."""
    keys = ["branch_id", "applied_month"]
    metrics_df = (
        add_label_columns(applications_df)
        .withColumn("applied_month", expr("trunc(date(applied_at), 'month')"))
        .groupBy(*keys)
        .agg(
            count("*").alias("applicants"),
            count(LABEL_COLUMN).alias("labelled_count"),
            count_if(col(LABEL_COLUMN) == 1).alias("bad_count"),
            percent(F.sum(LABEL_COLUMN), count(LABEL_COLUMN)).alias("bad_risk_percent"),
            avg("credit_amount").alias("average_credit_amount"),
        )
    )
    return [upsert_stream(metrics_df, child(output_dir, "branch_months"), keys, every)]
