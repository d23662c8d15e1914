"""Tests that streaming jobs resume after a restart and handle late and duplicate records."""

from datetime import date, datetime

import pytest
from tabrisk.plans import streams
from tabrisk.sources.storage import VersionFolderManager
from tabrisk.streaming import sinks
from tests import brute_force
from tests.awkward_rows import build_edge_case_tables
from tests.support import VALID_LINE, form, line, make_credit_record, write_rows


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes a new Parquet file to the stream's input directory and returns that directory."""

    def write_input_file(table_name: str, rows: list[dict]) -> str:
        write_rows(
            tmp_path / "inbox" / f"{len(list(tmp_path.glob('inbox/*')))}.parquet",
            rows,
            table_name,
        )
        return str(tmp_path / "inbox")

    return write_input_file


def _make_submission(submission_id: int, day: int, **overrides) -> dict:
    return {
        "submission_id": submission_id,
        "session_id": 1,
        "submitted_at": datetime(2024, 5, day),
        **form(**overrides),
    }


def test_ingest_resumes_without_losing_or_duplicating_lines(
    spark, small, deliver, tmp_path
):
    for first_line_no, lines in (
        (1, [VALID_LINE, ""]),
        (3, [line(credit_risk=2), "cut off"]),
    ):
        input_dir = deliver(
            "raw_lines",
            [
                {"file_id": 1, "line_no": line_no, "line": text}
                for line_no, text in enumerate(lines, first_line_no)
            ],
        )
        totals_df = streams.watch_lines(spark, input_dir, small, str(tmp_path / "out"))
    assert totals_df.collect() == [(1, 2, 1, 1, 2400)]


@pytest.mark.parametrize(
    "job, columns, expected",
    [
        ("answers", ["submission_id", "accepted"], [(1, True), (5, True), (6, False)]),
        ("sessions", ["session_id", "submission_id"], [(1, 5)]),
        (
            "daily-bands",
            ["day(submitted_on)", "outcome = 'REJECTED'", "forms"],
            [(1, False, 1), (30, False, 1), (31, True, 1)],
        ),
    ],
)
def test_late_and_duplicate_forms_are_counted_once_across_restarts(
    spark, small, deliver, tmp_path, job, columns, expected
):
    first_batch = [_make_submission(5, 30), _make_submission(6, 31, job="")]
    for rows in (first_batch, [*first_batch, _make_submission(1, 1)]):
        result_df = streams.watch_forms(
            spark,
            deliver("submissions", rows),
            small,
            small,
            str(tmp_path / "out"),
            job=job,
        )
    assert sorted(result_df.selectExpr(*columns).collect()) == expected


@pytest.mark.parametrize("awkward", [False, True])
def test_returns_latest_valid_form_per_session(spark, small, data_with, awkward):
    data_dir = data_with(**build_edge_case_tables()) if awkward else small
    valid_forms_pdf = (
        brute_force.validate_and_score_submissions(data_dir)
        .query("valid")
        .sort_values(["submitted_at", "submission_id"])
    )
    expected_pdf = valid_forms_pdf.groupby("session_id", as_index=False).last()
    result_pdf = (
        streams.stream_last_assessment(spark, data_dir)
        .toPandas()
        .sort_values("session_id")
    )
    columns = ["session_id", "submission_id", "submitted_at"]
    assert (
        result_pdf[[*columns, "risk_band"]].to_numpy().tolist()
        == expected_pdf[[*columns, "band"]].to_numpy().tolist()
        != []
    )
    assert list(result_pdf.bad_risk_probability) == pytest.approx(
        list(expected_pdf.probability), abs=1e-12
    )


def test_single_stream_scores_and_quarantines_forms_with_rocksdb_state(
    spark, small, deliver, tmp_path
):
    input_dir = deliver(
        "submissions", [_make_submission(1, 1), _make_submission(2, 1, age_years=" 17")]
    )
    streams.watch_forms(spark, input_dir, small, small, str(tmp_path / "out"))
    (rejected_row,) = spark.read.parquet(
        str(tmp_path / "out" / "answers" / "accepted=false")
    ).collect()
    assert rejected_row.form.age_years == " 17" and rejected_row.errors.endswith(
        "must be between 18 and 100"
    )
    (checkpoint_dir,) = (tmp_path / "out").glob("*.checkpoint")
    assert list(checkpoint_dir.glob("state/**/*.changelog")) and not list(
        checkpoint_dir.glob("state/**/*.delta")
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_batch_replay_is_idempotent_after_post_upsert_failure(
    spark, deliver, tmp_path, monkeypatch
):
    def upsert_and_crash(*args, original_upsert=sinks.upsert):
        original_upsert(*args)
        raise InterruptedError("stopped on purpose")

    def make_application(outcome):
        return make_credit_record(
            applicant_id=outcome, applied_at=datetime(2024, 5, 9), credit_risk=outcome
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(sinks, "upsert", upsert_and_crash)
        streams.watch_applications(
            spark, deliver("applicants", [make_application(1)]), str(tmp_path / "out")
        )
    metrics_df = streams.watch_applications(
        spark, deliver("applicants", [make_application(2)]), str(tmp_path / "out")
    )
    assert metrics_df.collect() == [(None, date(2024, 5, 1), 2, 2, 1, 50.0, 1200.0)]


def test_upsert_keeps_latest_rows_and_deletes_only_stale_versions_from_current_run(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_PIECES", 2)
    expected = {None: 1, "a": 1}
    version_manager = VersionFolderManager(str(tmp_path))
    sinks.upsert(
        table(expected.items(), "key string, value int"),
        VersionFolderManager(str(tmp_path)),
        ["key"],
    )
    (previous_run_version_dir,) = tmp_path.glob("v*")
    for updates in ({"b": 2}, {"a": 3}, {None: 4}, {"c": 5}, {"b": 6}, {"d": 7}):
        sinks.upsert(
            table(updates.items(), "key string, value int"), version_manager, ["key"]
        )
        expected |= updates
    assert sorted(
        sinks.read_stream_table(spark, str(tmp_path)).collect(), key=str
    ) == sorted(expected.items(), key=str)
    assert previous_run_version_dir.exists() and len(list(tmp_path.glob("v*"))) == 4
