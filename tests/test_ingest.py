"""Tests for fetching, loading, validating, reporting on and exporting raw files. Malformed lines are synthetic."""

import hashlib
import json
import math
from pathlib import Path

import pytest
from tabrisk.errors import ValidationError
from tabrisk.plans import reports
from tabrisk.sources.storage import resolve_current_version, read_parquet
from tests.awkward_rows import EDGE_CASE_LINES
from tests.support import VALID_LINE, line, make_credit_record

LINES_WITH_BOTH_CLASSES = [
    VALID_LINE,
    line(credit_risk=2, age_years=23),
    line(credit_amount=999),
]


def _encode_lines(lines: list[str]) -> bytes:
    return "".join(f"{raw_line}\n" for raw_line in lines).encode()


def _read_json_rows(folder: str) -> list[dict]:
    return [
        json.loads(json_line)
        for part_file in Path(folder).glob("part-*")
        for json_line in part_file.read_text().splitlines()
    ]


@pytest.fixture
def raw_folder(tmp_path):
    """Return a helper that writes raw input files from a mapping of file ID to lines."""

    def write_files(lines_by_file_id: dict[int, list[str]]) -> str:
        (tmp_path / "raw").mkdir(exist_ok=True)
        for file_id, lines in lines_by_file_id.items():
            (tmp_path / "raw" / f"{file_id}.data").write_bytes(_encode_lines(lines))
        return str(tmp_path / "raw")

    return write_files


@pytest.mark.parametrize("job", [reports.report_quality, reports.report_exploration])
def test_strict_mode_fails_before_writing_output(
    spark, raw_folder, small, tmp_path, job
):
    with pytest.raises(ValidationError, match="1 lines: a code is undocumented"):
        job(
            spark,
            raw_folder({1: [*LINES_WITH_BOTH_CLASSES, line(job="A0")]}),
            small,
            str(tmp_path / "out"),
            strict=True,
        )
    assert not (tmp_path / "out").exists()


def test_rerun_replaces_quality_report_with_rounded_metrics(
    spark, raw_folder, small, tmp_path
):
    for lines in (
        EDGE_CASE_LINES,
        [*LINES_WITH_BOTH_CLASSES, *LINES_WITH_BOTH_CLASSES],
    ):
        reports.report_quality(
            spark, raw_folder({1: lines}), small, str(tmp_path / "out")
        )
    report_dir = resolve_current_version(
        spark, str(tmp_path / "out" / "quality_report")
    )
    metrics = {
        row["item"]: row["figure"] for row in _read_json_rows(f"{report_dir}/figures")
    }
    assert (metrics["rows"], metrics["bad_percent"]) == (6, 33.33)
    validation_result = json.loads(Path(report_dir, "validation.json").read_text())
    assert validation_result == {
        "passed": True,
        "errors": [],
        "warnings": ["3 rows repeat an earlier one"],
    }


def test_reports_without_valid_records_have_zero_counts_and_null_metrics(
    spark, raw_folder, small, tmp_path
):
    raw_dir = raw_folder({1: ["not a record"]})
    quality, exploration = (
        {
            row[:3]: row.figure
            for row in job(spark, raw_dir, small, str(tmp_path / "out")).collect()
        }
        for job in (reports.report_quality, reports.report_exploration)
    )
    assert (
        quality["overview", "all", "completeness_percent"]
        == quality["column", "job", "distinct"]
        == 0
    )
    assert (
        quality["target", "credit_risk", "bad_percent"]
        is quality["numeric", "age_years", "median"]
        is None
    )
    assert (
        exploration["class", "bad", "count"]
        == exploration["outlier", "age_years", "count"]
        == 0
    )
    assert (
        exploration["class", "bad", "percent"]
        is exploration["correlation", "age_years", "pearson"]
        is None
    )
