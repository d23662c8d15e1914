"""Tests for publishing, file formats, the catalog and the CLI. Malformed files are synthetic."""

from pathlib import Path

import pytest

from tabrisk import cli, runtime
from tabrisk.errors import DestinationError, InputError, SizeLimitError
from tabrisk.plans import cleaning, portfolio, quality
from tabrisk.runtime import collect_bounded, new_run_dir
from tabrisk.sources import storage
from tabrisk.sources.catalog import validate_registration, register_csv_table
from tabrisk.sources.delimited import publish_csv, read_csv
from tabrisk.sources.json_lines import publish_json, read_json
from tests.awkward_rows import EDGE_CASE_CODES
from tests.support import collect_by_key, load


def test_interrupted_publish_preserves_previous_version(spark, tmp_path):
    storage.publish_table(spark.range(3), str(tmp_path))
    with pytest.raises(InterruptedError), storage.publishing(
        spark, str(tmp_path)
    ) as version_dir:
        storage.write_table(spark.range(9), version_dir)
        raise InterruptedError
    assert storage.read_parquet(spark, str(tmp_path)).count() == 3
    storage.publish_table(spark.range(5), str(tmp_path))
    assert storage.read_parquet(spark, str(tmp_path)).count() == 5


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    storage.publish_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_run_dirs_are_unique_and_use_shared_checkpoint_storage(spark):
    first_dir = new_run_dir(spark, "job")
    second_dir = new_run_dir(spark, "job")
    assert first_dir != second_dir
    assert storage.is_subpath(
        spark, spark.sparkContext.getCheckpointDir(), str(Path(second_dir).parent)
    )


def test_cluster_rejects_local_paths_not_visible_to_executors(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert storage.publish_table(spark.range(1), str(tmp_path / "mounted")).count() == 1
    monkeypatch.setattr(runtime, "_seen_by_executors", lambda *_: False)
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: f"file:{tmp_path}/checkpoints"
    )
    with pytest.raises(DestinationError, match="local to each machine"):
        storage.publish_table(spark.range(1), f"file:{tmp_path}/table")
    with pytest.raises(DestinationError, match="local to each machine"):
        runtime.materialize(spark.range(1))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "The list")) == 3
    with pytest.raises(SizeLimitError):
        collect_bounded(spark.range(4), 3, "The list")


def test_edge_case_strings_round_trip_through_csv_and_json(spark, table, tmp_path):
    rows = list(enumerate(EDGE_CASE_CODES))
    schema = "id int, code string"
    publish_csv(table(rows, schema), str(tmp_path / "csv"))
    publish_json(table(rows, schema), str(tmp_path / "json"))
    assert sorted(read_csv(spark, str(tmp_path / "csv"), schema).collect()) == rows
    assert sorted(read_json(spark, str(tmp_path / "json"), schema).collect()) == rows


@pytest.mark.parametrize(
    "content", [None, '{"id": 1', '{"id": "one"}', '{"other": 1}', "[]"]
)
def test_missing_or_malformed_json_raises_input_error(spark, tmp_path, content):
    if content:
        (tmp_path / "metrics.json").write_text(content)
    with pytest.raises(InputError, match="malformed" if content else "not found"):
        read_json(spark, str(tmp_path / "metrics.json"), "id int")


def test_csv_schema_inference_uses_all_rows_and_counts_distinct_parsed_values(
    spark, tmp_path
):
    (tmp_path / "data.csv").write_text(
        "whole,a fraction,mixed.text,void\n+07,1.0,1,\n7,1e0,01,\n-0,2,x,\n0,,x ,\n"
    )
    typed_df, profile_df = quality.read_csv_with_inferred_schema(spark, str(tmp_path))
    column_profiles = {
        name: (row.kind, row.filled_rows, row.distinct_values)
        for name, row in collect_by_key(profile_df, "column_name").items()
    }
    assert column_profiles == {
        "whole": ("integer", 4, 2),
        "a fraction": ("float", 3, 2),
        "mixed.text": ("text", 4, 4),
        "void": (None, 0, 0),
    }
    assert tuple(typed_df.first()) == (7, 1.0, "1", None)


def test_csv_schema_inference_treats_only_empty_fields_as_null(spark, tmp_path):
    (tmp_path / "data.csv").write_text('id,note\n1,\uffff\n2,\n3,""\n4,null\n')
    note_profile = collect_by_key(
        quality.read_csv_with_inferred_schema(spark, str(tmp_path))[1], "column_name"
    )["note"]
    assert (
        note_profile.filled_rows,
        note_profile.empty_rows,
        note_profile.distinct_values,
    ) == (2, 2, 2)


def test_reregistered_table_returns_latest_data(spark, tmp_path):
    for row_count in (2, 5):
        publish_csv(spark.range(row_count).repartition(2), str(tmp_path))
        register_csv_table(spark, "testing", "numbers", str(tmp_path), "id bigint")
        assert spark.sql("SELECT count(*) FROM testing.numbers").first()[0] == row_count


@pytest.mark.parametrize(
    "names",
    [
        ("Db", "t", "/x"),
        ("db", "t;", "/x"),
        ("db", "t\n", "/x"),
        ("db", "t", "/x'"),
        ("db", "t", "/a b"),
        ("db", "t", "/;"),
    ],
)
def test_registration_rejects_unsafe_identifiers_and_locations(names):
    with pytest.raises(DestinationError):
        validate_registration(*names)


def test_front_page_reports_missing_inputs(spark, small, data_with, tmp_path):
    with pytest.raises(InputError, match="not found"):
        portfolio.front_page(spark, str(tmp_path / "absent"), small)
    (tmp_path / "data.csv").write_text("credit_risk_label,is_bad_risk\nbad,1\n")
    with pytest.raises(InputError, match="credit_amount, duration_months"):
        portfolio.front_page(spark, str(tmp_path), small)
    (tmp_path / "data.csv").write_text(",".join(portfolio.DASHBOARD_COLUMNS) + "\n")
    assert portfolio.front_page(spark, str(tmp_path), small).first()[:3] == (0, 0, 0)
    with pytest.raises(InputError, match="metadata"):
        portfolio.front_page(
            spark, str(tmp_path), data_with(saved_model=[{"metadata_json": "{}"}])
        )


def test_only_complete_columns_are_published(spark, small, tmp_path):
    report = cleaning.publish_complete_columns(
        spark, f"{small}/bills.parquet", str(tmp_path)
    ).collect()
    published_df = storage.read_parquet(spark, str(tmp_path))
    assert published_df.columns == [row.column_name for row in report if row.kept]
    assert published_df.count() == len(load(small, "bills"))


def test_cli_runs_job_and_reports_failures(spark, small, tmp_path, capsys):
    assert cli.main(["score", f"{small}/applicants.parquet", small, str(tmp_path)]) == 0
    assert storage.read_parquet(spark, str(tmp_path)).count() == len(
        load(small, "applicants")
    )
    assert cli.main(["validate", f"{small}/raw_lines.parquet", small, "--strict"]) == 1
    assert "tabrisk: " in capsys.readouterr().err


def test_job_parameters_are_exposed_as_cli_options():
    args = cli.build_parser().parse_args(
        ["prepare", "in", "out", "--test-share", "0.3", "--no-scale"]
    )
    assert (args.test_share, args.seed, args.scale) == (0.3, 42, False)
