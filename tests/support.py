"""Helpers for comparing results and building small test tables. All rows built here are synthetic."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tabrisk.credit import CREDIT_COLUMNS, NUMERIC_COLUMNS, PREDICTORS

VALID_LINE = (
    "A11 6 A34 A43 1200 A65 A75 4 A93 A101 4 A121 40 A143 A152 2 A173 1 A192 A201 1"
)

_RESULT_CACHE: dict[tuple[Callable, str], Future] = {}


def get_data_folder(scale: str) -> str:
    """Return the shared data folder for a scale factor under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def load(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{table_path}/*.parquet" if table_path.is_dir() else str(table_path)
        ).create_view(table_path.stem)
    return connection


@contextmanager
def running(
    request, spark: SparkSession, data_dir: str
) -> Iterator[dict[Callable, Future]]:
    """Submit every selected ``query`` of a test module to a thread pool and yield the futures, keyed by query.

    Small jobs spend most of their time waiting, so running them concurrently is much faster.
    Results are cached across modules, so each query runs once per data folder.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "query" in item.fixturenames
    ]
    queries = dict.fromkeys(item.callspec.params["query"] for item in tests)
    with ThreadPoolExecutor(6) as pool:
        for query in queries:
            if (query, data_dir) not in _RESULT_CACHE:
                _RESULT_CACHE[query, data_dir] = pool.submit(
                    lambda query_fn: query_fn(spark, data_dir).toArrow(), query
                )
        yield {query: _RESULT_CACHE[query, data_dir] for query in queries}


def assert_same_rows(
    actual: pa.Table, expected: duckdb.DuckDBPyRelation, tolerance: float = 1e-9
) -> None:
    """Assert that column names, scalar types and rows match, ignoring row order; floats may differ by ``tolerance``."""
    left, right = actual, expected.to_arrow_table()
    assert left.column_names == right.column_names
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows, expected {right.num_rows}"
    scalar_fields = [
        field for field in left.schema if not pa.types.is_nested(field.type)
    ]
    for field in scalar_fields:
        assert field.type == right.schema.field(field.name).type, field.name
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    left, right = left.sort_by(sort_keys), right.sort_by(sort_keys)
    for name in left.column_names:
        if pa.types.is_floating(left[name].type):
            assert (
                left[name].is_null().to_pylist() == right[name].is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                left[name],
                right[name],
                rtol=tolerance,
                atol=tolerance / 100,
                err_msg=name,
            )
        else:
            pairs = zip(left[name].to_pylist(), right[name].to_pylist(), strict=True)
            mismatches = [pair for pair in pairs if pair[0] != pair[1]]
            assert not mismatches, f"{name}: {mismatches[:3]}"


def collect_by_key(df: DataFrame, key: str) -> dict:
    return {row[key]: row for row in df.collect()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_credit_record(**changes) -> dict:
    """Build a valid, typed credit record with optional field overrides."""
    fields = dict(zip(CREDIT_COLUMNS, VALID_LINE.split(), strict=True))
    return (
        fields
        | {name: int(fields[name]) for name in (*NUMERIC_COLUMNS, "credit_risk")}
        | changes
    )


def line(**changes) -> str:
    """Build a valid raw input line with optional field overrides."""
    return " ".join(map(str, make_credit_record(**changes).values()))


def form(**changes) -> dict:
    """Build valid form data with optional field overrides."""
    return {
        name: str(value)
        for name, value in make_credit_record().items()
        if name in PREDICTORS
    } | changes


def write_rows(path: Path, rows: list[dict], like: str) -> str:
    """Write ``rows`` to Parquet with the schema of the shared table ``like``; missing fields are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, pq.read_schema(f"{get_data_folder('sf0.001')}/{like}.parquet")
        ),
        path,
    )
    return str(path)


def build_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables to ``folder`` and symlink all other tables from the smallest shared dataset."""
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", rows, like=name)
    for table_path in Path(get_data_folder("sf0.001")).glob("*.parquet"):
        if table_path.stem not in tables:
            (folder / table_path.name).symlink_to(table_path)
    return str(folder)
