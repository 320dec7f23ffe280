"""Helpers for comparing Spark results with each other and with DuckDB reference queries."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from rosterflow import expected_sql
from rosterflow.sources.tables import TABLE_SCHEMAS, table_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        conn.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(name)
    return conn


def run_reference_sql(data_dir: str, name: str) -> duckdb.DuckDBPyRelation:
    """Run the reference query `name` in DuckDB against the tables in `data_dir`."""
    return _connect_duckdb(data_dir).sql(expected_sql.build_statement(name))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples in deterministic order."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def dump_parquet_text(directory: Path) -> str:
    """Dump all Parquet files under `directory` as text, including files no table references any more."""
    return "".join(
        str(pq.read_table(file).to_pylist()) for file in directory.rglob("*.parquet")
    )


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that two lists of rows are equal, ignoring order and tolerating floating-point rounding error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that `df` has the same columns, types and rows as the reference query `name`."""
    relation = run_reference_sql(data_dir, name)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert df.dtypes == list(
        zip(relation.columns, types)
    ), f"{df.dtypes} != {list(zip(relation.columns, types))}"
    assert_same_rows(df.collect(), relation.fetchall())


def _sort_rows(rows: list) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (type(value).__name__, 0 if value is None else value)
            for value in floats_last
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want
