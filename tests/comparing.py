"""Helpers of the tests: table folders, and rows of a job compared with rows of SQL that DuckDB runs over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from lendflow.sources.schemas import TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(folder: str) -> str:
    """A test-table folder under TEST_DATA_DIR; tests on a folder that is not there are skipped."""
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables under TEST_DATA_DIR")
    return path


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, decimal.Decimal):
        return str(value.normalize())
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    got = normalized(spark_rows(df))
    want = normalized(duck_rows(tables_dir, sql))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} duckdb {w}"
