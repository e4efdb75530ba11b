"""Test-data folders, a DuckDB connection over the same extracts and comparisons of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ("opportunites", "propositions", "opportunites_maj"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def assert_rows_equal(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, ordered: bool = False):
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, f"{a} != {e}"
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), f"{a} != {e}"
            else:
                assert x == y, f"{a} != {e}"


def assert_matches_sql(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False):
    expected = con.sql(sql).df()
    actual = df.toPandas()
    assert list(actual.columns) == list(expected.columns)
    assert_rows_equal(rows_of(actual), rows_of(expected), ordered=ordered)
