"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

from martlake.sources.schemas import MESSAGES_TABLE, RAW_TABLES


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in (*RAW_TABLES, MESSAGES_TABLE):
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _rows(records) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return _rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return _rows(con.execute(sql).fetchall())


def assert_same_rows(spark_df, con, sql: str, tol: float = 1e-6) -> None:
    got, want = spark_rows(spark_df), duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert len(a) == len(b), f"width {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), f"{a} != {b}"
            else:
                assert x == y, f"{a} != {b}"
