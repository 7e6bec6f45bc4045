"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from depotflow.sources.schemas import TABLE_NAMES


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    return v


def rows_of(values) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in values]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           if not isinstance(x, tuple) else (False, "t", str(x))
                                           for x in r))


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    frame = rel.df()[columns]
    return rows_of(frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None))


def assert_same(df, con, sql: str):
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n spark  {a}\n duckdb {b}"
