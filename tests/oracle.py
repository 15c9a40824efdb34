"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if type(v) is datetime.date:
        return datetime.datetime(v.year, v.month, v.day)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(pdf: pd.DataFrame, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in rec) for rec in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, tables_dir: str, digits: int = 9) -> None:
    got = spark_df.toPandas()
    want = duckdb_result(sql, tables_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got, digits), rows(want, digits)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
