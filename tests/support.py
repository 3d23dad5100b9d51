"""Helpers shared by the tests: DuckDB views over a tables folder and row comparison."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

from pitchlens import schema as S


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the folder's tables as views under their names."""
    con = duckdb.connect()
    for t in ("pitches", "roster", "pitch_codes", "pitch_extracts", "detail_archive"):
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return repr([_norm(x) for x in v])
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, np.datetime64):
        v = pd.Timestamp(v).to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, float):
        return int(v) if v.is_integer() else round(v, 9)
    return str(v)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Order-insensitive, type-tolerant row multiset of a pandas frame."""
    return sorted((tuple(_norm(x) for x in r) for r in pdf[columns].itertuples(index=False)), key=repr)


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    a = spark_df.toPandas()
    b = con.execute(sql).fetchdf()
    cols = list(a.columns)
    assert sorted(cols) == sorted(b.columns), (cols, list(b.columns))
    ra, rb = rows_of(a, cols), rows_of(b, cols)
    if ra != rb:
        sa, sb = set(ra), set(rb)
        extra = [r for r in ra if r not in sb][:5]
        missing = [r for r in rb if r not in sa][:5]
        raise AssertionError(f"{len(ra)} vs {len(rb)} rows; only in Spark: {extra}; only in SQL: {missing}")
    return len(ra)


def pitches_frame(spark, rows: list[dict]):
    """A pitches DataFrame with the feed's schema from a few hand-written rows."""
    full = []
    for r in rows:
        base = {f.name: None for f in S.PITCHES.fields}
        base.update(r)
        full.append(tuple(base[f.name] for f in S.PITCHES.fields))
    return spark.createDataFrame(full, S.PITCHES)
