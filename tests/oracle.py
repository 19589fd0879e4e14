"""Comparing a Spark result with a DuckDB reference query over the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (x is pd.NaT or (isinstance(x, float) and math.isnan(x))) else x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(x) for x in r) for r in df.collect()]
    return df.columns, sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    rows = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
    return cols, sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """``None`` when both sides hold the same columns and rows, else a short
    description of the first differences."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    if s_rows == d_rows:
        return None
    s_set, d_set = set(s_rows), set(d_rows)
    only_s = [r for r in s_rows if r not in d_set][:limit]
    only_d = [r for r in d_rows if r not in s_set][:limit]
    return f"{len(s_rows)} vs {len(d_rows)} rows; only spark: {only_s}; only duckdb: {only_d}"
