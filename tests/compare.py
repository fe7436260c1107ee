"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        ts = value if value.tzinfo is not None else value.tz_localize("UTC")
        return int(ts.value // 1000)
    if hasattr(value, "timestamp") and hasattr(value, "tzinfo"):
        ts = pd.Timestamp(value)
        return _norm(ts)
    if isinstance(value, (list, tuple)):
        return tuple(sorted((_norm(v) for v in value), key=repr))
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "item"):
        return _norm(value.item())
    if value is pd.NA or value is pd.NaT:
        return None
    return value


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple, dict)) and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=repr)


def spark_rows(df, columns: list[str] | None = None) -> list[tuple]:
    columns = columns or df.columns
    return sorted(
        (tuple(_norm(v) for v in (row[c] for c in columns)) for row in df.select(*columns).collect()),
        key=repr,
    )


def assert_same(df, data_dir: str, sql: str) -> None:
    columns = df.columns
    got = spark_rows(df, columns)
    want = rows_of(duck(data_dir, sql), columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
