"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("trips", "stations", "trip_archives", "trip_scores")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return 0.0 if v == 0 else v
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    if type(v) is datetime.date:  # DuckDB gives a date as a timestamp at midnight
        return datetime.datetime(v.year, v.month, v.day)
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    def key(r):
        return tuple(
            (x is None, str(type(x)), round(x, 6) if isinstance(x, float) else (x if x is not None else 0))
            for x in r
        )

    return sorted(rows, key=key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    pdf = pd.DataFrame([tuple(r) for r in df.collect()], columns=cols)
    return cols, normalized_rows(pdf.astype(object).where(pdf.notna(), None), cols)


def assert_same_rows(spark_df, tables_dir: str, sql: str, rel: float = 1e-9) -> int:
    cols, got = spark_rows(spark_df)
    exp_df = duckdb_frame(tables_dir, sql)
    assert list(exp_df.columns) == cols, (list(exp_df.columns), cols)
    exp = normalized_rows(exp_df.astype(object).where(exp_df.notna(), None), cols)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-12), (g, e)
            else:
                assert a == b, (g, e)
    return len(got)
