"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("box_scores", "box_score_lines", "salaries")


def duck(data_dir) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        return round(float(v), 9) + 0.0
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame) -> Counter:
    cols = list(pdf.columns)
    out = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(_norm(x) for x in rec)] += 1
    assert len(cols) == len(pdf.columns)
    return out


def spark_rows(df) -> tuple[list[str], Counter]:
    pdf = pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns)
    return df.columns, rows_of(pdf)


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    pdf = con.execute(sql).df()
    return list(pdf.columns), rows_of(pdf)


def assert_same(spark_df, con, sql: str, label: str = "") -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"{label}: columns differ {s_cols} vs {d_cols}"
    only_s = s_rows - d_rows
    only_d = d_rows - s_rows
    assert not only_s and not only_d, (
        f"{label}: {sum(s_rows.values())} vs {sum(d_rows.values())} rows; "
        f"only spark {list(only_s.items())[:3]}; only sql {list(only_d.items())[:3]}"
    )
