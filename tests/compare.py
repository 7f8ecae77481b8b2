"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = [
    "loans",
    "installments",
    "payments",
    "movements",
    "customers",
    "credit_lines",
    "loan_xref",
    "products",
    "frequencies",
    "ledger_params",
    "service_runs",
    "delivery_responses", "loan_month_ends",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, root: str, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows (in any order), else a short description."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(root, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalise(s_rows), normalise(d_rows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:limit]
    only_d = [r for r in b if r not in sa][:limit]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_s}; only duckdb: {only_d}"


def diff_frames(left, right, limit: int = 5) -> str | None:
    """None when two Spark results hold the same columns and rows (in any order)."""
    l_cols, l_rows = spark_rows(left)
    r_cols, r_rows = spark_rows(right)
    if l_cols != r_cols:
        return f"columns differ: {l_cols} vs {r_cols}"
    a, b = normalise(l_rows), normalise(r_rows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_l = [r for r in a if r not in sb][:limit]
    only_r = [r for r in b if r not in sa][:limit]
    return f"rows {len(a)} vs {len(b)}; only left: {only_l}; only right: {only_r}"
