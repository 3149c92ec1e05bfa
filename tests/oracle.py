"""Compare a Spark result with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("telemetry", "fault_dataset", "raw_lines", "csv_lines", "fault_catalog")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    """Run the SQL; null stays None and NaN stays NaN (a pandas frame of Python objects)."""
    cur = duck(folder).execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame([list(r) for r in cur.fetchall()], columns=cols, dtype=object)


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return ("num", float(v))
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return ("arr", tuple(_norm(x) for x in v))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    return ("val", v)


def _rows(df: pd.DataFrame, cols) -> list:
    return [tuple(_norm(x) for x in rec) for rec in df[cols].itertuples(index=False, name=None)]


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "arr":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a == b


def _sort_key(row):
    return tuple((t[0], round(t[1], 4)) if t[0] == "num" else (t[0], str(t[1:])) for t in row)


def assert_same(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame, cols=None, rel=1e-9, abs_=1e-6):
    cols = list(cols or spark_pdf.columns)
    assert list(sql_pdf.columns[: len(cols)]) == cols or set(cols) <= set(sql_pdf.columns), (
        f"columns differ: {list(sql_pdf.columns)} vs {cols}"
    )
    a = sorted(_rows(spark_pdf, cols), key=_sort_key)
    b = sorted(_rows(sql_pdf, cols), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def spark_pandas(df) -> pd.DataFrame:
    """Collect a Spark result with NaN kept apart from null."""
    rows = df.collect()
    return pd.DataFrame([list(r) for r in rows], columns=df.columns, dtype=object)
