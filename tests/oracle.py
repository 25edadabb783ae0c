"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duck(tables_dir)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    import datetime as _dt

    if v is None:
        return None
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return _dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            import datetime as _dt

            if isinstance(v, _dt.datetime):
                return v.replace(tzinfo=None)
        except Exception:
            pass
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((2, repr(v)))
    return out


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def close(a, b, rel=1e-7, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, rel: float = 1e-7) -> None:
    """Same column names, same row multiset (floats within ``rel``)."""
    got_pdf = spark_df.toPandas()
    want_pdf = run_sql(tables_dir, sql)
    assert list(got_pdf.columns) == list(want_pdf.columns), (list(got_pdf.columns), list(want_pdf.columns))
    got = sorted(rows_of(got_pdf), key=_sort_key)
    want = sorted(rows_of(want_pdf), key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
