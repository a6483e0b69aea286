"""Helpers to compare Spark results with DuckDB results as multisets of rows.

Doubles are compared with a relative tolerance (and tiny values as zero),
since the two engines sum in different orders.
"""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd

REL_TOL = 1e-6
ABS_TOL = 1e-9


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    if isinstance(v, float):
        return ("f", 0.0 if abs(v) < 1e-9 else float(f"{v:.9g}"))
    if isinstance(v, tuple):
        return tuple(_key(x) for x in v)
    return (type(v).__name__, v)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    sub = pdf[list(columns)].astype(object)
    sub = sub.where(sub.notna(), None)
    out = [tuple(_norm(v) for v in row) for row in sub.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: repr(_key(r)))


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    data = [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]
    return sorted(data, key=lambda r: repr(_key(r)))


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def diff(a: list[tuple], b: list[tuple], limit: int = 3) -> str:
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)][:limit]
    return f"rows {len(a)} vs {len(b)}; first differences: {bad}"
