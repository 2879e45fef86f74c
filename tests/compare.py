"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        # Spark map columns arrive as a list of (key, value) pairs from DuckDB
        # and as dicts from Spark; both become sorted pair lists.
        if v and isinstance(v[0], tuple) and len(v[0]) == 2:
            return sorted((_norm(a), _norm(b)) for a, b in v)
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"}:
            return sorted(zip(_norm(v["key"]), _norm(v["value"])))
        return sorted((_norm(a), _norm(b)) for a, b in v.items())
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same(spark_df, con, sql: str, key: list[str], tol: float = 1e-6, max_report: int = 5):
    columns = spark_df.columns
    got = rows_of([r.asDict(recursive=True) for r in spark_df.collect()], columns)
    exp_df = con.execute(sql).df()
    missing = [c for c in columns if c not in exp_df.columns]
    assert not missing, f"oracle lacks columns {missing}"
    exp = rows_of(exp_df.to_dict("records"), columns)
    idx = [columns.index(k) for k in key]

    def sort_key(row):
        return tuple("" if row[i] is None else str(row[i]) for i in idx)

    got.sort(key=sort_key)
    exp.sort(key=sort_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    bad = []
    for g, e in zip(got, exp):
        for c, a, b in zip(columns, g, e):
            if not _close(a, b, tol):
                bad.append((c, [g[i] for i in idx], a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:max_report]}"
