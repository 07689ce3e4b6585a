"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["card_payments", "netflows", "flow_text", "host_roles", "plant_readings", "attack_windows"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        return v.tolist()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows_of(df: pd.DataFrame, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df.to_dict("records")]


def assert_same(sdf, expected: pd.DataFrame, key, tol=1e-6, columns=None):
    got = sdf.toPandas()
    cols = columns or list(got.columns)
    assert set(cols) <= set(expected.columns), (cols, list(expected.columns))
    g = rows_of(got, cols)
    e = rows_of(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    ki = [cols.index(k) for k in key]

    def sk(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in ki))

    g.sort(key=sk)
    e.sort(key=sk)
    bad = [(a, b) for a, b in zip(g, e) if not all(_close(x, y, tol) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
