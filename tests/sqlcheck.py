"""Compare a Spark query result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "demo_records", "exam_values", "legacy_lines", "layout_programs", "listing_pages", "fetch_log", "held_files", "file_urls",
]


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-7, abs_: float = 1e-9) -> tuple[bool, str]:
    cols = spark_df.columns
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return False, f"reference lacks columns {missing}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected[cols].itertuples(index=False, name=None)]
    if len(got) != len(exp):
        return False, f"row counts differ: spark {len(got)} vs reference {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if a is None or b is None:
                if a is not b and not (a is None and b is None):
                    return False, f"column {c}: {a!r} vs {b!r} in {g} / {e}"
            elif isinstance(a, float) or isinstance(b, float):
                if not math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_):
                    return False, f"column {c}: {a!r} vs {b!r} in {g} / {e}"
            elif a != b:
                return False, f"column {c}: {a!r} vs {b!r} in {g} / {e}"
    return True, ""
