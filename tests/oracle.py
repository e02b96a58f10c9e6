"""Compare a Spark job with its DuckDB reference query over the same
stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "claim_records", "claim_outcomes", "claim_scores", "tuning_trials",
    "feature_picks", "model_grids", "class_weight_options",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, sql: str, base_dir: str, rel: float = 1e-6, ignore: tuple[str, ...] = ()) -> list[str]:
    """Returns a list of differences (empty when the results agree).
    Columns in ``ignore`` are left out of the comparison."""
    if ignore:
        spark_df = spark_df.drop(*ignore)
        sql = f"SELECT * EXCLUDE ({', '.join(ignore)}) FROM ({sql})"
    cols = spark_df.columns
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    con = duck(base_dir)
    rel_ = con.sql(sql)
    want_cols = [c for c in rel_.columns]
    want = [tuple(_norm(x) for x in r) for r in rel_.fetchall()]
    problems = []
    if [c.lower() for c in want_cols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark {cols} vs sql {want_cols}")
        return problems
    if len(got) != len(want):
        problems.append(f"row count differs: spark {len(got)} vs sql {len(want)}")
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    bad = 0
    for g, w in zip(got_s, want_s):
        if not _close(g, w, rel):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: spark {g} vs sql {w}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
