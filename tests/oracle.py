"""Compares a job's rows with the DuckDB statement that states its result."""

import math
import os

import duckdb

from clientele.plans import sql as oracle_sql


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a) == str(b)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def differences(spark_df, data_dir, name, sql=None):
    con = duckdb.connect()
    for t in ("order_lines", "model_store", "line_feed"):
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(sql if sql is not None else oracle_sql.load(name))
    dcols = [d[0].lower() for d in res.description]
    drows = sorted([tuple(_norm(v) for v in r) for r in res.fetchall()], key=_key)
    srows = sorted([tuple(_norm(v) for v in r) for r in spark_df.collect()], key=_key)
    problems = []
    if [c.lower() for c in spark_df.columns] != dcols:
        problems.append(f"columns {spark_df.columns} vs {dcols}")
    if len(srows) != len(drows):
        problems.append(f"rows {len(srows)} vs {len(drows)}")
    bad = [(x, y) for x, y in zip(srows, drows) if not _close(x, y)]
    if bad:
        problems.append(f"{len(bad)} rows differ, e.g. {bad[0]}")
    return problems
