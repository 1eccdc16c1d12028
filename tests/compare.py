"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("frame_messages", "label_responses", "archive_objects", "frame_records", "cameras")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables registered as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{float(np.float32(v)):.6g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


JSON_COLUMNS = ("labels",)


def _cell(name, v):
    if name in JSON_COLUMNS and isinstance(v, str):
        return _norm(json.loads(v))
    return _norm(v)


def spark_rows(df, columns):
    return Counter(tuple(_cell(c, r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_cell(c, row[i]) for c, i in zip(columns, idx)) for row in res.fetchall())


def diff(spark_counter: Counter, duck_counter: Counter, limit: int = 5) -> str:
    extra = list((spark_counter - duck_counter).items())[:limit]
    missing = list((duck_counter - spark_counter).items())[:limit]
    return f"only in spark: {extra}\nonly in sql: {missing}"
