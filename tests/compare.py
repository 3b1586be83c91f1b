"""Running reference SQL in DuckDB and comparing results as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection in UTC with every stored table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), canon(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return canon(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def spark_rows(df, cols: list[str]) -> collections.Counter:
    return collections.Counter(tuple(canon(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(con, sql: str, cols: list[str]) -> collections.Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    out = collections.Counter()
    for row in rel.fetchall():
        vals = []
        for i in idx:
            v = row[i]
            if isinstance(v, dict) and set(v) == {"key", "value"}:
                v = dict(zip(v["key"], v["value"]))
            vals.append(canon(v))
        out[tuple(vals)] += 1
    return out


def diff(a: collections.Counter, b: collections.Counter, n: int = 5) -> str:
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return f"{sum((a - b).values())} rows only in Spark, e.g. {only_a}; {sum((b - a).values())} only in SQL, e.g. {only_b}"
