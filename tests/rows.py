"""Helpers that turn Spark and DuckDB results into comparable multisets."""

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v, digits=6):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def multiset(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def spark_rows(df):
    return multiset(df.collect())


def duck_rows(con, sql):
    return multiset(con.sql(sql).fetchall())


def diff(a: Counter, b: Counter, limit=5):
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b
