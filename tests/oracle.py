"""Comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import math

from tests.conftest import duck


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), repr(x)) for x in row)


def rows_of_spark(df, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(data: str, sql: str, digits=6):
    con = duck(data)
    res = con.execute(sql).fetchall()
    return sorted((tuple(_norm(x, digits) for x in r) for r in res), key=_key)


def assert_matches_sql(df, data: str, sql: str, digits: int = 6):
    got = rows_of_spark(df, digits)
    want = rows_of_sql(data, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} vs sql {w}"
