"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math


def norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df, places: int = 6):
    return sorted((tuple(norm(x, places) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str, places: int = 6):
    rel = con.sql(sql)
    return list(rel.columns), sorted((tuple(norm(x, places) for x in r) for r in rel.fetchall()), key=repr)
