"""Row comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    return tuple((x[0], "" if x[1] is None else str(x[1])) for x in row)


def _close(a, b):
    if a[0] == "n" and b[0] == "n":
        if a[1] is None or b[1] is None:
            return a[1] is b[1]
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def normalize(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_rows, duck_rows, ordered=False):
    a = normalize([tuple(r) for r in spark_rows])
    b = normalize(duck_rows)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"{x} != {y}"


def check_against_sql(df, con, sql, ordered=False):
    assert_same_rows(df.collect(), con.execute(sql).fetchall(), ordered=ordered)
