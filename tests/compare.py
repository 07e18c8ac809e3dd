"""Multiset comparison of a Spark result with a DuckDB query stating the expected result."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("sale_feed", "feed_records", "prior_customers", "prior_products")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v), str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("n", v, None)
    if isinstance(v, bool):
        return ("b", v, None)
    if isinstance(v, int):
        return ("n", float(v), str(Decimal(v)))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat(), None)
    if isinstance(v, dt.date):
        return ("d", v.isoformat(), None)
    return ("s", v, None)


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, "", 0.0))
        else:
            kind, value, _ = _norm(v)
            if kind == "n":
                out.append((1, "n", float(f"{value:.6g}")))
            else:
                out.append((1, kind, str(value)))
    return tuple(out)


def _equal(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] == "n" and nb[0] == "n":
        x, y = na[1], nb[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    return na[:2] == nb[:2]


def assert_same_rows(actual_rows, expected_rows, rel: float = 1e-9, columns=None):
    actual = sorted((tuple(r) for r in actual_rows), key=_sort_key)
    expected = sorted((tuple(r) for r in expected_rows), key=_sort_key)
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            name = columns[j] if columns else j
            assert _equal(x, y, rel), f"row {i} column {name}: {x!r} != {y!r}\nactual={a}\nexpected={e}"


def check_against_sql(df, sql: str, folder: str, rel: float = 1e-9, drop: tuple[str, ...] = ()):
    """Compare ``df`` with ``sql`` over the tables of ``folder`` as multisets, same column names."""
    con = duck(folder)
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    expected = result.fetchall()
    keep = [c for c in df.columns if c not in drop]
    assert keep == [n for n in names if n not in drop], f"columns {keep} != {names}"
    idx = [names.index(c) for c in keep]
    expected = [tuple(r[i] for i in idx) for r in expected]
    actual = [tuple(r) for r in df.select(*keep).collect()]
    assert_same_rows(actual, expected, rel, keep)
