"""Comparing query results as multisets of rows, independent of engine-specific value types.

Doubles are compared with a relative tolerance, because two engines may add the same values in a
different order: rows are sorted on a coarse form of every value, then matched pairwise.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

REL_TOL = 1e-9


def norm_value(v):
    """A hashable, engine-neutral form of one value (doubles kept exact)."""
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return (2, float(f"{v:.6g}")) if math.isfinite(v) else (3, v)
    if v is None:
        return (0, 0)
    if isinstance(v, tuple):
        return (4, tuple(_coarse(x) for x in v))
    return (1, str(type(v)), v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def norm_rows(rows) -> list:
    """Rows as sorted tuples of normalised values."""
    out = [tuple(norm_value(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple(_coarse(x) for x in r))


def same_rows(a: list, b: list) -> bool:
    """True when two normalised, sorted row lists are equal up to the double tolerance."""
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def diff(left: list, right: list, limit: int = 5) -> str:
    """A short description of how two row lists differ."""
    lc, rc = Counter(left), Counter(right)
    only_l = list((lc - rc).elements())[:limit]
    only_r = list((rc - lc).elements())[:limit]
    return f"{len(left)} vs {len(right)} rows; only in first: {only_l}; only in second: {only_r}"


def duckdb_rows(root: str, sql: str, tables) -> tuple[list[str], list]:
    """Run ``sql`` in DuckDB over the Parquet tables of ``root`` registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
