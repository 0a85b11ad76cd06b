"""Row comparison for Spark and DuckDB results: multisets, floats with tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif v is None:
            out.append((0, 0))
        elif isinstance(v, tuple):
            out.append((2, tuple(float(f"{x:.6g}") if isinstance(x, float) else x for x in v)))
        else:
            out.append((3, v))
    return tuple((t, str(x)) for t, x in out)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(actual, expected, context: str = "") -> None:
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"{context}: {len(a)} rows against {len(e)} expected"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), \
            f"{context}: row {i} differs:\n  got      {x}\n  expected {y}"
