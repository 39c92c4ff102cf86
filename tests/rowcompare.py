"""Compare Spark rows with reference rows as bags, with a tolerance on doubles."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        elif isinstance(v, bool):
            out.append((2, str(v)))
        elif isinstance(v, (int,)):
            out.append((1, f"{float(v):.6e}"))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, columns, rel=1e-9, abs_tol=1e-9, key=None):
    """Both sides as lists of tuples in ``columns`` order; equal as bags up to tolerance.

    Rows are aligned by ``key`` (column positions) when given, else by all columns.
    """
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    pick = (lambda r: [r[i] for i in key]) if key else (lambda r: r)
    a.sort(key=lambda r: _sort_key(pick(r)) + _sort_key(r))
    e.sort(key=lambda r: _sort_key(pick(r)) + _sort_key(r))
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            assert _close(x, y, rel, abs_tol), f"column {c}: {x!r} != {y!r}\n  row {ra}\n  ref {re_}"
