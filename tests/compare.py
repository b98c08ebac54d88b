"""Order-insensitive comparison of query results with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def same_rows(got: list, want: list) -> tuple[bool, str]:
    """True if both hold the same rows in any order; a message on the first difference."""
    g = sorted((_norm(tuple(r)) for r in got), key=_key)
    w = sorted((_norm(tuple(r)) for r in want), key=_key)
    if len(g) != len(w):
        return False, f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        if not _close(a, b):
            return False, f"row {a} != expected {b}"
    return True, ""
