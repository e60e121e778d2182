"""Row comparison between Spark results and reference rows.

Values are compared exactly except doubles, which may differ in the last
bits because sums depend on order; NaN equals NaN and null equals null.
Timestamps are compared as naive UTC datetimes.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

REL_TOL = 1e-9
ABS_TOL = 1e-9


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (tuple, list)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((2, ""))
        elif isinstance(v, float):
            key.append((1, "nan") if math.isnan(v) else (0, f"{v:.6e}" if v else "0"))
        else:
            key.append((0, repr(v)))
    return key


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(result) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in result]


def assert_same_rows(actual, expected, ordered: bool = False, label: str = "") -> None:
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y) and all(same_value(p, q) for p, q in zip(x, y)), \
            f"{label}: row {i} differs:\n  got      {x}\n  expected {y}"
