"""Plain-Python readings of the wire format, used as brute-force references.

They decode one record at a time with the json module, applying the
envelope's rules field by field, with no Spark involved.
"""

from __future__ import annotations

import json
import math

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
SPECIAL_DOUBLES = {"NaN": math.nan, "Infinity": math.inf, "+Infinity": math.inf, "-Infinity": -math.inf}


class Num(str):
    """A JSON number kept as its text, with whether it had a fraction or exponent."""

    def __new__(cls, text, integral):
        obj = super().__new__(cls, text)
        obj.integral = integral
        return obj


def _loads(text):
    return json.loads(
        text,
        parse_int=lambda s: Num(s, True),
        parse_float=lambda s: Num(s, False),
        parse_constant=lambda s: Num(s, False),
    )


def body_text(value):
    return None if value is None else bytes(value).decode("utf-8", errors="replace")


def parse_object(text):
    """The decoded dict, or None when the text is not one JSON object."""
    if text is None:
        return None
    try:
        obj = _loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _raw(v):
    if isinstance(v, Num):
        return str(v)
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def as_string(v):
    if v is None:
        return None
    return v if isinstance(v, str) and not isinstance(v, Num) else _raw(v)


def as_int(v):
    if isinstance(v, Num) and v.integral:
        n = int(v)
        return n if INT_MIN <= n <= INT_MAX else None
    return None


def as_double(v):
    if isinstance(v, Num):
        return SPECIAL_DOUBLES[str(v)] if str(v) in SPECIAL_DOUBLES else float(v)
    if isinstance(v, str) and v in SPECIAL_DOUBLES:
        return SPECIAL_DOUBLES[v]
    return None


def decode(value):
    """One bronze row (event_id, vehicle_id, event_time, ingest_time, source, payload)."""
    obj = parse_object(body_text(value)) or {}
    p = obj.get("payload")
    payload = None
    if isinstance(p, dict):
        payload = (as_int(p.get("battery_percent")), as_double(p.get("speed_mph")), as_double(p.get("odometer_miles")))
    return tuple(as_string(obj.get(f)) for f in ("event_id", "vehicle_id", "event_time", "ingest_time", "source")) + (payload,)
