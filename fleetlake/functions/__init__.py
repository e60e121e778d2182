"""Column-level building blocks: time parsing and bucketing, JSON wire format."""

from fleetlake.functions.times import (
    day_floor,
    floor_time,
    hour_floor,
    minute_floor,
    parse_iso_time,
    utc_date,
    utc_iso_text,
)
from fleetlake.functions.wire import body_text, decode_envelope, is_json_object

__all__ = [
    "body_text",
    "day_floor",
    "decode_envelope",
    "floor_time",
    "hour_floor",
    "is_json_object",
    "minute_floor",
    "parse_iso_time",
    "utc_date",
    "utc_iso_text",
]
