"""Time parsing and bucketing in UTC.

Buckets are computed on epoch microseconds, so a minute, hour or day is the
UTC one whatever the session time zone is; nulls stay null, which keeps the
null-time group that gold tables report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}

# ISO-8601 forms accepted for event and ingest times: a year, a year-month or a
# full date; after a full date optionally 'T' or a space and a time of day
# (hh:mm, hh:mm:ss, up to six fraction digits), then optionally 'Z' or +hh:mm.
ISO_TIME_PATTERN = (
    r"^\d{4}(-\d{2}(-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?)?)?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_time(text: Column | str) -> Column:
    """Parse ISO-8601 text to a timestamp; any other text gives null.

    Text without a zone is read as UTC. ``try_to_timestamp`` does the calendar
    checks (month 13, 24:00 and the like give null) and never raises, unlike
    ``to_timestamp`` under ANSI mode. The pattern check in front of it rejects
    forms the default parser would accept but the wire format does not, such
    as epoch digits, zone names or a bare time of day (which would silently
    take today's date).
    """
    t = F.regexp_replace(_col(text), r"^(.{10}[T ]\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?\z", "$1:00$2")  # seconds may be left out
    # Complete the text to a zoned instant so the session time zone plays no
    # part: a bare date gets midnight, a zone-less time gets 'Z'.
    zoned = (
        F.when(t.rlike(r"(Z|[+-]\d{2}:\d{2})$"), t)
        .when(~t.contains(":"), F.concat(t, F.substring(F.lit("0000-01-01T00:00:00Z"), F.length(t) + 1, 20)))
        .otherwise(F.concat(t, F.lit("Z")))
    )
    return F.when(t.rlike(ISO_TIME_PATTERN), F.try_to_timestamp(zoned))


def floor_time(ts: Column | str, grain: str) -> Column:
    """Floor a timestamp to a fixed UTC grain: second, minute, hour or day."""
    width = MICROS[grain]
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def minute_floor(ts: Column | str) -> Column:
    return floor_time(ts, "minute")


def hour_floor(ts: Column | str) -> Column:
    return floor_time(ts, "hour")


def day_floor(ts: Column | str) -> Column:
    return floor_time(ts, "day")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, used as the storage partition."""
    micros, day = F.unix_micros(_col(ts)), F.lit(MICROS["day"])
    days = F.call_function("div", micros - F.pmod(micros, day), day)  # whole numbers: doubles would round far-off days
    return F.date_from_unix_date(days.cast("int"))


def utc_iso_text(ts: Column | str) -> Column:
    """Render a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSSSS+00:00`` in UTC.

    The text is assembled from the UTC date and the microseconds of the day,
    so it does not depend on the session time zone and always carries six
    fraction digits, which makes the JSON round trip lossless.
    """
    micros = F.unix_micros(_col(ts))
    day_micros = F.pmod(micros, F.lit(MICROS["day"]))
    secs = F.floor(day_micros / F.lit(1_000_000))
    frac = F.pmod(day_micros, F.lit(1_000_000))
    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        F.lit("T"),
        F.lpad(F.floor(secs / 3600).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.pmod(secs, F.lit(60)).cast("string"), 2, "0"),
        F.lit("."),
        F.lpad(frac.cast("string"), 6, "0"),
        F.lit("+00:00"),
    )
