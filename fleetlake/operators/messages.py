"""Broker records to bronze rows, and readings back to wire-format bodies.

The decode chain is three narrow steps (text, parse, expand) in one stage,
with a single ``from_json`` call per record.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.times import utc_iso_text
from fleetlake.functions.wire import body_text, decode_envelope, is_json_object

ENVELOPE_FIELDS = ["event_id", "vehicle_id", "event_time", "ingest_time", "source", "payload"]
COORDINATES = ["topic", "partition", "offset"]


def message_text(messages: DataFrame) -> DataFrame:
    """Keep only the body, read as UTF-8 text (column ``json``)."""
    return messages.select(body_text("value").alias("json"))


def parse_messages(messages: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Decode each body into a ``data`` struct against the fixed envelope.

    A bad body becomes nulls; it is neither dropped nor fatal. With
    ``keep_raw`` the body text and the record's coordinates are kept too, for
    audit and replay.
    """
    if not keep_raw:
        return message_text(messages).select(decode_envelope("json").alias("data"))
    text = body_text("value")
    return messages.select(
        decode_envelope(text).alias("data"),
        text.alias("raw_json"),
        *COORDINATES,
        F.col("timestamp").alias("broker_ts"),
    )


def expand_envelope(parsed: DataFrame) -> DataFrame:
    """Lift the six envelope fields to columns; ``payload`` stays nested.

    The struct is expanded through a generator (``inline``), which Catalyst
    does not push filters through. Selecting the fields directly would let a
    later filter on, say, the battery be rewritten into its own ``from_json``
    call, so every body would be parsed once per predicate. A null struct
    still yields its row of nulls.
    """
    extra = [c for c in parsed.columns if c != "data"]
    return parsed.select(F.inline(F.array("data")), *extra)


def decode_messages(messages: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Broker records to bronze rows, one row per record."""
    return expand_envelope(parse_messages(messages, keep_raw=keep_raw))


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Records whose body is not one JSON object, for a quarantine list.

    Such a body decodes to a bronze row of nulls. An object with missing,
    unknown or wrongly typed fields is decodable and is not listed.
    """
    return messages.filter(~is_json_object(body_text("value"))).select(
        *COORDINATES, F.col("timestamp").alias("broker_ts"), "value"
    )


def as_envelope(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver-shaped readings to bronze-shaped envelopes with text times.

    ``keep`` names extra columns to carry along unchanged.
    """
    return readings.select(
        *keep,
        "event_id",
        "vehicle_id",
        utc_iso_text("event_ts").alias("event_time"),
        utc_iso_text("ingest_ts").alias("ingest_time"),
        "source",
        F.struct("battery_percent", "speed_mph", "odometer_miles").alias("payload"),
    )


def envelope_json(envelopes: DataFrame) -> Column:
    """The JSON body of a bronze-shaped row; null values leave their field out."""
    text = F.to_json(F.struct(*[F.col(f) for f in ENVELOPE_FIELDS]))
    # Numbers such as NaN are bare on the wire. Quotes within text values are escaped, so only the field itself matches.
    return F.regexp_replace(text, r'"speed_mph":"(NaN|-?Infinity)"', '"speed_mph":$1')


def encode_messages(readings: DataFrame) -> DataFrame:
    """Silver readings to wire-format JSON bodies (column ``value``).

    Times are written in UTC with six fraction digits and ``+00:00``, NaN as
    NaN, text unchanged; decoding and refining a body gives the reading back.
    """
    env = as_envelope(readings)
    return env.select(envelope_json(env).alias("value"))


def offset_ranges(records: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Per topic and partition, the offsets (first, stop) from the first record at ``start`` to the first at ``end``.

    ``stop`` is excluded, and null if the partition ends before ``end``; partitions without a record from ``start`` on have no row.
    """
    since = lambda t: F.min(F.when(F.col("timestamp") >= F.lit(t), F.col("offset")))
    return records.groupBy("topic", "partition").agg(since(start).alias("first"), since(end).alias("stop")).filter(F.col("first").isNotNull())


def in_offset_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records within ``ranges`` (topic, partition, first, stop), which holds one row per partition."""
    r = F.broadcast(ranges.toDF("_topic", "_partition", "_first", "_stop"))
    inside = (F.col("offset") >= F.col("_first")) & (F.col("_stop").isNull() | (F.col("offset") < F.col("_stop")))
    return records.join(r, (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition")) & inside, "left_semi")
