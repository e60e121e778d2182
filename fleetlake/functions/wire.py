"""The JSON wire format of a reading.

Bodies are decoded once with ``from_json`` against the fixed envelope, in
permissive mode: a body that is not a JSON object gives nulls and a value of
the wrong type nulls only its own field. Nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.schemas import ENVELOPE

# Decoder options: the envelope's defaults, spelled out. NaN, Infinity and the
# like are numbers on this wire; producers sometimes send them.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def body_text(value: Column | str) -> Column:
    """A binary message body as UTF-8 text; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def _only_object(text: Column, schema: str) -> Column:
    """The text's JSON object, or null if it holds anything besides one object.

    A decoder stops after the first value it finds, so the text is read as the
    first of two elements of an array. The second holds a hash of the text: if
    it isn't found in its place, the text closed the array or added elements.
    """
    mark = F.xxhash64(text).cast("string")
    bare = F.btrim(text, F.lit(" \t\r\n"))
    two = F.when(bare.startswith("{") & bare.endswith("}"), F.concat(F.lit("["), text, F.lit(',{"event_id":"'), mark, F.lit('"}]')))
    values = F.from_json(two, f"ARRAY<{schema}>", JSON_OPTIONS)
    # bound to a name, so that the text is decoded once
    whole = F.transform(F.array(values), lambda v: F.when((F.size(v) == 2) & (F.get(v, F.lit(1))["event_id"] == mark), F.get(v, F.lit(0))))
    return F.get(whole, F.lit(0))


def decode_envelope(text: Column | str) -> Column:
    """Decode body text into the envelope struct (never fails, never drops)."""
    return _only_object(_col(text), ENVELOPE.simpleString())


def is_json_object(text: Column | str) -> Column:
    """True when the text is one well-formed JSON object, white space around it allowed.

    The probe reads its field as a string, so a wrongly typed value can never
    mark an object as broken.
    """
    return _only_object(_col(text), "STRUCT<event_id: STRING>").isNotNull()
