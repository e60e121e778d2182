"""Normalised vehicle ids and sources, to find mis-keyed cars and producers.

Gold compares ids and sources exactly, as stored. These reports show where
the same car or ingestion path arrives under several spellings: upper-cased,
padded with white space, or with a suffix after the id. Both are two-step
aggregations (per raw spelling first, then per normalised key), so a
spelling that carries a large share of the rows only adds to one small
partial group per task, and no group is ever collected into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.times import hour_floor
from fleetlake.operators import metrics

# A vehicle id is a UUID (written lower-case) or a 17-character VIN (written
# upper-case); either may be followed by a suffix that starts with a
# character that cannot continue the id.
UUID_PREFIX = r"^([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})"
VIN_PREFIX = r"^([A-Z0-9]{17})([^A-Z0-9]|$)"
EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(text: Column | str) -> Column:
    """Text without white space at either end (tabs and newlines too)."""
    return F.regexp_replace(_col(text), EDGE_SPACE, "")


def normalised_source(source: Column | str = "source") -> Column:
    """A source name trimmed and lower-cased; null stays null."""
    return F.lower(trimmed(source))


def canonical_vehicle_id(vehicle_id: Column | str = "vehicle_id") -> Column:
    """The id a spelling stands for: its leading UUID (lower-case) or VIN (upper-case).

    White space around the id and any suffix after it are dropped; text
    that starts with neither form is only trimmed. Null stays null.
    """
    t = trimmed(vehicle_id)
    uuid = F.regexp_extract(F.lower(t), UUID_PREFIX, 1)
    vin = F.regexp_extract(F.upper(t), VIN_PREFIX, 1)
    return F.when(uuid != "", uuid).when(vin != "", vin).otherwise(t)


def source_mix_per_hour(silver: DataFrame) -> DataFrame:
    """Per UTC event hour and normalised source: readings and raw spellings.

    ``raw_forms`` counts the distinct stored spellings behind the normalised
    name, so a value above one points at a producer that mis-writes it. Null
    sources and null hours are groups of their own (a null source has no
    spelling, so its ``raw_forms`` is 0).
    """
    per_spelling = silver.groupBy(
        hour_floor("event_ts").alias("hour_ts"), F.col("source").alias("raw_source")
    ).agg(F.count(F.lit(1)).alias("readings"))
    # Normalised once per (hour, spelling) group, not once per reading.
    return per_spelling.groupBy("hour_ts", normalised_source("raw_source").alias("source")).agg(
        F.sum("readings").alias("readings"),
        F.count("raw_source").alias("raw_forms"),
    )


def vehicle_id_variants(silver: DataFrame) -> DataFrame:
    """Every spelling of a vehicle id that shares its canonical id with another.

    One row per (canonical_id, vehicle_id) whose canonical id is written in
    more than one way: the readings under that exact spelling, the number
    of spellings of the canonical id, and its readings over all spellings.
    """
    spellings = silver.filter(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("readings")
    ).withColumn("canonical_id", canonical_vehicle_id("vehicle_id"))
    per_id = spellings.groupBy("canonical_id").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("readings").alias("canonical_readings"),
    ).filter(F.col("spellings") > 1)
    return spellings.join(per_id, "canonical_id").select(
        "canonical_id", "vehicle_id", "readings", "spellings", "canonical_readings"
    )


def canonical_vehicle_minute_metrics(silver: DataFrame) -> DataFrame:
    """Vehicle-minute gold keyed by canonical vehicle id, spellings of one car folded together.

    Same columns and rules as the exact-id gold (null vehicle and null
    minute are groups of their own, NaN speed makes mean and maximum NaN);
    only ``vehicle_id`` is the canonical id. The id is normalised per row
    inside the scan stage, before the map-side partial aggregation.
    """
    return metrics.vehicle_minute_metrics(silver.withColumn("vehicle_id", canonical_vehicle_id("vehicle_id")))
