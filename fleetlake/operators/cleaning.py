"""Bronze to silver: typing, range checks, required fields and deduplication.

All of these are narrow (no shuffle) except ``dedup_events``, which shuffles
once on its keys after a map-side top-1 per key, and ``dedup_stream``, which
keeps bounded state behind a watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.times import parse_iso_time
from fleetlake.schemas import SILVER_COLUMNS

DEDUP_KEYS = ("event_id", "event_ts")
REQUIRED_FIELDS = ("event_id", "vehicle_id", "event_ts", "speed_mph")


def parse_times(bronze: DataFrame) -> DataFrame:
    """Add ``event_ts`` and ``ingest_ts`` parsed from the text times.

    Unparsable text gives null and keeps the row.
    """
    return bronze.withColumn("event_ts", parse_iso_time("event_time")).withColumn(
        "ingest_ts", parse_iso_time("ingest_time")
    )


def flatten_payload(df: DataFrame) -> DataFrame:
    """Lift the payload fields and keep the eight silver columns."""
    return df.select(
        "event_id",
        "vehicle_id",
        "source",
        "event_ts",
        "ingest_ts",
        F.col("payload.battery_percent").alias("battery_percent"),
        F.col("payload.speed_mph").alias("speed_mph"),
        F.col("payload.odometer_miles").alias("odometer_miles"),
    )


def valid_battery(df: DataFrame, low: int = 0, high: int = 100) -> DataFrame:
    """Keep battery within [low, high]; null fails."""
    return df.filter(F.col("battery_percent").between(low, high))


def valid_speed(df: DataFrame, low: float = 0.0) -> DataFrame:
    """Keep speed >= low with no upper bound; null fails, NaN passes.

    Spark already orders NaN above every number, so ``isnan`` adds no rows;
    it keeps the test out of the Parquet scan. Row-group statistics leave
    NaN out, so a pushed-down ``>= low`` would skip a row group whose only
    passing readings are NaN.
    """
    speed = F.col("speed_mph")
    return df.filter((speed >= low) | F.isnan(speed))


def refine(bronze: DataFrame) -> DataFrame:
    """Bronze rows to default silver: parse times, flatten, range checks.

    No deduplication and no required fields; a repeated bronze row gives a
    repeated silver row.
    """
    return valid_speed(valid_battery(flatten_payload(parse_times(bronze))))


def usable_speed(speed: Column) -> Column:
    return speed.isNotNull() & ~F.isnan(speed)


def require_fields(df: DataFrame, cols: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Drop rows missing any of ``cols``; a NaN speed counts as missing.

    Empty or white-space-only text counts as present.
    """
    cond = F.lit(True)
    for c in cols:
        col = F.col(c)
        cond = cond & (usable_speed(col) if c == "speed_mph" else col.isNotNull())
    return df.filter(cond)


def first_received_order() -> list[Column]:
    """Which copy of a reading wins: earliest ingest time, then the payload.

    Nulls sort last; Spark orders NaN above every number and strings by code
    point, as the rule asks.
    """
    return [
        F.col("ingest_ts").asc_nulls_last(),
        F.col("vehicle_id").asc_nulls_last(),
        F.col("source").asc_nulls_last(),
        F.col("battery_percent").asc_nulls_last(),
        F.col("speed_mph").asc_nulls_last(),
        F.col("odometer_miles").asc_nulls_last(),
    ]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order``; null keys compare equal.

    ``row_number() == 1`` is planned as a partial WindowGroupLimit before the
    exchange, so even a key that holds a large share of the rows reaches its
    reducer as at most one row per map partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def dedup_events(silver: DataFrame, keys: Sequence[str] = DEDUP_KEYS) -> DataFrame:
    """One reading per key, the first received copy, columns unchanged.

    The documented keys are event id and event time; ids are clock values and
    not unique across vehicles, so a fleet may prefer to add ``vehicle_id``.
    """
    return first_per_key(silver, keys, first_received_order()).select(*SILVER_COLUMNS)


def dedup_stream(silver: DataFrame, delay: str = "10 minutes",
                 keys: Sequence[str] = DEDUP_KEYS) -> DataFrame:
    """Streaming deduplication with bounded state.

    The first arrival of a key wins; rows more than ``delay`` behind the
    watermark are dropped, and state for older keys is evicted. This equals
    ``dedup_events`` only when repeats are identical and arrive in time.
    """
    if "event_ts" not in keys:
        raise ValueError("the watermark column event_ts must be one of the keys")
    return silver.withWatermark("event_ts", delay).dropDuplicates(list(keys))


def refine_strict(bronze: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Silver with required fields and streaming deduplication."""
    return dedup_stream(require_fields(refine(bronze)), delay=delay)


def clean(silver: DataFrame) -> DataFrame:
    """Batch silver as documented: required fields present, then deduplicated.

    Required fields go first, since deduplication treats null keys as equal
    and would otherwise merge unrelated rows.
    """
    return dedup_events(require_fields(silver))
