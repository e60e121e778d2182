"""Vehicles that stop reporting: silences longer than a threshold.

Readings are first reduced to (vehicle, minute) with the first and last
event time of each minute. A vehicle then has at most one row per minute of
the time span, however often it reports, so the per-vehicle window below
stays bounded even for a vehicle that sends a large share of all readings.
Any silence of a minute or more lies between two such rows, so the gaps
found are the exact gaps between readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.times import minute_floor
from fleetlake.session import ensure_lineage_dir

DEFAULT_GAP_MINUTES = 30
# An event time this far before its ingest time may come from a device with a
# reset clock, or from a late upload; such readings count, and are marked.
SUSPECT_CLOCK_DAYS = 30


def _suspect(days: int):
    return F.coalesce(F.col("event_ts") < F.col("ingest_ts") - F.expr(f"INTERVAL {days} DAYS"), F.lit(False))


def vehicle_outages(silver: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES, as_of=None,
                    suspect_clock_days: int = SUSPECT_CLOCK_DAYS) -> DataFrame:
    """One row per silence longer than ``gap_minutes`` in a vehicle's readings.

    Columns: vehicle_id, silent_from (last reading before the silence),
    silent_until (next reading; null while still silent), gap_minutes,
    ongoing, and suspect_clock (true if all readings of the minute at either
    end of the silence have a suspect event time). No reading is left out. A vehicle silent at ``as_of`` (default: the newest reading of
    the fleet) has an ongoing outage. Ids compare exactly.
    """
    readings = silver.filter(F.col("vehicle_id").isNotNull() & F.col("event_ts").isNotNull())
    minutes = readings.groupBy("vehicle_id", minute_floor("event_ts").alias("minute_ts")).agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"),
        F.bool_and(_suspect(suspect_clock_days)).alias("suspect"),
    )
    if as_of is None:
        # The newest reading comes from the per-minute rows, materialised
        # once, so silver is not scanned a second time to find it.
        ensure_lineage_dir(silver.sparkSession)
        minutes = minutes.checkpoint()
        as_of = minutes.agg(F.max("last_ts")).first()[0]
    w = Window.partitionBy("vehicle_id").orderBy("minute_ts")
    nxt = minutes.withColumn("next_ts", F.lead("first_ts").over(w)).withColumn("next_suspect", F.lead("suspect", 1, False).over(w))
    end = F.coalesce(F.col("next_ts"), F.lit(as_of).cast("timestamp"))
    gap = (F.unix_micros(end) - F.unix_micros("last_ts")) / F.lit(60_000_000)
    return (
        nxt.withColumn("gap_minutes", gap)
        .filter(F.col("gap_minutes") > gap_minutes)
        .select(
            "vehicle_id",
            F.col("last_ts").alias("silent_from"),
            F.col("next_ts").alias("silent_until"),
            "gap_minutes",
            F.col("next_ts").isNull().alias("ongoing"),
            (F.col("suspect") | F.col("next_suspect")).alias("suspect_clock"),
        )
    )
