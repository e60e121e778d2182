"""What newly arrived readings change in data already published or stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.cleaning import DEDUP_KEYS, dedup_events
from fleetlake.operators.metrics import minute_bucket


def gold_corrections(silver: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The vehicle minutes that ``arrivals`` add or change, with their metrics before and after.

    Both versions come from one aggregation over all readings, combined
    before the shuffle. Redeliveries count as readings. Null vehicles and
    null minutes are groups of their own.
    """
    columns = ["vehicle_id", "event_ts", "speed_mph", "battery_percent"]
    rows = silver.select(*columns, F.lit(False).alias("new")).union(arrivals.select(*columns, F.lit(True).alias("new")))
    old = lambda c: F.when(~F.col("new"), F.col(c))
    changed = minute_bucket(rows).groupBy("vehicle_id", "minute_ts").agg(
        F.avg(old("speed_mph")).alias("avg_speed_mph_before"), F.avg("speed_mph").alias("avg_speed_mph_after"),
        F.max(old("speed_mph")).alias("max_speed_mph_before"), F.max("speed_mph").alias("max_speed_mph_after"),
        F.min(old("battery_percent")).alias("min_battery_percent_before"), F.min("battery_percent").alias("min_battery_percent_after"),
        F.count_if(~F.col("new")).alias("n_before"), F.count(F.lit(1)).alias("event_count_after"),
    ).filter("event_count_after > n_before")
    known = F.col("n_before") > 0
    return changed.select(
        "vehicle_id", "minute_ts", F.when(known, "changed").otherwise("new").alias("change"),
        *[f"{c}_{when}" for c in ("avg_speed_mph", "max_speed_mph", "min_battery_percent") for when in ("before", "after")],
        F.when(known, F.col("n_before")).alias("event_count_before"), "event_count_after")


def missing_readings(found: DataFrame, silver: DataFrame) -> DataFrame:
    """The first-received copy of each reading of ``found`` whose event id and time ``silver`` does not hold; null equals null."""
    held = silver.select(*[F.col(k).alias(f"held_{k}") for k in DEDUP_KEYS])
    first, second = [F.col(k).eqNullSafe(F.col(f"held_{k}")) for k in DEDUP_KEYS]
    return dedup_events(found).join(held, first & second, "left_anti")
