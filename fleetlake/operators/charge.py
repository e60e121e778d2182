"""The whole fleet's charge over time, silent vehicles included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.times import hour_floor

LOW_BATTERY = 20


def fleet_charge_state(silver: DataFrame, low: int = LOW_BATTERY) -> DataFrame:
    """Per UTC hour with readings: vehicles known so far and reporting, their mean battery and how many are below ``low``.

    A vehicle counts from its first reading on, at the battery of its latest
    reading before the hour's end (the lowest, if several share that time).
    Readings without a vehicle or time are left out.

    Each vehicle's readings are reduced to one row an hour, and those to what
    they change in the fleet's totals. Only one row per hour goes into the
    running sums, however large the fleet.
    """
    known = silver.filter(F.col("vehicle_id").isNotNull() & F.col("event_ts").isNotNull())
    # one long, so that the maximum is the latest time and then the lowest battery
    latest = F.max(F.unix_micros("event_ts") * 128 + (127 - F.col("battery_percent")))
    hours = known.groupBy("vehicle_id", hour_floor("event_ts").alias("hour_ts")).agg((127 - F.pmod(latest, F.lit(128))).alias("battery"))
    before = F.lag("battery").over(Window.partitionBy("vehicle_id").orderBy("hour_ts"))
    is_low = lambda battery: F.coalesce((F.col(battery) < low).cast("int"), F.lit(0))
    changes = hours.withColumn("before", before).groupBy("hour_ts").agg(
        F.count(F.lit(1)).alias("reporting_vehicles"),
        F.count_if(F.col("before").isNull()).alias("new"),
        F.sum(F.col("battery") - F.coalesce("before", F.lit(0))).alias("charge"),
        F.sum(is_low("battery") - is_low("before")).alias("low"))
    so_far = lambda c: F.sum(c).over(Window.orderBy("hour_ts"))
    return changes.select("hour_ts", so_far("new").alias("known_vehicles"), "reporting_vehicles",
                          (so_far("charge") / so_far("new")).alias("avg_battery_percent"), so_far("low").alias("low_vehicles"))
