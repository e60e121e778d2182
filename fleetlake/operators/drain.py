"""Battery drain per vehicle, split into driving and standing.

Steps between readings are taken within each minute first; only a minute's
first and last reading go on to the window over the whole vehicle. So a
vehicle that holds a large share of all readings is still spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.times import minute_floor


def _steps() -> list[Column]:
    """Sums over the steps from ``before`` to ``reading``; a reading without one before adds nothing."""
    rise = F.col("reading.odometer") - F.col("before.odometer")
    change = (F.col("reading.battery") - F.col("before.battery")).cast("long")
    total = lambda when, value: F.coalesce(F.sum(F.when(when, value)), F.lit(0))
    return [
        total(rise > 0, rise).cast("double").alias("miles"),
        total((rise > 0) & (change < 0), -change).alias("driving_drain"),
        total((rise <= 0) & (change < 0), -change).alias("standing_drain"),
        total(change > 0, change).alias("charged"),
    ]


def battery_drain(silver: DataFrame) -> DataFrame:
    """Per vehicle: miles driven, battery points lost while driving and standing, points charged, drain per 100 miles.

    A step leads from each reading to the vehicle's next, however long the
    gap; it is a drive if the odometer rises. Readings of the same vehicle and
    time count as one, with the lowest battery and the highest odometer.
    Readings without a vehicle, time or finite odometer are left out.
    """
    odometer = F.col("odometer_miles")
    known = silver.filter(F.col("vehicle_id").isNotNull() & F.col("event_ts").isNotNull() & ~F.isnan(odometer) & (F.abs(odometer) < float("inf")))
    known = known.select("vehicle_id", minute_floor("event_ts").alias("minute_ts"), "event_ts", "battery_percent", "odometer_miles")
    # Rows are a few bytes each in a shuffle and far more in memory, so adaptive execution would merge too many into one task.
    tasks = int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    readings = known.repartition(tasks, "vehicle_id", "minute_ts").groupBy("vehicle_id", "minute_ts", "event_ts").agg(
        F.min("battery_percent").alias("battery"), F.max("odometer_miles").alias("odometer"))
    readings = readings.select("vehicle_id", "minute_ts", "event_ts", F.struct("battery", "odometer").alias("reading"))

    minute = Window.partitionBy("vehicle_id", "minute_ts").orderBy("event_ts")
    near = readings.select("*", F.lag("reading").over(minute).alias("before"), F.lead("event_ts").over(minute).alias("next"))
    edges = near.filter(F.col("before").isNull() | F.col("next").isNull())
    earlier = F.lag("reading").over(Window.partitionBy("vehicle_id").orderBy("event_ts"))
    across = edges.select("vehicle_id", "reading", F.when(F.col("before").isNull(), earlier).alias("before"))
    steps = near.select("vehicle_id", "reading", "before").union(across)
    per_100 = F.when(F.col("miles") > 0, 100 * F.col("driving_drain") / F.col("miles"))
    return steps.groupBy("vehicle_id").agg(*_steps()).withColumn("drain_per_100_miles", per_100)
