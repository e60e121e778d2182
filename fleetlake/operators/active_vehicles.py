"""Exact counts of active vehicles over any span of days, from one small table.

Every vehicle id gets a number, and each day keeps a bitmap of the numbers that
reported: 4 KiB for every 32,768 vehicles. Bitmaps of several days are merged
and counted without reading silver again, where distinct counts can't be added
up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.times import utc_date


def number_vehicles(silver: DataFrame) -> DataFrame:
    """(vehicle_id, number) of every vehicle; write it once, as numbers differ between runs.

    Numbers are dense within each task of the aggregation, so few bitmaps are needed.
    """
    return silver.filter("vehicle_id IS NOT NULL").select("vehicle_id").distinct().withColumn("number", F.monotonically_increasing_id())


def daily_vehicles(silver: DataFrame, numbers: DataFrame) -> DataFrame:
    """(activity_date, bucket, vehicles): bitmaps of the vehicles active on each UTC date; needs an id and an event time."""
    active = silver.filter("vehicle_id IS NOT NULL AND event_ts IS NOT NULL").select(utc_date("event_ts").alias("activity_date"), "vehicle_id").distinct()
    return active.join(numbers, "vehicle_id").groupBy("activity_date", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("vehicles"))


def active_vehicle_trend(daily: DataFrame, week: int = 7) -> DataFrame:
    """Per active date: vehicles active on it, in the week that it ends, and on it but not in the ``week`` days before it."""
    dates = daily.select("activity_date").distinct()
    reached = daily.select(F.explode(F.sequence(F.lit(0), F.lit(week))).alias("age"), "activity_date", "bucket", "vehicles").select(
        F.date_add("activity_date", F.col("age")).alias("activity_date"), "age", "bucket", "vehicles").join(dates, "activity_date", "left_semi")

    def merged(ages: Column) -> Column:
        return F.bitmap_count(F.bitmap_or_agg(F.when(ages, F.col("vehicles")).otherwise(F.lit(b""))))

    age = F.col("age")
    counts = reached.groupBy("activity_date", "bucket").agg(
        merged(age == 0).alias("today"), merged(age < week).alias("in_week"), merged(age > 0).alias("earlier"), merged(age >= 0).alias("ever"))
    return counts.groupBy("activity_date").agg(
        F.sum("today").alias("active_vehicles"), F.sum("in_week").alias("active_7_days"), F.sum(F.col("ever") - F.col("earlier")).alias("newly_active"))
