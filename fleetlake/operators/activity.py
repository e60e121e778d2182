"""What each vehicle did each day: minutes driven and minutes charging.

Readings are first reduced to one row per (vehicle, minute). A vehicle then
has at most one row per minute of the time span, however often it reports,
so the per-vehicle window that compares a minute with the one before stays
bounded even for a vehicle that sends a large share of all readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.times import MICROS, day_floor, minute_floor

# A parked minute counts as charging only when the battery rose since the
# vehicle's previous reporting minute, at most this many minutes earlier.
CHARGE_GAP_MINUTES = 10
# Battery values below this bound (0..100 after the range check) fit in the
# low bits of a reading's time-and-battery key.
BATTERY_SLOTS = 128


def time_battery_key(ts: str = "event_ts", battery: str = "battery_percent") -> Column:
    """One long that orders readings by time, then by battery.

    ``min`` and ``max`` of a long run in hash aggregation; over a struct of
    (time, battery) Spark would fall back to sorting every reading.
    """
    return F.unix_micros(ts) * F.lit(BATTERY_SLOTS) + F.col(battery)


def battery_of(key: Column) -> Column:
    """The battery part of ``time_battery_key``."""
    return F.pmod(key, F.lit(BATTERY_SLOTS)).cast("int")


def vehicle_minute_activity(silver: DataFrame) -> DataFrame:
    """Per vehicle and minute: readings, moving, parked throughout, last battery.

    Moving: some reading has a speed above 0 (NaN says nothing). Parked:
    every reading has speed exactly 0. The last battery is the one of the
    latest reading, the higher battery winning a tie in time. Rows without a
    vehicle or an event time are left out.
    """
    speed = F.col("speed_mph")
    known = silver.filter(F.col("vehicle_id").isNotNull() & F.col("event_ts").isNotNull())
    return known.groupBy("vehicle_id", minute_floor("event_ts").alias("minute_ts")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.max(F.when(~F.isnan(speed) & (speed > 0), 1).otherwise(0)).alias("moving"),
        F.min(F.when(speed == 0, 1).otherwise(0)).alias("parked"),
        battery_of(F.max(time_battery_key())).alias("last_battery"),
    )


def vehicle_daily_activity(silver: DataFrame, charge_gap_minutes: int = CHARGE_GAP_MINUTES) -> DataFrame:
    """Per vehicle and UTC day: readings, minutes reported, driven and charging.

    A charging minute is parked throughout and ends with a higher battery
    than the vehicle's previous reporting minute, if that minute lies at
    most ``charge_gap_minutes`` before. Clock-reset readings form their own
    early days. Ids compare exactly.
    """
    minutes = vehicle_minute_activity(silver)
    w = Window.partitionBy("vehicle_id").orderBy("minute_ts")
    prev_minute = F.lag("minute_ts").over(w)
    prev_battery = F.lag("last_battery").over(w)
    close = (F.unix_micros("minute_ts") - F.unix_micros(prev_minute)) <= F.lit(charge_gap_minutes * MICROS["minute"])
    charging = (F.col("parked") == 1) & close & (F.col("last_battery") > prev_battery)
    flagged = minutes.withColumn("charging", F.coalesce(charging, F.lit(False)).cast("int"))
    return flagged.groupBy("vehicle_id", day_floor("minute_ts").alias("day_ts")).agg(
        F.sum("readings").alias("readings"),
        F.count(F.lit(1)).alias("minutes_reported"),
        F.sum("moving").cast("bigint").alias("driving_minutes"),
        F.sum("charging").cast("bigint").alias("charging_minutes"),
    )


# A silence longer than this ends a vehicle's reporting session.
SESSION_GAP_MINUTES = 5


def vehicle_sessions(silver: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per reporting session of a vehicle: readings with no silence over ``gap_minutes``.

    Columns: vehicle_id, session_start and session_end (first and last
    reading), readings, minutes_reported, distance_miles (odometer range,
    null when no reading has one), battery_start and battery_end (of the
    first and last reading, the lower battery winning a tie in time at the
    start and the higher at the end), and max_speed_mph (NaN ignored).
    Rows without a vehicle or an event time are left out; ids compare
    exactly. Any silence longer than a minute lies between two per-minute
    rows, so the split is the same as over the raw readings.
    """
    speed = F.col("speed_mph")
    known = silver.filter(F.col("vehicle_id").isNotNull() & F.col("event_ts").isNotNull())
    minutes = known.groupBy("vehicle_id", minute_floor("event_ts").alias("minute_ts")).agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.min("odometer_miles").alias("min_odometer"),
        F.max("odometer_miles").alias("max_odometer"),
        F.min(time_battery_key()).alias("first_reading"),
        F.max(time_battery_key()).alias("last_reading"),
        F.max(F.when(~F.isnan(speed), speed)).alias("max_speed_mph"),
    )
    w = Window.partitionBy("vehicle_id").orderBy("minute_ts")
    silence = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(w))
    starts = F.coalesce(silence > F.lit(gap_minutes * MICROS["minute"]), F.lit(True)).cast("int")
    numbered = minutes.withColumn("session_no", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        numbered.groupBy("vehicle_id", "session_no")
        .agg(
            F.min("first_ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            F.sum("readings").alias("readings"),
            F.count(F.lit(1)).alias("minutes_reported"),
            (F.max("max_odometer") - F.min("min_odometer")).alias("distance_miles"),
            battery_of(F.min("first_reading")).alias("battery_start"),
            battery_of(F.max("last_reading")).alias("battery_end"),
            F.max("max_speed_mph").alias("max_speed_mph"),
        )
        .drop("session_no")
    )
