"""Gold aggregates over silver readings.

Each aggregate is one ``groupBy().agg()``: Spark combines map-side and
shuffles once on the grouping keys, so a busy vehicle only adds rows to
groups that are already small. The exact distinct count of the fleet windows
costs a second exchange; the approximate variants avoid it with mergeable
sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.times import day_floor, minute_floor

# log2 of the HLL sketch's register count: about 1.6% relative error, 4 KiB.
SKETCH_LG_K = 12


def minute_bucket(silver: DataFrame) -> DataFrame:
    """Add ``minute_ts``: the event time (not ingest time) floored to the UTC minute."""
    return silver.withColumn("minute_ts", minute_floor("event_ts"))


def vehicle_minute_metrics(silver: DataFrame) -> DataFrame:
    """Per vehicle and event minute: mean and top speed, lowest battery, rows.

    A null vehicle and a null minute are groups of their own; ids compare
    exactly. A NaN speed makes the group's mean and maximum NaN.
    """
    return (
        minute_bucket(silver)
        .groupBy("vehicle_id", "minute_ts")
        .agg(
            F.avg("speed_mph").alias("avg_speed_mph"),
            F.max("speed_mph").alias("max_speed_mph"),
            F.min("battery_percent").alias("min_battery_percent"),
            F.count(F.lit(1)).alias("event_count"),
        )
    )


def fleet_minute_metrics(silver: DataFrame) -> DataFrame:
    """Per event minute: mean speed over readings, lowest battery, rows."""
    return (
        minute_bucket(silver)
        .groupBy("minute_ts")
        .agg(
            F.avg("speed_mph").alias("avg_speed_mph_fleet"),
            F.min("battery_percent").alias("min_battery_percent_fleet"),
            F.count(F.lit(1)).alias("total_events"),
        )
    )


def _window_bounds(width: str):
    w = F.window("event_ts", width)
    return w, [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def vehicle_window_metrics(silver: DataFrame, width: str = "1 minute") -> DataFrame:
    """Per vehicle and tumbling window: bounds, mean battery and speed, rows.

    Windows are aligned to the epoch; rows without an event time are in no
    window. ``vin`` is the vehicle id, null forming its own group.
    """
    w, bounds = _window_bounds(width)
    return (
        silver.groupBy(F.col("vehicle_id").alias("vin"), w.alias("window"))
        .agg(
            F.avg("battery_percent").alias("avg_battery_level"),
            F.avg("speed_mph").alias("avg_speed"),
            F.count(F.lit(1)).alias("total_events"),
        )
        .select("vin", *bounds, "avg_battery_level", "avg_speed", "total_events")
    )


def fleet_window_metrics(silver: DataFrame, width: str = "1 minute") -> DataFrame:
    """Per tumbling window: distinct reporting vehicles, means over all rows, rows.

    ``total_vehicles`` is exact and counted over the window's own rows, so it
    cannot be summed from narrower windows.
    """
    w, bounds = _window_bounds(width)
    return (
        silver.groupBy(w.alias("window"))
        .agg(
            F.count_distinct("vehicle_id").alias("total_vehicles"),
            F.avg("battery_percent").alias("avg_battery_level"),
            F.avg("speed_mph").alias("avg_speed"),
            F.count(F.lit(1)).alias("total_events"),
        )
        .select(*bounds, "total_vehicles", "avg_battery_level", "avg_speed", "total_events")
    )


def vehicle_sketch(col: str = "vehicle_id"):
    """A mergeable HLL sketch of distinct vehicle ids (nulls ignored)."""
    return F.hll_sketch_agg(col, SKETCH_LG_K)


def approx_fleet_window_metrics(silver: DataFrame, width: str = "1 minute",
                                keep_sketch: bool = False) -> DataFrame:
    """Fleet windows with an approximate distinct vehicle count.

    One exchange instead of two. The sketch column can be kept and merged
    with ``hll_union_agg`` across batches or into wider windows; the other
    columns are exact.
    """
    w, bounds = _window_bounds(width)
    out = (
        silver.groupBy(w.alias("window"))
        .agg(
            vehicle_sketch().alias("vehicle_sketch"),
            F.avg("battery_percent").alias("avg_battery_level"),
            F.avg("speed_mph").alias("avg_speed"),
            F.count(F.lit(1)).alias("total_events"),
        )
        .withColumn("total_vehicles", F.hll_sketch_estimate("vehicle_sketch"))
    )
    cols = [*bounds, "total_vehicles", "avg_battery_level", "avg_speed", "total_events"]
    return out.select(*cols, *(["vehicle_sketch"] if keep_sketch else []))


def approx_active_vehicles_per_day(silver: DataFrame) -> DataFrame:
    """Per UTC day: approximate distinct vehicles, exact readings."""
    return (
        silver.filter(F.col("event_ts").isNotNull())
        .groupBy(day_floor("event_ts").alias("day_ts"))
        .agg(
            F.hll_sketch_estimate(vehicle_sketch()).alias("active_vehicles"),
            F.count(F.lit(1)).alias("total_events"),
        )
    )


# Vehicle minutes as stored ---------------------------------------------------
#
# Gold keeps per (vehicle, minute) the speed sum and count instead of the mean,
# so minutes can be rolled up to the fleet without reading silver again.


def vehicle_minute_state(silver: DataFrame) -> DataFrame:
    """Per vehicle and minute: speed sum and count, top speed, lowest battery, rows."""
    return (
        minute_bucket(silver)
        .groupBy("vehicle_id", "minute_ts")
        .agg(
            F.sum("speed_mph").alias("speed_sum"),
            F.count("speed_mph").alias("speed_n"),
            F.max("speed_mph").alias("max_speed_mph"),
            F.min("battery_percent").alias("min_battery_percent"),
            F.count(F.lit(1)).alias("event_count"),
        )
    )


def _mean(total: str, n: str):
    return F.when(F.col(n) > 0, F.col(total) / F.col(n))


def vehicle_minutes_from_state(state: DataFrame) -> DataFrame:
    """Vehicle-minute gold from its state: the mean is sum over count."""
    return state.select(
        "vehicle_id", "minute_ts", _mean("speed_sum", "speed_n").alias("avg_speed_mph"),
        "max_speed_mph", "min_battery_percent", "event_count",
    )


def fleet_minutes_from_state(state: DataFrame) -> DataFrame:
    """Fleet-minute gold from vehicle-minute state: a mean over readings, not over vehicles."""
    return (
        state.groupBy("minute_ts")
        .agg(
            F.sum("speed_sum").alias("speed_sum"),
            F.sum("speed_n").alias("speed_n"),
            F.min("min_battery_percent").alias("min_battery_percent_fleet"),
            F.sum("event_count").alias("total_events"),
        )
        .select("minute_ts", _mean("speed_sum", "speed_n").alias("avg_speed_mph_fleet"),
                "min_battery_percent_fleet", "total_events")
    )
