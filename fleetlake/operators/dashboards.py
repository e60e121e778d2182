"""Dashboard queries over gold: filters, metric series, rankings and tiles.

``metric_series`` is the general form (bucket a time column to a grain and
aggregate, optionally per series); the saved and suggested charts are presets
of it. Means at a coarser grain are weighted by the reading count, because a
mean of means is wrong. Top-k queries always give a total order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.times import MICROS, floor_time
from fleetlake.operators.cleaning import first_per_key

CALENDAR_GRAINS = ("week", "month", "quarter", "year")


def _ts(value):
    if value is None or isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if isinstance(value, datetime):
        return F.lit(value)
    raise TypeError(f"not a time bound: {value!r}")


def time_range(gold: DataFrame, start=None, end=None, time_col: str = "minute_ts") -> DataFrame:
    """Keep ``start <= time < end``; an absent bound is open.

    A null time is in range only when both bounds are absent. Bounds are
    literals, so the filter reaches the Parquet scan of a stored gold table.
    """
    t = F.col(time_col)
    cond = None
    if start is not None:
        cond = t >= _ts(start)
    if end is not None:
        upper = t < _ts(end)
        cond = upper if cond is None else cond & upper
    return gold if cond is None else gold.filter(cond)


def for_vehicles(gold: DataFrame, ids, broadcast_ids: bool = False) -> DataFrame:
    """Keep rows of the chosen vehicles, compared exactly; null never matches.

    ``ids`` is a list of ids or a one-column DataFrame of them. A DataFrame
    is applied as a semi-join, so a long list never passes through the
    driver; repeats in it change nothing. Set ``broadcast_ids`` only when the
    id frame is known to be small (a top-k, say); otherwise adaptive
    execution picks the join at run time from the measured size.
    """
    if isinstance(ids, DataFrame):
        chosen = ids.select(F.col(ids.columns[0]).alias("_vid")).distinct()
        if broadcast_ids:
            chosen = F.broadcast(chosen)
        return gold.join(chosen, gold["vehicle_id"] == chosen["_vid"], "left_semi")
    return gold.filter(F.col("vehicle_id").isin(list(dict.fromkeys(ids))))


def busiest_vehicles(silver: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` vehicle ids with most rows, ties to the smaller id."""
    return (
        silver.filter(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .count()
        .orderBy(F.col("count").desc(), F.col("vehicle_id").asc())
        .limit(n)
        .select("vehicle_id")
    )


def bucket(time_col: str, grain: str) -> Column:
    """A time column floored to a grain, in UTC."""
    if grain in MICROS:
        return floor_time(time_col, grain)
    if grain in CALENDAR_GRAINS:
        return F.date_trunc(grain, F.col(time_col))
    raise ValueError(f"unknown grain {grain!r}")


def weighted_mean(value: str, weight: str) -> Column:
    """sum(value * weight) / sum(weight): the mean over the underlying rows."""
    return F.sum(F.col(value) * F.col(weight)) / F.sum(weight)


def metric_series(gold: DataFrame, metrics: Mapping[str, Column], grain: str = "minute",
                  by: Sequence[str] = (), time_col: str = "minute_ts",
                  bucket_col: str | None = None) -> DataFrame:
    """Bucket ``time_col`` to ``grain`` and aggregate ``metrics`` per bucket and series.

    ``metrics`` maps output names to aggregate expressions. Empty buckets
    have no row and are not filled; a null time forms one null bucket.
    """
    name = bucket_col or time_col
    return gold.groupBy(bucket(time_col, grain).alias(name), *by).agg(
        *[expr.alias(out) for out, expr in metrics.items()]
    )


def battery_over_time(vehicle_minute: DataFrame, grain: str = "minute") -> DataFrame:
    """Lowest battery per bucket across all vehicles."""
    return metric_series(vehicle_minute, {"min_battery_percent": F.min("min_battery_percent")}, grain)


def chart_extremes(series: DataFrame, value: str, start: str, end: str, columns: int, time_col: str = "minute_ts") -> DataFrame:
    """Cut a series from ``start`` (inclusive) to ``end`` (exclusive) to a chart of some columns, keeping every dip and peak.

    Each column keeps its first and last point and the earliest with the least and with the greatest value. A null value is
    neither. Applied to its own output, it changes nothing.
    """
    begin, until = (F.unix_micros(F.lit(t).cast("timestamp")) for t in (start, end))
    micros, v = F.unix_micros(time_col), F.col(value)
    column = F.call_function("div", (micros - begin) * columns, until - begin).cast("int")
    values = series.filter((micros >= begin) & (micros < until)).groupBy(column.alias("chart_column"), value).agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last"))
    whole = Window.partitionBy("chart_column")
    extreme = (v == F.min(value).over(whole)) | (v == F.max(value).over(whole)) | (F.col("first") == F.min("first").over(whole))
    times = F.array(F.when(extreme, F.col("first")), F.when(F.col("last") == F.max("last").over(whole), F.col("last")))
    kept = values.withColumn("times", F.array_distinct(F.array_compact(times)))
    return kept.select("chart_column", F.explode("times").alias(time_col), value)


def events_per_minute(vehicle_minute: DataFrame, grain: str = "minute") -> DataFrame:
    """Readings per bucket across the fleet."""
    return metric_series(vehicle_minute, {"event_count": F.sum("event_count")}, grain)


def avg_speed_over_time(vehicle_minute: DataFrame, grain: str = "minute") -> DataFrame:
    """Fleet mean speed per bucket, weighted by readings."""
    return metric_series(vehicle_minute, {"avg_speed_mph": weighted_mean("avg_speed_mph", "event_count")}, grain)


def max_speed_per_minute(vehicle_minute: DataFrame, grain: str = "minute") -> DataFrame:
    """Top speed per bucket; NaN is above every number."""
    return metric_series(vehicle_minute, {"max_speed_mph": F.max("max_speed_mph")}, grain)


def fleet_speed_over_time(fleet_minute: DataFrame, grain: str = "hour") -> DataFrame:
    """Fleet mean speed per bucket from fleet-minute gold, weighted by readings."""
    return metric_series(
        fleet_minute,
        {
            "avg_speed_mph_fleet": weighted_mean("avg_speed_mph_fleet", "total_events"),
            "total_events": F.sum("total_events"),
        },
        grain,
        bucket_col=f"{grain}_ts",
    )


def avg_battery_over_time(vehicle_window: DataFrame) -> DataFrame:
    """Mean battery per window start over all vehicles, weighted by readings."""
    return vehicle_window.groupBy("window_start").agg(
        weighted_mean("avg_battery_level", "total_events").alias("avg_battery_level"),
        F.sum("total_events").alias("total_events"),
    )


def rollup_vehicle_minutes(vehicle_minute: DataFrame, grain: str, by: Sequence[str] = ()) -> DataFrame:
    """Roll vehicle-minute gold up to a coarser grain, optionally per series.

    Counts add, extremes take their extreme, the mean is weighted by
    readings; the result equals aggregating silver directly at that grain.
    """
    return metric_series(
        vehicle_minute,
        {
            "avg_speed_mph": weighted_mean("avg_speed_mph", "event_count"),
            "max_speed_mph": F.max("max_speed_mph"),
            "min_battery_percent": F.min("min_battery_percent"),
            "event_count": F.sum("event_count"),
        },
        grain,
        by=by,
        bucket_col=f"{grain}_ts",
    )


def vehicle_hourly_series(vehicle_minute: DataFrame) -> DataFrame:
    """Per vehicle and UTC hour: readings, weighted mean speed, top speed, lowest battery."""
    out = rollup_vehicle_minutes(vehicle_minute, "hour", by=["vehicle_id"])
    return out.select("vehicle_id", "hour_ts", "avg_speed_mph", "max_speed_mph",
                      "min_battery_percent", "event_count")


def fleet_daily_summary(vehicle_minute: DataFrame) -> DataFrame:
    """Per UTC day for the whole fleet: readings, weighted mean speed, extremes."""
    return rollup_vehicle_minutes(vehicle_minute, "day")


def fleet_grains(vehicle_minute: DataFrame, minutes: Sequence[int] = (5, 15, 30)) -> DataFrame:
    """The fleet's series at several grains between minute and hour, one row per grain and bucket with readings.

    Minutes are combined per vehicle first, so a vehicle counts once in a bucket without a distinct count.
    """
    micros, width = F.unix_micros("minute_ts"), F.col("grain_minutes").cast("long") * MICROS["minute"]
    rows = vehicle_minute.withColumn("grain_minutes", F.explode(F.array(*map(F.lit, minutes))))
    rows = rows.withColumn("bucket_ts", F.timestamp_micros(micros - F.pmod(micros, width)))
    combined = lambda speed: [F.sum("event_count").alias("event_count"), F.min("min_battery_percent").alias("min_battery_percent"),
                              F.max("max_speed_mph").alias("max_speed_mph"), F.sum(speed).alias("speed_sum")]
    vehicles = rows.groupBy("grain_minutes", "bucket_ts", "vehicle_id").agg(*combined(F.col("avg_speed_mph") * F.col("event_count")))
    fleet = vehicles.groupBy("grain_minutes", "bucket_ts").agg(*combined(F.col("speed_sum")), F.count("vehicle_id").alias("total_vehicles"))
    return fleet.select("grain_minutes", "bucket_ts", "event_count", "min_battery_percent", "max_speed_mph",
                        (F.col("speed_sum") / F.col("event_count")).alias("avg_speed_mph"), "total_vehicles")


def fleet_charts(vehicle_minute: DataFrame, fleet_minute: DataFrame) -> DataFrame:
    """The dashboard's fleet charts side by side: one row per minute, a null minute included."""
    charts = vehicle_minute.groupBy("minute_ts").agg(
        F.min("min_battery_percent").alias("min_battery_percent"), F.sum("event_count").alias("event_count"),
        F.max("max_speed_mph").alias("max_speed_mph"), F.count("vehicle_id").alias("total_vehicles"))
    speeds = fleet_minute.select(F.col("minute_ts").alias("at"), "avg_speed_mph_fleet")
    return charts.join(speeds, F.col("minute_ts").eqNullSafe(F.col("at"))).drop("at")


def total_events(fleet_minute: DataFrame) -> DataFrame:
    """One row: all readings; null for empty input."""
    return fleet_minute.agg(F.sum("total_events").alias("total_events"))


def row_count(gold: DataFrame) -> DataFrame:
    """One row: the number of gold rows; zero for empty input."""
    return gold.agg(F.count(F.lit(1)).alias("row_count"))


def latest_per_vehicle(vehicle_minute: DataFrame) -> DataFrame:
    """Each vehicle's newest gold row; a null minute counts as oldest."""
    return first_per_key(vehicle_minute, ["vehicle_id"], [F.col("minute_ts").desc_nulls_last()])


def latest_reading_per_vehicle(silver: DataFrame) -> DataFrame:
    """Each vehicle's newest reading by event time, from silver.

    Ties go to the latest ingest time, then to the smaller id and payload.
    """
    order = [
        F.col("event_ts").desc(),
        F.col("ingest_ts").desc_nulls_last(),
        F.col("event_id").asc_nulls_last(),
        F.col("battery_percent").asc_nulls_last(),
        F.col("speed_mph").asc_nulls_last(),
        F.col("odometer_miles").asc_nulls_last(),
    ]
    known = silver.filter(F.col("vehicle_id").isNotNull() & F.col("event_ts").isNotNull())
    return first_per_key(known, ["vehicle_id"], order).select(
        "vehicle_id", "event_ts", "ingest_ts", "event_id", "source",
        "battery_percent", "speed_mph", "odometer_miles",
    )


def recent_vehicle_minutes(vehicle_minute: DataFrame, n: int = 100) -> DataFrame:
    """The newest ``n`` vehicle-minute rows; ties by vehicle id, which is then dropped."""
    return (
        vehicle_minute.orderBy(F.col("minute_ts").desc_nulls_last(), F.col("vehicle_id").asc_nulls_last())
        .limit(n)
        .select("minute_ts", "min_battery_percent", "event_count")
    )


def recent_fleet_minutes(fleet_minute: DataFrame, n: int = 100) -> DataFrame:
    """The newest ``n`` fleet-minute rows."""
    return (
        fleet_minute.orderBy(F.col("minute_ts").desc_nulls_last())
        .limit(n)
        .select("minute_ts", "total_events", "min_battery_percent_fleet")
    )


def top_buckets(series: DataFrame, metric: str, n: int = 10_000, time_col: str = "minute_ts") -> DataFrame:
    """Keep the ``n`` buckets with the highest metric, then show them by time.

    This is the chart row limit: it cuts by metric, not by time, so with more
    than ``n`` buckets the lowest values are the ones lost.
    """
    t = F.col(time_col)
    return (
        series.orderBy(F.col(metric).desc_nulls_last(), t.asc_nulls_last())
        .limit(n)
        .orderBy(t.asc_nulls_last())
    )


def pivot_series(series: DataFrame, index: str, column: str | None = None, values=None,
                 value: str | None = None) -> DataFrame:
    """One row per ``index`` and one column per ``column`` value, averaging collisions.

    Pass ``values`` to fix the output columns; otherwise Spark first finds
    the distinct series values, which is only sensible for a few series. With
    no series the result is only ordered by ``index``.
    """
    if column is None:
        return series.orderBy(F.col(index).asc_nulls_last())
    if value is None:
        raise ValueError("pivoting needs the value column")
    grouped = series.groupBy(index)
    pivoted = grouped.pivot(column, list(values)) if values is not None else grouped.pivot(column)
    return pivoted.agg(F.avg(value)).orderBy(F.col(index).asc_nulls_last())


def compare_weeks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each vehicle's minutes, readings, mean speed and lowest battery in two sets of vehicle minutes; null is a vehicle too."""
    rows = before.withColumn("late", F.lit(False)).unionByName(after.withColumn("late", F.lit(True)))
    of_week = lambda late, c: F.when(F.col("late") == late, F.col(c))
    weeks = {"before": False, "after": True}
    spoken = lambda late: (F.col("late") == late) & F.col("avg_speed_mph").isNotNull() & ~F.isnan("avg_speed_mph")
    return rows.groupBy("vehicle_id").agg(
        *[F.count_if(F.col("late") == late).alias(f"minutes_{week}") for week, late in weeks.items()],
        *[F.coalesce(F.sum(of_week(late, "event_count")), F.lit(0)).alias(f"event_count_{week}") for week, late in weeks.items()],
        *[(F.sum(F.when(spoken(late), F.col("avg_speed_mph") * F.col("event_count"))) / F.sum(F.when(spoken(late), F.col("event_count"))))
          .alias(f"avg_speed_mph_{week}") for week, late in weeks.items()],
        *[F.min(of_week(late, "min_battery_percent")).alias(f"min_battery_percent_{week}") for week, late in weeks.items()])
