"""Data-quality counts for the bronze-to-silver step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.times import parse_iso_time

CHECKS = (
    "rows_in",
    "battery_missing",
    "battery_out_of_range",
    "speed_missing",
    "speed_negative",
    "event_time_unparsed",
    "rows_kept",
)


def bronze_reject_summary(bronze: DataFrame) -> DataFrame:
    """Seven rows (check, rows): how many bronze rows each check catches.

    One pass with conditional counts, then an unpivot; a row may count under
    several checks. ``rows_kept`` are the rows refinement keeps, and the
    unparsed event times are kept too.
    """
    battery = F.col("payload.battery_percent")
    speed = F.col("payload.speed_mph")
    flags = {
        "rows_in": F.lit(True),
        "battery_missing": battery.isNull(),
        "battery_out_of_range": (battery < 0) | (battery > 100),
        "speed_missing": speed.isNull(),
        "speed_negative": speed < 0,
        "event_time_unparsed": parse_iso_time("event_time").isNull(),
        "rows_kept": battery.between(0, 100) & (speed >= 0),
    }
    counts = bronze.agg(*[F.count_if(F.coalesce(flags[c], F.lit(False))).alias(c) for c in CHECKS])
    stacked = ", ".join(f"'{c}', {c}" for c in CHECKS)
    return counts.selectExpr(f"stack({len(CHECKS)}, {stacked}) AS (check, rows)")
