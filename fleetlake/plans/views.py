"""Gold tables exposed to SQL under their serving names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.plans.gold import FLEET_TABLE, VEHICLE_TABLE, read_fleet_minutes, read_vehicle_minutes
from fleetlake.session import new_run_dir
from fleetlake.sources.lake import Lake

# An example derived view: readings and lowest battery per vehicle and UTC day.
VEHICLE_DAILY_VIEW = f"""
CREATE OR REPLACE TEMP VIEW gold_vehicle_daily AS
SELECT vehicle_id,
       CAST(date_trunc('DAY', minute_ts) AS DATE) AS day,
       SUM(event_count) AS event_count,
       MIN(min_battery_percent) AS min_battery_percent,
       MAX(max_speed_mph) AS max_speed_mph
FROM {VEHICLE_TABLE}
GROUP BY vehicle_id, CAST(date_trunc('DAY', minute_ts) AS DATE)
"""

# Each vehicle against the fleet, over the minutes in which it reported.
VEHICLE_VS_FLEET = f"""
SELECT vehicle_id,
       COUNT(*) AS minutes,
       SUM(event_count) AS event_count,
       SUM(event_count) / SUM(total_events) AS event_share,
       COUNT_IF(min_battery_percent = min_battery_percent_fleet) AS lowest_battery_minutes,
       SUM(avg_speed_mph * speed_count) / SUM(speed_count) AS avg_speed_mph,
       SUM(IF(speed_count > 0, avg_speed_mph_fleet * speed_count, NULL)) / SUM(speed_count) AS fleet_speed_mph
FROM (
    SELECT vehicle_id, event_count, total_events, min_battery_percent, min_battery_percent_fleet, avg_speed_mph_fleet,
           IF(isnan(avg_speed_mph) OR isnan(avg_speed_mph_fleet), NULL, avg_speed_mph) AS avg_speed_mph,
           IF(isnan(avg_speed_mph) OR isnan(avg_speed_mph_fleet), NULL, event_count) AS speed_count
    FROM {VEHICLE_TABLE} JOIN {FLEET_TABLE} USING (minute_ts)
)
GROUP BY vehicle_id
"""


# Vehicle minutes of a time range, and of some vehicles (all without a list), for later SQL to call by name.
VEHICLE_MINUTES_BETWEEN = f"""
CREATE OR REPLACE TEMPORARY FUNCTION vehicle_minutes_between(range_start TIMESTAMP, range_end TIMESTAMP, vehicles ARRAY<STRING> DEFAULT NULL)
RETURNS TABLE (vehicle_id STRING, minute_ts TIMESTAMP, avg_speed_mph DOUBLE, max_speed_mph DOUBLE, min_battery_percent INT, event_count BIGINT)
RETURN SELECT vehicle_id, minute_ts, avg_speed_mph, max_speed_mph, min_battery_percent, event_count
FROM {VEHICLE_TABLE}
WHERE minute_ts >= range_start AND minute_ts < range_end AND (vehicles IS NULL OR array_contains(vehicles, vehicle_id))
"""


def save_table(spark: SparkSession, sql: str, name: str) -> DataFrame:
    """Save a query's result as table ``name``, in place of an earlier one, for later SQL.

    Each run writes to a new shared folder, so a query still reading the earlier table is not disturbed.
    """
    spark.sql(sql).write.mode("overwrite").option("path", new_run_dir(spark, name)).saveAsTable(name)
    return spark.table(name)


def register_gold_views(spark: SparkSession, lake: Lake) -> list[str]:
    """Register both gold tables as temporary views, and the function ``vehicle_minutes_between``; returns the views' names.

    Users then query them with ``spark.sql`` and derive their own tables
    (``CREATE TABLE ... AS SELECT``) and views.
    """
    read_vehicle_minutes(spark, lake).createOrReplaceTempView(VEHICLE_TABLE)
    read_fleet_minutes(spark, lake).createOrReplaceTempView(FLEET_TABLE)
    spark.sql(VEHICLE_MINUTES_BETWEEN)
    return [VEHICLE_TABLE, FLEET_TABLE]
