-- fleet_speed_over_time: reference result over the raw tables (DuckDB).
WITH fm AS (
    SELECT time_bucket(INTERVAL '1 minute', event_ts) AS minute_ts,
           avg(speed_mph) AS avg_speed_mph_fleet,
           min(battery_percent) AS min_battery_percent_fleet,
           count(*) AS total_events
    FROM telemetry_silver
    GROUP BY 1
)
SELECT time_bucket(INTERVAL '1 hour', minute_ts) AS hour_ts,
       sum(avg_speed_mph_fleet * total_events) / sum(total_events) AS avg_speed_mph_fleet,
       CAST(sum(total_events) AS BIGINT) AS total_events
FROM fm GROUP BY 1
