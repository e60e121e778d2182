-- fleet_hourly_window_metrics: reference result over the raw tables (DuckDB).
SELECT time_bucket(INTERVAL '1 hour', event_ts) AS window_start,
       time_bucket(INTERVAL '1 hour', event_ts) + INTERVAL '1 hour' AS window_end,
       count(DISTINCT vehicle_id) AS total_vehicles,
       avg(battery_percent) AS avg_battery_level,
       avg(speed_mph) AS avg_speed,
       count(*) AS total_events
FROM telemetry_silver
WHERE event_ts IS NOT NULL
GROUP BY 1, 2
