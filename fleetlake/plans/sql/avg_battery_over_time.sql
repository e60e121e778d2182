-- avg_battery_over_time: reference result over the raw tables (DuckDB).
WITH vw AS (
SELECT vehicle_id AS vin,
       time_bucket(INTERVAL '1 minute', event_ts) AS window_start,
       time_bucket(INTERVAL '1 minute', event_ts) + INTERVAL '1 minute' AS window_end,
       avg(battery_percent) AS avg_battery_level,
       avg(speed_mph) AS avg_speed,
       count(*) AS total_events
FROM telemetry_silver
WHERE event_ts IS NOT NULL
GROUP BY 1, 2, 3
)
SELECT window_start,
       sum(avg_battery_level * total_events) / sum(total_events) AS avg_battery_level,
       CAST(sum(total_events) AS BIGINT) AS total_events
FROM vw GROUP BY 1
