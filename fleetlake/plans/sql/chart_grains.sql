-- Straight from the readings, one grain at a time.
SELECT grain_minutes,
       to_timestamp(floor(epoch(event_ts) / (60 * grain_minutes)) * 60 * grain_minutes) AS bucket_ts,
       count(*) AS event_count,
       min(battery_percent) AS min_battery_percent,
       max(speed_mph) AS max_speed_mph,
       avg(speed_mph) AS avg_speed_mph,
       count(DISTINCT vehicle_id) AS total_vehicles
FROM telemetry_silver, (VALUES (5), (15), (30)) AS grains(grain_minutes)
GROUP BY ALL
