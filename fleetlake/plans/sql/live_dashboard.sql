WITH readings AS (
    SELECT vehicle_id, event_ts, speed_mph, battery_percent FROM telemetry_silver
    UNION ALL
    SELECT vehicle_id, event_ts, speed_mph, battery_percent FROM silver_arrivals
)
SELECT date_trunc('minute', event_ts) AS minute_ts,
       min(battery_percent) AS min_battery_percent,
       count(*) AS event_count,
       max(speed_mph) AS max_speed_mph,
       count(DISTINCT vehicle_id) AS total_vehicles,
       avg(speed_mph) AS avg_speed_mph_fleet
FROM readings
GROUP BY ALL
