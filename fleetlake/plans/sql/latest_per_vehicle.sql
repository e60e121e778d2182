-- latest_per_vehicle: reference result over the raw tables (DuckDB).
WITH vm AS (
    SELECT vehicle_id,
           time_bucket(INTERVAL '1 minute', event_ts) AS minute_ts,
           avg(speed_mph) AS avg_speed_mph,
           max(speed_mph) AS max_speed_mph,
           min(battery_percent) AS min_battery_percent,
           count(*) AS event_count
    FROM telemetry_silver
    GROUP BY 1, 2
)
SELECT vehicle_id, minute_ts, avg_speed_mph, max_speed_mph, min_battery_percent, event_count
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY minute_ts DESC NULLS LAST) AS rn FROM vm)
WHERE rn = 1
