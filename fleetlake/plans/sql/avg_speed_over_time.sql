-- avg_speed_over_time: reference result over the raw tables (DuckDB).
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
SELECT minute_ts, sum(avg_speed_mph * event_count) / sum(event_count) AS avg_speed_mph
FROM vm GROUP BY 1
