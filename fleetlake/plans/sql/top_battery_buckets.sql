-- top_battery_buckets: reference result over the raw tables (DuckDB).
WITH vm AS (
    SELECT vehicle_id,
           time_bucket(INTERVAL '1 minute', event_ts) AS minute_ts,
           avg(speed_mph) AS avg_speed_mph,
           max(speed_mph) AS max_speed_mph,
           min(battery_percent) AS min_battery_percent,
           count(*) AS event_count
    FROM telemetry_silver
    GROUP BY 1, 2
),
series AS (SELECT minute_ts, min(min_battery_percent) AS min_battery_percent FROM vm GROUP BY 1),
kept AS (SELECT * FROM series ORDER BY min_battery_percent DESC, minute_ts ASC NULLS LAST LIMIT 10000)
SELECT * FROM kept ORDER BY minute_ts ASC NULLS LAST
