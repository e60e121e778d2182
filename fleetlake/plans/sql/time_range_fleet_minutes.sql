-- time_range_fleet_minutes: reference result over the raw tables (DuckDB).
WITH fm AS (
    SELECT time_bucket(INTERVAL '1 minute', event_ts) AS minute_ts,
           avg(speed_mph) AS avg_speed_mph_fleet,
           min(battery_percent) AS min_battery_percent_fleet,
           count(*) AS total_events
    FROM telemetry_silver
    GROUP BY 1
)
SELECT * FROM fm WHERE minute_ts >= TIMESTAMPTZ '2026-03-09 00:00:00+00' AND minute_ts < TIMESTAMPTZ '2026-03-10 00:00:00+00'
