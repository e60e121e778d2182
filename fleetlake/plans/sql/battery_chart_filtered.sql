-- battery_chart_filtered: reference result over the raw tables (DuckDB).
WITH vm AS (
    SELECT vehicle_id,
           time_bucket(INTERVAL '1 minute', event_ts) AS minute_ts,
           avg(speed_mph) AS avg_speed_mph,
           max(speed_mph) AS max_speed_mph,
           min(battery_percent) AS min_battery_percent,
           count(*) AS event_count
    FROM telemetry_silver
    GROUP BY 1, 2
), chosen AS (
    SELECT vehicle_id FROM telemetry_silver
    WHERE vehicle_id IS NOT NULL
    GROUP BY vehicle_id
    ORDER BY count(*) DESC, vehicle_id ASC
    LIMIT 3
)
SELECT minute_ts, min(min_battery_percent) AS min_battery_percent
FROM vm
WHERE vehicle_id IN (SELECT vehicle_id FROM chosen) AND minute_ts >= TIMESTAMPTZ '2026-03-09 00:00:00+00' AND minute_ts < TIMESTAMPTZ '2026-03-10 00:00:00+00'
GROUP BY 1
