-- canonical_vehicle_minute_metrics: reference result over the raw tables (DuckDB).
WITH trimmed AS (
    SELECT *, regexp_replace(vehicle_id, '^\s+|\s+$', '', 'g') AS t FROM telemetry_silver
),
keyed AS (
    SELECT CASE
               WHEN regexp_extract(lower(t), '^([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})', 1) <> ''
                   THEN regexp_extract(lower(t), '^([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})', 1)
               WHEN regexp_extract(upper(t), '^([A-Z0-9]{17})([^A-Z0-9]|$)', 1) <> ''
                   THEN regexp_extract(upper(t), '^([A-Z0-9]{17})([^A-Z0-9]|$)', 1)
               ELSE t
           END AS vehicle_id,
           event_ts, speed_mph, battery_percent
    FROM trimmed
)
SELECT vehicle_id,
       time_bucket(INTERVAL '1 minute', event_ts) AS minute_ts,
       avg(speed_mph) AS avg_speed_mph,
       max(speed_mph) AS max_speed_mph,
       min(battery_percent) AS min_battery_percent,
       count(*) AS event_count
FROM keyed
GROUP BY 1, 2
