-- vehicle_sessions: reference result over the raw tables (DuckDB).
-- NaN is tested on the text form: over a Parquet view DuckDB's isnan() misses NaN rows.
WITH r AS (
    SELECT vehicle_id, event_ts, battery_percent, odometer_miles,
           CASE WHEN lower(CAST(speed_mph AS VARCHAR)) <> 'nan' THEN speed_mph END AS speed
    FROM telemetry_silver
    WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL
),
gaps AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY vehicle_id ORDER BY event_ts) AS silence
    FROM r
),
numbered AS (
    SELECT *, sum(CASE WHEN silence IS NULL OR silence > INTERVAL '5 minutes' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY vehicle_id ORDER BY event_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS session_no
    FROM gaps
)
SELECT vehicle_id,
       min(event_ts) AS session_start,
       max(event_ts) AS session_end,
       count(*) AS readings,
       count(DISTINCT time_bucket(INTERVAL '1 minute', event_ts)) AS minutes_reported,
       max(odometer_miles) - min(odometer_miles) AS distance_miles,
       min(struct_pack(t := event_ts, b := battery_percent)).b AS battery_start,
       max(struct_pack(t := event_ts, b := battery_percent)).b AS battery_end,
       max(speed) AS max_speed_mph
FROM numbered
GROUP BY vehicle_id, session_no
