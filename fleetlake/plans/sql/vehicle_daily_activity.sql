-- vehicle_daily_activity: reference result over the raw tables (DuckDB).
-- NaN is tested on the text form: over a Parquet view DuckDB's isnan() misses NaN rows.
WITH m AS (
    SELECT vehicle_id,
           time_bucket(INTERVAL '1 minute', event_ts) AS minute_ts,
           count(*) AS readings,
           max(CASE WHEN lower(CAST(speed_mph AS VARCHAR)) <> 'nan' AND speed_mph > 0 THEN 1 ELSE 0 END) AS moving,
           min(CASE WHEN speed_mph = 0 THEN 1 ELSE 0 END) AS parked,
           max(struct_pack(t := event_ts, b := battery_percent)).b AS last_battery
    FROM telemetry_silver
    WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY 1, 2
),
w AS (
    SELECT *,
           lag(minute_ts) OVER (PARTITION BY vehicle_id ORDER BY minute_ts) AS prev_minute,
           lag(last_battery) OVER (PARTITION BY vehicle_id ORDER BY minute_ts) AS prev_battery
    FROM m
)
SELECT vehicle_id,
       time_bucket(INTERVAL '1 day', minute_ts) AS day_ts,
       CAST(sum(readings) AS BIGINT) AS readings,
       count(*) AS minutes_reported,
       CAST(sum(moving) AS BIGINT) AS driving_minutes,
       CAST(sum(CASE WHEN parked = 1 AND last_battery > prev_battery
                      AND minute_ts - prev_minute <= INTERVAL '10 minutes' THEN 1 ELSE 0 END) AS BIGINT)
           AS charging_minutes
FROM w
GROUP BY 1, 2
