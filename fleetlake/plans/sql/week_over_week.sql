-- week_over_week: reference result over the raw tables (DuckDB).
WITH vm AS (
    SELECT vehicle_id, time_bucket(INTERVAL '1 minute', event_ts) AS minute_ts, avg(speed_mph) AS avg_speed_mph,
           min(battery_percent) AS min_battery_percent, count(*) AS event_count
    FROM telemetry_silver
    WHERE event_ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-03-16 00:00:00+00'
    GROUP BY 1, 2
), w AS (
    SELECT *, minute_ts >= TIMESTAMPTZ '2026-03-09 00:00:00+00' AS late,
           CASE WHEN lower(CAST(avg_speed_mph AS VARCHAR)) <> 'nan' THEN event_count END AS n,
           CASE WHEN lower(CAST(avg_speed_mph AS VARCHAR)) <> 'nan' THEN avg_speed_mph * event_count END AS distance
    FROM vm
)
SELECT vehicle_id,
       count(*) FILTER (NOT late) AS minutes_before, count(*) FILTER (late) AS minutes_after,
       CAST(coalesce(sum(event_count) FILTER (NOT late), 0) AS BIGINT) AS event_count_before,
       CAST(coalesce(sum(event_count) FILTER (late), 0) AS BIGINT) AS event_count_after,
       sum(distance) FILTER (NOT late) / sum(n) FILTER (NOT late) AS avg_speed_mph_before,
       sum(distance) FILTER (late) / sum(n) FILTER (late) AS avg_speed_mph_after,
       min(min_battery_percent) FILTER (NOT late) AS min_battery_percent_before,
       min(min_battery_percent) FILTER (late) AS min_battery_percent_after
FROM w GROUP BY 1
