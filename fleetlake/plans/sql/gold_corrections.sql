WITH before AS (
    SELECT vehicle_id, date_trunc('minute', event_ts) AS minute_ts, avg(speed_mph) AS mean, max(speed_mph) AS top,
           min(battery_percent) AS low, count(*) AS n
    FROM telemetry_silver
    GROUP BY ALL
), everything AS (
    SELECT vehicle_id, event_ts, speed_mph, battery_percent, false AS arrived FROM telemetry_silver
    UNION ALL
    SELECT vehicle_id, event_ts, speed_mph, battery_percent, true FROM silver_arrivals
), after AS (
    SELECT vehicle_id, date_trunc('minute', event_ts) AS minute_ts, avg(speed_mph) AS mean, max(speed_mph) AS top,
           min(battery_percent) AS low, count(*) AS n
    FROM everything
    GROUP BY ALL
    HAVING bool_or(arrived)
)
SELECT after.vehicle_id, after.minute_ts,
       CASE WHEN before.n IS NULL THEN 'new' ELSE 'changed' END AS change,
       before.mean AS avg_speed_mph_before, after.mean AS avg_speed_mph_after,
       before.top AS max_speed_mph_before, after.top AS max_speed_mph_after,
       before.low AS min_battery_percent_before, after.low AS min_battery_percent_after,
       before.n AS event_count_before, after.n AS event_count_after
FROM after LEFT JOIN before
  ON after.vehicle_id IS NOT DISTINCT FROM before.vehicle_id AND after.minute_ts IS NOT DISTINCT FROM before.minute_ts
