WITH readings AS (
    SELECT vehicle_id, date_trunc('minute', event_ts) AS minute_ts, speed_mph, battery_percent
    FROM telemetry_silver
    WHERE event_ts IS NOT NULL
), fleet AS (
    SELECT minute_ts, avg(speed_mph) AS fleet_mean, min(battery_percent) AS fleet_low, count(*) AS fleet_n
    FROM readings
    GROUP BY minute_ts
), vehicle AS (
    SELECT vehicle_id, minute_ts, avg(speed_mph) AS mean, min(battery_percent) AS low, count(*) AS n
    FROM readings
    GROUP BY vehicle_id, minute_ts
), both_sides AS (
    SELECT *, lower(CAST(mean AS VARCHAR)) <> 'nan' AND lower(CAST(fleet_mean AS VARCHAR)) <> 'nan' AS sound
    FROM vehicle JOIN fleet USING (minute_ts)
)
SELECT vehicle_id,
       count(*) AS minutes,
       sum(n)::BIGINT AS event_count,
       sum(n) / sum(fleet_n) AS event_share,
       count(*) FILTER (WHERE low = fleet_low) AS lowest_battery_minutes,
       sum(mean * n) FILTER (WHERE sound) / sum(n) FILTER (WHERE sound) AS avg_speed_mph,
       sum(fleet_mean * n) FILTER (WHERE sound) / sum(n) FILTER (WHERE sound) AS fleet_speed_mph
FROM both_sides
GROUP BY vehicle_id
