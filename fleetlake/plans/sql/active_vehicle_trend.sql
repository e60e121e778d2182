-- active_vehicle_trend: reference result over the raw tables (DuckDB).
WITH active AS (
    SELECT DISTINCT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS activity_date, vehicle_id
    FROM telemetry_silver WHERE event_ts IS NOT NULL AND vehicle_id IS NOT NULL
), dates AS (SELECT DISTINCT activity_date FROM active)
SELECT d.activity_date,
       count(DISTINCT a.vehicle_id) FILTER (a.activity_date = d.activity_date) AS active_vehicles,
       count(DISTINCT a.vehicle_id) FILTER (a.activity_date > d.activity_date - 7) AS active_7_days,
       count(DISTINCT a.vehicle_id) - count(DISTINCT a.vehicle_id) FILTER (a.activity_date < d.activity_date) AS newly_active
FROM dates d JOIN active a ON a.activity_date BETWEEN d.activity_date - 7 AND d.activity_date
GROUP BY 1
