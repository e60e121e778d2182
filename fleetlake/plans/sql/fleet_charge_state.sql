-- fleet_charge_state: reference result over the raw tables (DuckDB).
WITH readings AS (
    SELECT vehicle_id, event_ts, date_trunc('hour', event_ts) AS hour_ts, min(battery_percent) AS battery
    FROM telemetry_silver
    WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
),
hours AS (
    SELECT hour_ts, count(DISTINCT vehicle_id) AS reporting_vehicles FROM readings GROUP BY hour_ts
),
vehicles AS (SELECT DISTINCT vehicle_id FROM readings),
states AS (
    SELECT h.hour_ts, h.reporting_vehicles, r.battery
    FROM (SELECT * FROM hours, vehicles) h
    ASOF JOIN readings r ON h.vehicle_id = r.vehicle_id AND h.hour_ts + INTERVAL 1 HOUR > r.event_ts
)
SELECT hour_ts, count(*) AS known_vehicles, any_value(reporting_vehicles) AS reporting_vehicles,
       avg(battery) AS avg_battery_percent, count(*) FILTER (WHERE battery < 20) AS low_vehicles
FROM states
GROUP BY hour_ts
