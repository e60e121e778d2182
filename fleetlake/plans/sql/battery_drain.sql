WITH readings AS (
    SELECT vehicle_id, event_ts, min(battery_percent) AS battery, max(odometer_miles) AS odometer
    FROM telemetry_silver
    WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL
      AND lower(CAST(odometer_miles AS VARCHAR)) NOT IN ('nan', 'inf', '-inf')
    GROUP BY vehicle_id, event_ts
), steps AS (
    SELECT vehicle_id,
           odometer - lag(odometer) OVER w AS rise,
           battery - lag(battery) OVER w AS change
    FROM readings
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_ts)
), sums AS (
    SELECT vehicle_id,
           coalesce(sum(rise) FILTER (WHERE rise > 0), 0) AS miles,
           coalesce(sum(-change) FILTER (WHERE rise > 0 AND change < 0), 0)::BIGINT AS driving_drain,
           coalesce(sum(-change) FILTER (WHERE rise <= 0 AND change < 0), 0)::BIGINT AS standing_drain,
           coalesce(sum(change) FILTER (WHERE change > 0), 0)::BIGINT AS charged
    FROM steps
    GROUP BY vehicle_id
)
SELECT *, CASE WHEN miles > 0 THEN 100 * driving_drain / miles END AS drain_per_100_miles
FROM sums
