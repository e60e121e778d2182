-- latest_reading_per_vehicle: reference result over the raw tables (DuckDB).
SELECT vehicle_id, event_ts, ingest_ts, event_id, source, battery_percent, speed_mph, odometer_miles
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY vehicle_id
        ORDER BY event_ts DESC, ingest_ts DESC NULLS LAST, event_id ASC NULLS LAST,
                 battery_percent ASC NULLS LAST, speed_mph ASC NULLS LAST, odometer_miles ASC NULLS LAST) AS rn
    FROM telemetry_silver
    WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL)
WHERE rn = 1
