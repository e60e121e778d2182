-- dedup_events: reference result over the raw tables (DuckDB).
SELECT event_id, vehicle_id, source, event_ts, ingest_ts, battery_percent, speed_mph, odometer_miles
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY event_id, event_ts
        ORDER BY ingest_ts ASC NULLS LAST, vehicle_id ASC NULLS LAST, source ASC NULLS LAST,
                 battery_percent ASC NULLS LAST, speed_mph ASC NULLS LAST, odometer_miles ASC NULLS LAST) AS rn
    FROM telemetry_silver)
WHERE rn = 1
