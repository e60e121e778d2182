-- refine_silver: bronze rows typed and range-checked into default silver (DuckDB).
WITH parsed AS (
    SELECT event_id, vehicle_id, source,
           CASE WHEN regexp_full_match(event_time,
                    '\d{4}(-\d{2}(-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?)?)?')
                THEN try_cast(CASE
                       WHEN regexp_matches(event_time, '(Z|[+-]\d{2}:\d{2})$') THEN event_time
                       WHEN NOT contains(event_time, ':') THEN event_time || substr('0000-01-01T00:00:00Z', length(event_time) + 1)
                       ELSE event_time || 'Z' END AS TIMESTAMPTZ)
           END AS event_ts,
           CASE WHEN regexp_full_match(ingest_time,
                    '\d{4}(-\d{2}(-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?)?)?')
                THEN try_cast(CASE
                       WHEN regexp_matches(ingest_time, '(Z|[+-]\d{2}:\d{2})$') THEN ingest_time
                       WHEN NOT contains(ingest_time, ':') THEN ingest_time || substr('0000-01-01T00:00:00Z', length(ingest_time) + 1)
                       ELSE ingest_time || 'Z' END AS TIMESTAMPTZ)
           END AS ingest_ts,
           payload.battery_percent AS battery_percent,
           payload.speed_mph AS speed_mph,
           payload.odometer_miles AS odometer_miles
    FROM telemetry_bronze
)
SELECT * FROM parsed
WHERE battery_percent BETWEEN 0 AND 100 AND speed_mph >= 0
