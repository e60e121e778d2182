-- clean_fleet_minute_metrics: reference result over the raw tables (DuckDB).
-- NaN is tested on the text form: over a Parquet view DuckDB pushes isnan() into the
-- scan, where row-group statistics leave NaN out and the test keeps NaN rows.
WITH required AS (
    SELECT * FROM telemetry_silver
    WHERE event_id IS NOT NULL AND vehicle_id IS NOT NULL AND event_ts IS NOT NULL
      AND speed_mph IS NOT NULL AND lower(CAST(speed_mph AS VARCHAR)) <> 'nan'
),
clean AS (
    SELECT event_id, vehicle_id, source, event_ts, ingest_ts, battery_percent, speed_mph, odometer_miles
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id, event_ts
            ORDER BY ingest_ts ASC NULLS LAST, vehicle_id ASC NULLS LAST, source ASC NULLS LAST,
                     battery_percent ASC NULLS LAST, speed_mph ASC NULLS LAST, odometer_miles ASC NULLS LAST) AS rn
        FROM required)
    WHERE rn = 1
)
SELECT time_bucket(INTERVAL '1 minute', event_ts) AS minute_ts,
       avg(speed_mph) AS avg_speed_mph_fleet,
       min(battery_percent) AS min_battery_percent_fleet,
       count(*) AS total_events
FROM clean
GROUP BY 1
