-- source_mix_per_hour: reference result over the raw tables (DuckDB).
WITH per_spelling AS (
    SELECT time_bucket(INTERVAL '1 hour', event_ts) AS hour_ts,
           lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) AS source,
           source AS raw_source,
           count(*) AS readings
    FROM telemetry_silver
    GROUP BY 1, 2, 3
)
SELECT hour_ts, source, CAST(sum(readings) AS BIGINT) AS readings, count(raw_source) AS raw_forms
FROM per_spelling
GROUP BY 1, 2
