-- bronze_reject_summary: reference result over the raw tables (DuckDB).
WITH flags AS (
    SELECT payload.battery_percent AS battery, payload.speed_mph AS speed,
           CASE WHEN regexp_full_match(event_time,
        '\d{4}(-\d{2}(-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?)?)?')
     THEN try_cast(CASE
            WHEN regexp_matches(event_time, '(Z|[+-]\d{2}:\d{2})$') THEN event_time
            WHEN NOT contains(event_time, ':') THEN event_time || substr('0000-01-01T00:00:00Z', length(event_time) + 1)
            ELSE event_time || 'Z' END AS TIMESTAMPTZ)
END AS event_ts
    FROM telemetry_bronze
),
counts AS (
    SELECT count(*) AS rows_in,
           count(*) FILTER (WHERE battery IS NULL) AS battery_missing,
           count(*) FILTER (WHERE battery < 0 OR battery > 100) AS battery_out_of_range,
           count(*) FILTER (WHERE speed IS NULL) AS speed_missing,
           count(*) FILTER (WHERE speed < 0) AS speed_negative,
           count(*) FILTER (WHERE event_ts IS NULL) AS event_time_unparsed,
           count(*) FILTER (WHERE battery BETWEEN 0 AND 100 AND speed >= 0) AS rows_kept
    FROM flags
)
SELECT 'rows_in' AS "check", rows_in AS "rows" FROM counts
UNION ALL SELECT 'battery_missing', battery_missing FROM counts
UNION ALL SELECT 'battery_out_of_range', battery_out_of_range FROM counts
UNION ALL SELECT 'speed_missing', speed_missing FROM counts
UNION ALL SELECT 'speed_negative', speed_negative FROM counts
UNION ALL SELECT 'event_time_unparsed', event_time_unparsed FROM counts
UNION ALL SELECT 'rows_kept', rows_kept FROM counts
