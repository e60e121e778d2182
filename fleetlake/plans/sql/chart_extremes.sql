-- chart_extremes: reference result over the raw tables (DuckDB).
WITH chart AS (
    SELECT time_bucket(INTERVAL '1 minute', event_ts) AS minute_ts, min(battery_percent) AS min_battery_percent
    FROM telemetry_silver
    WHERE event_ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-03-16 00:00:00+00'
    GROUP BY 1
), placed AS (
    SELECT *, CAST(date_diff('minute', TIMESTAMPTZ '2026-03-02 00:00:00+00', minute_ts) // 21 AS INTEGER) AS chart_column FROM chart
)
SELECT chart_column, minute_ts, min_battery_percent
FROM placed
QUALIFY row_number() OVER (PARTITION BY chart_column ORDER BY minute_ts) = 1
     OR row_number() OVER (PARTITION BY chart_column ORDER BY minute_ts DESC) = 1
     OR row_number() OVER (PARTITION BY chart_column ORDER BY min_battery_percent, minute_ts) = 1
     OR row_number() OVER (PARTITION BY chart_column ORDER BY min_battery_percent DESC, minute_ts) = 1
