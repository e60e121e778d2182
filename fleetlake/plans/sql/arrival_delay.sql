-- A quantile is the first delay, in order, whose place reaches that share of the source's readings.
WITH delays AS (
    SELECT source, epoch_us(ingest_ts) - epoch_us(event_ts) AS delay
    FROM telemetry_silver
    WHERE event_ts IS NOT NULL AND ingest_ts IS NOT NULL
), placed AS (
    SELECT source, delay,
           row_number() OVER (PARTITION BY source ORDER BY delay) AS place,
           count(*) OVER (PARTITION BY source) AS n
    FROM delays
)
SELECT source,
       count(*) AS readings,
       min(delay) FILTER (WHERE 100 * place >= 50 * n) / 1000000.0::DOUBLE AS p50_seconds,
       min(delay) FILTER (WHERE 100 * place >= 95 * n) / 1000000.0::DOUBLE AS p95_seconds,
       min(delay) FILTER (WHERE 100 * place >= 99 * n) / 1000000.0::DOUBLE AS p99_seconds,
       max(delay) / 1000000.0::DOUBLE AS max_seconds,
       count(*) FILTER (WHERE delay > 600000000) AS over_10_minutes
FROM placed
GROUP BY source
