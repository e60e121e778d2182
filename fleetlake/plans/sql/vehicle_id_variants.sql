-- vehicle_id_variants: reference result over the raw tables (DuckDB).
WITH spellings AS (
    SELECT vehicle_id, count(*) AS readings,
           regexp_replace(vehicle_id, '^\s+|\s+$', '', 'g') AS t
    FROM telemetry_silver
    WHERE vehicle_id IS NOT NULL
    GROUP BY vehicle_id
),
keyed AS (
    SELECT vehicle_id, readings,
           CASE
               WHEN regexp_extract(lower(t), '^([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})', 1) <> ''
                   THEN regexp_extract(lower(t), '^([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})', 1)
               WHEN regexp_extract(upper(t), '^([A-Z0-9]{17})([^A-Z0-9]|$)', 1) <> ''
                   THEN regexp_extract(upper(t), '^([A-Z0-9]{17})([^A-Z0-9]|$)', 1)
               ELSE t
           END AS canonical_id
    FROM spellings
),
per_id AS (
    SELECT canonical_id, count(*) AS spellings, CAST(sum(readings) AS BIGINT) AS canonical_readings
    FROM keyed GROUP BY 1 HAVING count(*) > 1
)
SELECT k.canonical_id, k.vehicle_id, k.readings, p.spellings, p.canonical_readings
FROM keyed k JOIN per_id p ON k.canonical_id = p.canonical_id
