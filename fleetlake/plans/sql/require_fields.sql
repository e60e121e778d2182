-- require_fields: reference result over the raw tables (DuckDB).
-- NaN is tested on the text form: over a Parquet view DuckDB pushes isnan() into the
-- scan, where row-group statistics leave NaN out and the test keeps NaN rows.
SELECT * FROM telemetry_silver
WHERE event_id IS NOT NULL AND vehicle_id IS NOT NULL AND event_ts IS NOT NULL
  AND speed_mph IS NOT NULL AND lower(CAST(speed_mph AS VARCHAR)) <> 'nan'
