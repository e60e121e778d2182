-- refresh_gold_incremental: vehicle-minute gold over silver and arrivals together (DuckDB).
SELECT vehicle_id,
       time_bucket(INTERVAL '1 minute', event_ts) AS minute_ts,
       avg(speed_mph) AS avg_speed_mph,
       max(speed_mph) AS max_speed_mph,
       min(battery_percent) AS min_battery_percent,
       count(*) AS event_count
FROM (SELECT * FROM telemetry_silver UNION ALL SELECT * FROM silver_arrivals)
GROUP BY 1, 2
