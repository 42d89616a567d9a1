SELECT upload_id, sensor, engine_id, count(*) AS critical_count, max(abs(static_z)) AS max_zscore
FROM upload_cells JOIN uploads USING (upload_id) WHERE NOT failed AND abs(static_z) >= 3 GROUP BY ALL
