SELECT reading_id, engine_id, run_id, fitted_sensors, health_score, health_status
FROM readings JOIN health ON item = row_no WHERE kind = 'run'
