SELECT reading_id, sensor, engine_id, ts, round(value, 2) AS sensor_value, round(z, 3) AS zscore,
       if(abs(z) >= 3, 'critical', 'warning') AS severity
FROM zscores WHERE basis = 'engine' AND abs(z) >= 2
